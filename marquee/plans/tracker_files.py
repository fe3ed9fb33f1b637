"""The daily tracker stored so that readers of one title or one date open few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.operators.scratch import Scratch
from marquee.plans.views import revenue_tracker_view
from marquee.plans.warehouse import Warehouse

# Ranges of titles and of dates; each pair of them is one file.
RANGES = 16


def store_tracker(wh: Warehouse, path: str) -> DataFrame:
    """Write the tracker to ``path`` as a grid of title and date ranges; returns the stored table.

    The ranges hold about equally many rows, so a reader who filters by one
    title or one date opens about one file in ``RANGES``: Parquet's least and
    greatest values rule out the others.
    """
    spark = wh.dim_film.sparkSession
    tracker = Scratch(spark, "tracker").save(revenue_tracker_view(wh).withColumn("day", F.unix_date("date")), "rows")
    ends = sorted(set(tracker.approxQuantile("day", [i / RANGES for i in range(1, RANGES)], 0.1 / RANGES)))
    dates = sum((F.when(F.col("day") > end, 1).otherwise(0) for end in ends), F.lit(0))
    grid = tracker.repartitionByRange(RANGES, "title").withColumns({"titles": F.spark_partition_id(), "dates": dates}).drop("day")
    grid.repartition("titles", "dates").sortWithinPartitions("titles", "dates", "title", "date").write.partitionBy("titles", "dates").parquet(path)
    return spark.read.parquet(path)


def stored_file_report(tracker: DataFrame) -> DataFrame:
    """Rows, revenue and the range of dates and titles of every file of a stored tracker."""
    files = tracker.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"), F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("title").alias("min_title"), F.max("title").alias("max_title"))
    return files.select(F.substring_index("path", "/", -3).alias("file_name"), *files.columns[1:])
