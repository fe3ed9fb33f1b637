"""Daily revenue from a stream of delivered files, with a seven-day lateness limit.

Files are taken in (received_at, file_name) order. Before each file the
*mark* is the latest date of all rows kept so far minus the allowed
lateness; a row dated before the mark (or undated) is late and set aside, a
row whose id was already kept is a repeat and dropped, and every other row
is kept. This is an event-time watermark whose progress depends only on kept
rows, applied file by file.

Each micro-batch is classified at once: the marks of its files are guessed
from the files' latest dates, the whole batch is classified with those marks
in a few joins and aggregations, the marks implied by the kept rows are
recomputed, and the step repeats until they agree. Agreement proves the
classification equals the file-by-file one; each round fixes at least the
next file, and one round is the common case. Classified rows are appended to
a log partitioned by batch id, so a replayed batch overwrites its own rows
and the state before a batch is read from earlier batches only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.schemas import REVENUE_CSV_SCHEMA
from marquee.sources.revenue_csv import delivered_rows
from marquee.streaming.common import read_stream, run_available

KEPT, LATE, REPEAT = "kept", "late", "repeat"
ORDER = ["received_at", "file_name", "line_number"]


def _marks(files: list[tuple], kept_max: dict, start_max: dt.date | None, lateness: int) -> dict:
    """Mark before each file, given each file's latest kept date."""
    marks, running = {}, start_max
    for f in files:
        marks[f] = None if running is None else running - dt.timedelta(days=lateness)
        latest = kept_max.get(f)
        if latest is not None and (running is None or latest > running):
            running = latest
    return marks


def classify_batch(rows: DataFrame, prior_kept: DataFrame | None, lateness: int = 7) -> DataFrame:
    """Rows of one batch (valid delivered rows) with ``status`` kept, late or repeat.

    The result is cached; the caller unpersists it once it has been written.
    """
    spark = rows.sparkSession
    rows = rows.select(*ORDER, "id", "date", "revenue").cache()
    try:
        return _classify(spark, rows, prior_kept, lateness)
    finally:
        rows.unpersist()


def _classify(spark, rows: DataFrame, prior_kept: DataFrame | None, lateness: int) -> DataFrame:
    files = [(r["received_at"], r["file_name"]) for r in
             rows.select("received_at", "file_name").distinct().orderBy("received_at", "file_name").collect()]
    if prior_kept is not None:
        start_max = prior_kept.agg(F.max("date")).first()[0]
        kept_ids = prior_kept.where(F.col("id").isNotNull()).select(F.col("id").alias("_kid")).distinct()
    else:
        start_max, kept_ids = None, None
    guess = {(r["received_at"], r["file_name"]): r["d"] for r in
             rows.groupBy("received_at", "file_name").agg(F.max("date").alias("d")).collect()}
    while True:  # every round settles at least one more file
        marks = _marks(files, guess, start_max, lateness)
        mark_df = spark.createDataFrame(
            [(f[0], f[1], m) for f, m in marks.items()], "received_at timestamp, file_name string, mark date")
        marked = rows.join(mark_df, ["received_at", "file_name"])
        late = F.col("date").isNull() | (F.col("mark").isNotNull() & (F.col("date") < F.col("mark")))
        on_time = marked.where(~late)
        first = on_time.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_fid")).agg(
            F.min(F.struct(*ORDER)).alias("_first"))
        judged = marked.join(first, F.col("id") == F.col("_fid"), "left")
        if kept_ids is not None:
            judged = judged.join(kept_ids.withColumn("_seen", F.lit(True)), F.col("id") == F.col("_kid"), "left")
        else:
            judged = judged.withColumn("_seen", F.lit(None).cast("boolean"))
        repeat = F.col("id").isNotNull() & (F.coalesce(F.col("_seen"), F.lit(False)) | (F.struct(*ORDER) != F.col("_first")))
        status = F.when(late, F.lit(LATE)).when(repeat, F.lit(REPEAT)).otherwise(F.lit(KEPT))
        classified = judged.select(*ORDER, "id", "date", "revenue", status.alias("status")).cache()
        actual = {(r["received_at"], r["file_name"]): r["d"] for r in
                  classified.where(F.col("status") == KEPT).groupBy("received_at", "file_name")
                  .agg(F.max("date").alias("d")).collect()}
        if _marks(files, actual, start_max, lateness) == marks:
            return classified
        classified.unpersist()
        guess = actual


def daily_late_summary(log: DataFrame) -> DataFrame:
    """Per date among delivered rows: kept rows, their revenue and late rows."""
    return log.groupBy("date").agg(
        F.count_if(F.col("status") == KEPT).alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == KEPT, F.col("revenue"))), F.lit(0)).alias("revenue"),
        F.count_if(F.col("status") == LATE).alias("late_rows"),
    )


def _saved_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The log of earlier batches; None before the first one has written it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def streaming_daily_revenue_late(spark: SparkSession, source: str, out: str, checkpoint: str,
                                 lateness: int = 7, files_per_batch: int = 1000) -> DataFrame:
    """Run the stream over all available files; returns the daily summary.

    ``out`` receives ``classified`` (every delivered row with its status,
    partitioned by batch) and ``late_rows`` (the side table of late rows).
    """
    lines = read_stream(spark, source, REVENUE_CSV_SCHEMA, files_per_batch)
    log_path, late_path = f"{out}/classified", f"{out}/late_rows"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = delivered_rows(batch)
        log = _saved_log(spark, log_path)
        prior = None if log is None else log.where((F.col("batch_id") < batch_id) & (F.col("status") == KEPT))
        judged = classify_batch(rows, prior, lateness)
        classified = judged.withColumn("batch_id", F.lit(batch_id))
        writer_opts = {"partitionOverwriteMode": "dynamic"}
        classified.write.mode("overwrite").options(**writer_opts).partitionBy("batch_id").parquet(log_path)
        (classified.where(F.col("status") == LATE).write.mode("overwrite").options(**writer_opts)
         .partitionBy("batch_id").parquet(late_path))
        judged.unpersist()

    query = (lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
    log = _saved_log(spark, log_path)
    if log is None:
        log = spark.createDataFrame([], "date date, status string, revenue bigint")
    return daily_late_summary(log)
