"""Python workers for whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marquee.session import ship_package

BATCH_ROWS, BATCH_BYTES = 500, 8 * 1024 * 1024


def prepare(spark: SparkSession) -> None:
    """Let workers import this package, and hand them texts in small batches.

    Spark's own limits are made for narrow rows: ten thousand long texts at a
    time take several hundred megabytes per task, outside the executor's heap.
    The limits stay set for the session.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
