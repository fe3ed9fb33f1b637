"""Per-title lookup status maintained from a stream of lookup responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.plans.ingest import OK, classify_responses
from marquee.schemas import LOOKUP_SCHEMA
from marquee.streaming.common import read_stream, run_available


def status_aggregates(classified: DataFrame) -> DataFrame:
    """Attempts, first and last fetch, latest status and any success per requested title.

    Every aggregate is order-insensitive (the latest status is chosen by
    ``max_by`` on (fetched_at, request_id)), so any split into batches gives
    the same result.
    """
    return classified.groupBy("requested_title").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status"),
        F.bool_or(F.col("status") == OK).alias("ever_ok"),
    )


def streaming_lookup_status(spark: SparkSession, source: str, store, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Run the status stream over all available input and return the status table.

    Aggregation state lives in Spark's state store under ``checkpoint``;
    after each micro-batch the full status table is saved in ``store`` as
    ``lookup_status`` (a new committed version per batch).
    """
    lookups = read_stream(spark, source, LOOKUP_SCHEMA, files_per_batch)
    statuses = status_aggregates(classify_responses(lookups))

    def save(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "lookup_status")

    query = (statuses.writeStream.outputMode("complete").foreachBatch(save)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return store.read("lookup_status")
