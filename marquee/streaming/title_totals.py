"""Running revenue per cleaned title over a stream of delivered revenue lines.

For each report id only its latest delivered row counts. Each micro-batch keeps
the latest row of every id that it changes, next to the row it replaces. The
title totals are maintained from these changes instead of being recomputed from
all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.functions import clean_title
from marquee.operators.latest import latest_by
from marquee.schemas import REVENUE_CSV_SCHEMA
from marquee.sources.revenue_csv import delivered_rows
from marquee.streaming.common import read_stream, run_available

ORDER = ["received_at", "file_name", "line_number"]
CHANGES, TOTALS = "title_changes", "running_totals"


def delivery_keyed(lines: DataFrame) -> DataFrame:
    """Valid delivered rows keyed by id; a row without id is keyed by its own line."""
    rows = delivered_rows(lines)
    key = F.coalesce(
        F.concat(F.lit("id:"), F.col("id")),
        F.concat(F.lit("line:"), F.col("file_name"), F.lit(":"), F.col("line_number").cast("string")),
    )
    return rows.select(key.alias("key"), *ORDER, "title", "revenue")


def latest_changes(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The latest row of every id that ``lines`` change, with the row it replaces as ``old`` (NULL for a new id)."""
    newest = latest_by(delivery_keyed(lines), ["key"], ORDER).withColumn("title", clean_title("title"))
    if earlier is None:
        return newest.withColumn("old", F.lit(None).cast("struct<title: string, revenue: bigint>"))
    held = earlier.groupBy("key").agg(
        F.max(F.struct(*ORDER)).alias("seen"), F.max_by(F.struct("title", "revenue"), F.struct(*ORDER)).alias("old"))
    return newest.join(held, "key", "left").where(F.col("seen").isNull() | (F.struct(*ORDER) > F.col("seen"))).drop("seen")


def title_deltas(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to each title: ``title, rows, revenue_sum, valued``."""
    added = changes.select(F.lit(1).alias("sign"), "title", "revenue")
    retracted = changes.where(F.col("old").isNotNull()).select(F.lit(-1).alias("sign"), "old.title", "old.revenue")
    return added.unionByName(retracted).groupBy("title").agg(
        F.sum("sign").alias("rows"), F.sum(F.col("sign") * F.coalesce("revenue", F.lit(0))).alias("revenue_sum"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("sign")).otherwise(0)).alias("valued"))


def merge_totals(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Title totals after adding a batch of deltas (titles matched null-safely)."""
    if previous is not None:
        deltas = previous.unionByName(deltas).groupBy("title").agg(
            F.sum("rows").alias("rows"), F.sum("revenue_sum").alias("revenue_sum"), F.sum("valued").alias("valued"))
    return deltas.where(F.col("rows") != 0)


def totals_view(totals: DataFrame) -> DataFrame:
    return totals.select("title", "rows", F.when(F.col("valued") > 0, F.col("revenue_sum")).alias("revenue"))


def streaming_title_totals(spark: SparkSession, source: str, store, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the totals stream over all available delivered lines; returns the totals.

    Changes and totals are saved once per micro-batch under the batch's own
    version number, so a batch replayed after a failure finds its totals
    committed and is not counted twice.
    """
    lines = read_stream(spark, source, REVENUE_CSV_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.is_committed(TOTALS, version):
            return
        changes = store.write(latest_changes(batch, store.read_before(CHANGES, version)), CHANGES, version=version)
        previous = store.read(TOTALS) if store.has(TOTALS) else None
        store.write(merge_totals(previous, title_deltas(changes)), TOTALS, version=version)

    query = (lines.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    if not store.has(TOTALS):
        return totals_view(spark.createDataFrame([], "title string, rows bigint, revenue_sum bigint, valued bigint"))
    return totals_view(store.read(TOTALS))
