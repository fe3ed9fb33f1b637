"""Keep the daily revenue table upserted from a stream of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.deliveries import apply_deliveries
from marquee.schemas import REVENUE_CSV_SCHEMA
from marquee.sources.revenue_csv import revenue_line_quarantine
from marquee.streaming.common import read_stream, run_available


def streaming_revenue_ingest(spark: SparkSession, source: str, store, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Upsert each micro-batch of delivered lines into ``revenues_per_day`` in ``store``.

    Bad lines go to ``revenue_quarantine``. Files already applied are
    skipped and later deliveries of an id always win (see
    :func:`marquee.plans.deliveries.apply_deliveries`), so a replayed batch
    or a restart changes nothing that was already applied.
    """
    lines = read_stream(spark, source, REVENUE_CSV_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if store.has("revenue_quarantine"):
            seen = store.read("revenue_quarantine").select("file_name", "line_number")
            bad = revenue_line_quarantine(batch).join(seen, ["file_name", "line_number"], "left_anti")
        else:
            bad = revenue_line_quarantine(batch)
        store.append(bad, "revenue_quarantine")
        apply_deliveries(store, batch)
        batch.unpersist()

    query = (lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
    return store.read("revenues_per_day")
