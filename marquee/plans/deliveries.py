"""Applying delivered revenue files to the loaded daily revenue table.

Deliveries upsert by report id: for every id that appears in a valid
delivered line, the latest delivery (by received_at, then file name, then
line number) replaces all loaded rows with that id. Rows of other ids,
including rows without an id, are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.functions import clean_title
from marquee.operators.latest import latest_by
from marquee.operators.membership import without_keys
from marquee.operators.scratch import Scratch
from marquee.schemas import REVENUE_COLUMNS
from marquee.sources.revenue_csv import delivered_rows

ORDER = ["received_at", "file_name", "line_number"]


def latest_deliveries(delivered: DataFrame) -> DataFrame:
    """The winning delivered row per non-NULL id, with its delivery order columns."""
    keyed = delivered.where(F.col("id").isNotNull())
    return latest_by(keyed, ["id"], ORDER, [c for c in REVENUE_COLUMNS if c != "id"] + ORDER)


def saved_deliveries(lines: DataFrame) -> DataFrame:
    """The winning delivered row per id, parsed once and saved for the steps that use it."""
    return Scratch(lines.sparkSession, "deliveries").save(latest_deliveries(delivered_rows(lines)), "latest")


def upsert_revenues(revenues: DataFrame, latest: DataFrame) -> DataFrame:
    """Loaded rows of untouched ids plus one latest row per delivered id."""
    return without_keys(revenues, latest, "id").unionByName(latest.select(*REVENUE_COLUMNS))


def merge_revenue_deliveries(revenues: DataFrame, lines: DataFrame) -> DataFrame:
    """The revenue table after upserting every valid delivered line, latest delivery winning."""
    return upsert_revenues(revenues, saved_deliveries(lines))


def apply_deliveries(store, lines: DataFrame) -> DataFrame:
    """Upsert delivered lines into the stored ``revenues_per_day``, each file once.

    ``delivery_index`` records, per id, the order key of the delivery now in
    the table; a delivery only replaces a row when it is later than the
    recorded one, so files applied out of order or twice give the same table.
    ``applied_files`` lists files already applied; they are skipped. Each
    table is written as a new committed version, so a run stopped halfway is
    simply run again.
    """
    if store.has("applied_files"):
        lines = lines.join(store.read("applied_files"), "file_name", "left_anti")
    candidates = latest_deliveries(delivered_rows(lines))
    if store.has("delivery_index"):
        index = store.read("delivery_index")
        known = index.select(F.col("id").alias("_id"), F.struct(*ORDER).alias("_seen"))
        joined = candidates.join(known, F.col("id") == F.col("_id"), "left")
        candidates = joined.where(F.col("_seen").isNull() | (F.struct(*ORDER) > F.col("_seen"))).drop("_id", "_seen")
    candidates = store.write(candidates, "delivery_candidates")
    merged = store.write(upsert_revenues(store.read("revenues_per_day"), candidates), "revenues_per_day")
    index_rows = candidates.select("id", *ORDER)
    if store.has("delivery_index"):
        old = store.read("delivery_index").join(index_rows.select(F.col("id").alias("_id")), F.col("id") == F.col("_id"), "left_anti")
        index_rows = old.unionByName(index_rows)
    store.write(index_rows, "delivery_index")
    store.append(lines.select("file_name").distinct(), "applied_files")
    return merged


# --------------------------------------------------------------------------
# Incremental maintenance of the daily revenue fact
# --------------------------------------------------------------------------

def fact_by_title(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """The daily revenue fact with names instead of keys, keeping the revenue row id.

    One row per revenue row with a distributor and per film row whose Title
    equals the cleaned revenue title; repeats kept.
    """
    rows = revenues.where(F.col("distributor").isNotNull()).select(
        F.col("id").alias("revenue_id"), "date", clean_title("title").alias("_t"), "distributor", "theaters", "revenue"
    )
    titles = film.select(F.col("Title").alias("title"))
    return rows.join(titles, F.col("_t") == F.col("title"), "inner").select(
        "revenue_id", "date", "title", "distributor", "theaters", "revenue"
    )


def refresh_fact_incrementally(previous_fact: DataFrame, changed: DataFrame, film: DataFrame) -> DataFrame:
    """Replace the fact rows of changed ids only.

    ``previous_fact`` is a fact from :func:`fact_by_title`; ``changed`` holds
    the new revenue rows of every id that changed (one per id after an
    upsert). Rows of other ids are carried over untouched, so the result
    equals a full rebuild over the merged revenue.
    """
    ids = changed.select(F.col("id").alias("revenue_id"))
    return without_keys(previous_fact, ids, "revenue_id").unionByName(fact_by_title(changed, film))


def incremental_warehouse_refresh(revenues: DataFrame, lines: DataFrame, film: DataFrame) -> DataFrame:
    """Fact over the merged revenue, maintained incrementally from the fact of the old revenue."""
    latest = saved_deliveries(lines).select(*REVENUE_COLUMNS)
    previous = Scratch(film.sparkSession, "previous-fact").save(fact_by_title(revenues, film), "fact")
    fact = refresh_fact_incrementally(previous, latest, film)
    return fact.select("date", "title", "distributor", "theaters", "revenue")
