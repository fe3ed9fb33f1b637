"""Applying deliveries to a revenue table stored in parts, with a log of what each file replaced.

Stored rows carry the file, line and time of the delivery they came from. That
ties a restated figure to the one it replaces, and makes applying a file twice
harmless: a delivered row only counts if it is later than what its id holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee.operators.membership import split_by_keys
from marquee.operators.scratch import Scratch
from marquee.plans.deliveries import ORDER
from marquee.schemas import REVENUE_COLUMNS
from marquee.sources.batches import BatchTables
from marquee.sources.parts import PartedTable
from marquee.sources.revenue_csv import delivered_rows

LOADED = "revenues_per_day"


def create_revenue_parts(table: PartedTable, revenues: DataFrame) -> None:
    """Store loaded revenue rows, which come from no delivery."""
    none = {"received_at": "timestamp", "file_name": "string", "line_number": "long"}
    table.create(revenues.select(*REVENUE_COLUMNS, *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()]))


def replacements(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Every delivered row that takes effect, with what its id held just before.

    Adds ``replaces`` (file of the row before it, ``revenues_per_day`` for loaded
    rows, NULL for a new id), ``changed`` (a replaced row differs), the
    ``revenue_change``, and ``last`` for the row that its id ends up with.
    """
    figures = F.struct(*REVENUE_COLUMNS)
    restated, _ = split_by_keys(stored, delivered, "id")
    held = restated.join(delivered.select("id").distinct(), "id", "left_semi").groupBy("id").agg(
        F.min(figures).alias("least"), F.max(figures).alias("greatest"), F.sum(F.coalesce("revenue", F.lit(0))).alias("held_revenue"),
        F.coalesce(F.max("file_name"), F.lit(LOADED)).alias("held_file"), F.max(F.struct(*ORDER)).alias("seen"))
    new = delivered.join(held, "id", "left").where(F.col("seen.file_name").isNull() | (F.struct(*ORDER) > F.col("seen")))
    in_order = Window.partitionBy("id").orderBy(*ORDER)
    before = new.withColumns({
        "figures": figures, "previous": F.lag(figures).over(in_order), "previous_file": F.lag("file_name").over(in_order),
        "last": F.lead("file_name").over(in_order).isNull()})
    follows = F.col("previous_file").isNotNull()
    differs = F.when(follows, ~F.col("previous").eqNullSafe(F.col("figures"))).otherwise(
        F.col("held_file").isNotNull() & ~(F.col("least").eqNullSafe(F.col("figures")) & F.col("greatest").eqNullSafe(F.col("figures"))))
    replaced = F.when(follows, F.col("previous.revenue")).otherwise(F.col("held_revenue"))
    return before.select(
        *REVENUE_COLUMNS, *ORDER, F.coalesce("previous_file", "held_file").alias("replaces"), differs.alias("changed"),
        (F.coalesce("revenue", F.lit(0)) - F.coalesce(replaced, F.lit(0))).alias("revenue_change"), "last")


def delivery_load_log(table: PartedTable, log: BatchTables, lines: DataFrame) -> DataFrame:
    """Apply delivered lines to the stored revenue and return what all files so far replaced.

    One row per file and file replaced: ``file_name, replaces, rows, changed,
    revenue_change``. Only parts of the table that hold delivered ids are read
    and rewritten. Replacements are logged before the table changes. If a run
    stops in between, the next one logs the same rows again, and they count once.
    """
    delivered = Scratch(table.spark, "delivered").save(delivered_rows(lines).where("id is not null"), "rows")
    log.add({"replacements": replacements(delivered, table.read(table.parts_of(delivered)))})
    newest = log.spark.read.parquet(f"{log.root}/replacements/{log.batches()[-1]}")
    table.upsert(newest.where("last").select(*REVENUE_COLUMNS, *ORDER))
    once = log.read("replacements").select("file_name", "line_number", "id", "replaces", "changed", "revenue_change").distinct()
    return once.groupBy("file_name", "replaces").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("changed").alias("changed"), F.sum("revenue_change").alias("revenue_change"))
