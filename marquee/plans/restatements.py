"""What delivered revenue files changed: versions of reported figures, and moved dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee.functions import clean_title
from marquee.operators.latest import latest_by
from marquee.operators.membership import split_by_keys
from marquee.operators.scratch import Scratch
from marquee.plans.deliveries import saved_deliveries, upsert_revenues
from marquee.plans.views import revenue_tracker_view
from marquee.plans.warehouse import build_warehouse
from marquee.schemas import REVENUE_COLUMNS
from marquee.sources.revenue_csv import delivered_rows


def ids_of_several_rows(hashed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Hashes (``_id``) of ids that several rows of ``hashed`` hold or that are ``delivered``.

    Only hashes are grouped, so few bytes are held for each row of a large table.
    """
    repeated = hashed.groupBy("_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return repeated.select("_id").unionByName(delivered.select(F.xxhash64("id").alias("_id")))


def revenue_version_history(revenues: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each reported figure with the time it held: the revenue columns, ``valid_from, valid_to``.

    Loaded rows are versions without a start. A delivered row replaces all
    versions of its id that hold at the time, unless it repeats the only one.
    ``valid_to`` is NULL for versions that still hold. Rows without an id are
    never replaced. Only rows that share their id with other rows or deliveries
    are compared, so most of a large table is neither grouped nor sorted.
    """
    saved = Scratch(lines.sparkSession, "versions")
    figures = F.struct(*REVENUE_COLUMNS)
    delivered = saved.save(
        latest_by(delivered_rows(lines).where(F.col("id").isNotNull()), ["id", "received_at"], ["file_name", "line_number"]), "delivered")
    reports = delivered.select("id", "received_at", figures.alias("figures"))

    hashed = revenues.select(*REVENUE_COLUMNS, F.xxhash64("id").alias("_id"))
    several, single = split_by_keys(hashed, saved.save(ids_of_several_rows(hashed, delivered), "ids"), "_id")
    loaded = saved.save(several.select(*REVENUE_COLUMNS).distinct(), "loaded")

    # What held before the first delivery can only be repeated if it is a single version.
    before = (
        loaded.join(delivered.select("id").distinct(), "id", "left_semi").groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), F.first(figures).alias("figures"))
        .select("id", F.lit(None).cast("timestamp").alias("received_at"), F.when(F.col("versions") == 1, F.col("figures")).alias("figures"))
    )
    in_time = Window.partitionBy("id").orderBy(F.col("received_at").asc_nulls_first())
    changes = saved.save(
        reports.unionByName(before).withColumn("previous", F.lag("figures").over(in_time))
        .where(F.col("received_at").isNotNull() & ~F.col("figures").eqNullSafe(F.col("previous")))
        .select("id", "figures", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to")), "changes")
    replaced = changes.groupBy("id").agg(F.min("valid_from").alias("valid_to"))
    never = F.lit(None).cast("timestamp")
    untouched = single.select(*REVENUE_COLUMNS).unionByName(loaded.where(F.col("id").isNull()))
    return (
        loaded.where(F.col("id").isNotNull()).join(replaced, "id", "left")
        .select(*REVENUE_COLUMNS, never.alias("valid_from"), "valid_to")
        .unionByName(untouched.select("*", never.alias("valid_from"), never.alias("valid_to")))
        .unionByName(changes.select("figures.*", "valid_from", "valid_to"))
    )


def _with_figure(rows: DataFrame) -> DataFrame:
    """Add ``_figure``, a hash of the date and title under which the tracker sums a row."""
    return rows.withColumn("_figure", F.xxhash64("date", clean_title("title")))


def rows_of_changed_figures(revenues: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue rows of every daily figure that ``latest`` deliveries may change, and few others.

    Those are the figures of the delivered rows and of the rows they replace.
    """
    replaced, _ = split_by_keys(revenues, latest, "id")
    changed = _with_figure(replaced).select("_figure").unionByName(_with_figure(latest).select("_figure"))
    touched, _ = split_by_keys(_with_figure(revenues), changed, "_figure")
    return touched.drop("_figure")


def tracker_change_report(revenues: DataFrame, lines: DataFrame, film: DataFrame) -> DataFrame:
    """Daily tracker figures that the delivered files add, drop or change, old against new.

    Only figures that a delivery may change are summed, from all of their rows.
    Both trackers are stacked and grouped rather than joined, so undated figures
    need no special case.
    """
    latest = saved_deliveries(lines)
    touched = rows_of_changed_figures(revenues, latest)
    trackers = {"old": touched, "new": upsert_revenues(touched, latest)}
    old, new = (revenue_tracker_view(build_warehouse(film, rows)).withColumn("side", F.lit(side)) for side, rows in trackers.items())
    figures = [F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}")
               for name in ("theaters", "revenue") for side in trackers]
    changed = ~(F.col("old_theaters").eqNullSafe(F.col("new_theaters")) & F.col("old_revenue").eqNullSafe(F.col("new_revenue")))
    change = F.coalesce("new_revenue", F.lit(0)) - F.coalesce("old_revenue", F.lit(0))
    return old.unionByName(new).groupBy("date", "title").agg(*figures).where(changed).withColumn("revenue_change", change)
