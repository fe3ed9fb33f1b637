"""Saving the warehouse, publishing its views, exporting and the nightly run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.plans import views as V
from marquee.plans import warehouse as W
from marquee.plans.deliveries import apply_deliveries
from marquee.plans.ingest import ingest_increment


def _counts(pairs: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    """One row per (name, row count of its DataFrame), as a DataFrame."""
    out = None
    for name, df in pairs:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def _by_date(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("date", "dim_film_id").sortWithinPartitions("date")


def refresh_warehouse(film: DataFrame, revenues: DataFrame, store) -> W.Warehouse:
    """Rebuild all ten warehouse tables and save each as a new version in ``store``.

    Dimensions are saved first and the bridges and facts are built from the
    saved dimensions, so every key in a dependant resolves to a saved row.
    The daily revenue fact is range-partitioned and sorted by date, so the
    Parquet min/max statistics let date-range readers skip whole files and
    row groups.
    """
    dim_film = store.write(W.dim_film(film), "dim_film")
    dims = {
        "dim_film": dim_film,
        "dim_genre": store.write(W.dim_genre(film), "dim_genre"),
        "dim_person": store.write(W.dim_person(film), "dim_person"),
        "dim_distributor": store.write(W.dim_distributor(revenues), "dim_distributor"),
    }
    fact = W.fact_daily_revenue(revenues, dim_film, arrange=_by_date)
    dependants = {
        "film_genre": store.write(W.film_genre(film, dim_film), "film_genre"),
        "dim_director": store.write(W.dim_director(film, dim_film), "dim_director"),
        "dim_actor": store.write(W.dim_actor(film, dim_film), "dim_actor"),
        "dim_writer": store.write(W.dim_writer(film, dim_film), "dim_writer"),
        "fact_daily_revenue": store.write(fact, "fact_daily_revenue"),
        "fact_rating": store.write(W.fact_rating(film, dim_film), "fact_rating"),
    }
    return W.Warehouse(**dims, **dependants)


def warehouse_counts(wh: W.Warehouse) -> DataFrame:
    """Row count of each warehouse table."""
    return _counts(list(wh.tables().items()), "table_name")


def saved_warehouse(store) -> W.Warehouse:
    """The warehouse tables as last saved in ``store``."""
    return W.Warehouse(**{t: store.read(t) for t in W.TABLES})


def register_views(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """Publish the ten analytic views as temporary views; returns their row counts."""
    for name, view in V.VIEWS.items():
        view(wh).createOrReplaceTempView(name)
    return _counts([(name, spark.table(name)) for name in V.VIEWS], "view_name")


# Files that a month may be written to side by side.
EXPORT_FILES = 16


def export_revenue_tracker(wh: W.Warehouse, path: str) -> DataFrame:
    """Write the daily tracker as Parquet folders split by year and month.

    Only the year-month folders present in the new output are replaced
    (dynamic partition overwrite); other months stay as they are.
    """
    tracker = V.revenue_tracker_view(wh)
    out = tracker.select(
        F.year("date").alias("year"), F.month("date").alias("month"), "date", "title", "theaters", "revenue")
    (out.repartition("year", "month", F.pmod(F.xxhash64("title"), F.lit(EXPORT_FILES))).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))
    return read_revenue_tracker_export(wh.dim_film.sparkSession, path)


def read_revenue_tracker_export(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.parquet(path)
    return back.select(F.col("year").cast("int"), F.col("month").cast("int"), "date", "title", "theaters", "revenue")


NIGHTLY_STEPS = ["merge_deliveries", "enrich", "rebuild", "publish"]


def _done_steps(store, run_id: str) -> set[str]:
    if not store.has("run_log"):
        return set()
    rows = store.read("run_log").where(F.col("run_id") == run_id).select("step").distinct().collect()
    return {r["step"] for r in rows}


def _mark_done(store, run_id: str, step: str) -> None:
    spark = store.spark
    row = spark.createDataFrame([(run_id, step, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                "run_id string, step string, finished_at timestamp")
    store.append(row, "run_log")


def nightly_refresh(store, run_id: str) -> DataFrame:
    """The scheduled run: merge deliveries, enrich pending titles, rebuild, publish.

    Each finished step is recorded in ``run_log`` under ``run_id``; running
    again with the same ``run_id`` after a failure skips the finished steps
    and resumes at the failed one. Returns, and saves as ``run_report``, the
    row count of every table written.
    """
    spark = store.spark
    done = _done_steps(store, run_id)
    if "merge_deliveries" not in done:
        apply_deliveries(store, store.read("revenue_csv"))
        _mark_done(store, run_id, "merge_deliveries")
    if "enrich" not in done:
        ingest_increment(store)
        _mark_done(store, run_id, "enrich")
    if "rebuild" not in done:
        refresh_warehouse(store.read("film"), store.read("revenues_per_day"), store)
        _mark_done(store, run_id, "rebuild")
    wh = saved_warehouse(store)
    register_views(spark, wh)  # views live as long as a session, so every run publishes them
    if "publish" not in done:
        _mark_done(store, run_id, "publish")
    raw = [(t, store.read(t)) for t in ["revenues_per_day", "film", "film_temp"]]
    report = _counts(raw + list(wh.tables().items()), "table_name")
    return store.write(report, "run_report")
