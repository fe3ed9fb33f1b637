"""Saving the warehouse, publishing views, exporting the tracker and the nightly run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans import refresh as R
from marquee.plans import views as V
from marquee.plans.warehouse import TABLES, build_warehouse
from marquee.schemas import RAW_SCHEMAS
from marquee.sources.raw import RawTables
from marquee.sources.store import TableStore


def raw_store(spark, data_dir, root):
    raw = RawTables(spark, data_dir)
    return raw, TableStore(spark, root, seeds={t: raw.path(t) for t in RAW_SCHEMAS}, schemas=RAW_SCHEMAS)


def counts(df, key):
    return {r[key]: r["rows"] for r in df.collect()}


def test_refresh_twice_same_counts_and_views(spark, sf001, scratch):
    raw, store = raw_store(spark, sf001, scratch)
    first = counts(R.warehouse_counts(R.refresh_warehouse(raw.film, raw.revenues, store)), "table_name")
    again = R.refresh_warehouse(raw.film, raw.revenues, store)
    assert counts(R.warehouse_counts(again), "table_name") == first and set(first) == set(TABLES)
    published = counts(R.register_views(spark, R.saved_warehouse(store)), "view_name")
    lazy = build_warehouse(raw.film, raw.revenues)
    for name, view in V.VIEWS.items():
        assert spark.sql(f"SELECT * FROM {name}").count() == published[name] == view(lazy).count()


def test_export_replaces_only_written_months(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    wh = build_warehouse(raw.film, raw.revenues)
    path = f"{scratch}/export"
    full = Counter(tuple(r) for r in R.export_revenue_tracker(wh, path).collect())
    one_month = V.revenue_tracker_view(wh).where((F.year("date") == 2020) & (F.month("date") == 1))
    changed = one_month.withColumn("revenue", F.col("revenue") + 1)
    (changed.select(F.year("date").alias("year"), F.month("date").alias("month"), "date", "title", "theaters", "revenue")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))
    back = Counter(tuple(r) for r in R.read_revenue_tracker_export(spark, path).collect())
    untouched = Counter({k: v for k, v in full.items() if (k[0], k[1]) != (2020, 1)})
    assert Counter({k: v for k, v in back.items() if (k[0], k[1]) != (2020, 1)}) == untouched
    assert sum(v for k, v in back.items() if (k[0], k[1]) == (2020, 1)) == one_month.count()


def test_nightly_rerun_resumes(spark, sf001, scratch):
    raw, store = raw_store(spark, sf001, scratch)
    first = counts(R.nightly_refresh(store, "night-1"), "table_name")
    steps = {r["step"] for r in store.read("run_log").collect()}
    assert steps == set(R.NIGHTLY_STEPS)
    film_versions = store.committed_path("film")
    second = counts(R.nightly_refresh(store, "night-1"), "table_name")
    assert second == first and store.committed_path("film") == film_versions
    assert list(first)[:3] == ["revenues_per_day", "film", "film_temp"]


def test_nightly_run_resumes_after_a_stop(spark, sf001, scratch, monkeypatch):
    from marquee import jobs
    from marquee.plans import refresh as R

    def stop(*args):
        raise RuntimeError("stopped")

    folder = f"{scratch}/nightly"
    with monkeypatch.context() as patch:
        patch.setattr(R, "refresh_warehouse", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.nightly_refresh(spark, sf001, folder)
    with monkeypatch.context() as patch:
        patch.setattr(R, "apply_deliveries", stop)  # finished before the stop, so not run again
        patch.setattr(R, "ingest_increment", stop)
        report = {r["table_name"]: r["rows"] for r in jobs.nightly_refresh(spark, sf001, folder).collect()}
    assert report["fact_daily_revenue"] > 0
    spark.catalog.dropTempView("revenue_for_genre")
    jobs.nightly_refresh(spark, sf001, folder)
    assert spark.table("revenue_for_genre").count() > 0
