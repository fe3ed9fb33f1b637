"""Streaming jobs against batch results and plain-Python versions, over several batches and a restart."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from marquee.plans import deliveries as D
from marquee.plans import ingest as I
from marquee.sources.raw import RawTables
from marquee.sources.store import TableStore
from marquee.streaming import daily_late, lookup_status, revenue_ingest, title_totals


def split_by_file(df, folder, key, groups):
    """Write a table as several Parquet files, one per group of ``key`` values, oldest first."""
    values = sorted(r[0] for r in df.select(key).distinct().collect())
    size = max(1, len(values) // groups)
    for i in range(0, len(values), size):
        part = values[i:i + size]
        df.where(F.col(key).isin(part)).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")
    return f"{folder}/*"


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return RawTables(spark, sf001)


def valid_lines(raw):
    lines = [tuple(r) for r in raw.revenue_csv.collect()]
    return brute.load_lines(lines)[0]


def test_lookup_status_equals_batch_summary(spark, raw, scratch):
    source = split_by_file(raw.lookups, scratch + "/src", "request_id", 4)
    store = TableStore(spark, scratch + "/store")
    got = lookup_status.streaming_lookup_status(spark, source, store, scratch + "/ck", files_per_batch=1)
    want = I.lookup_attempt_summary(raw.lookups)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_title_totals_with_restart(spark, raw, scratch):
    source = split_by_file(raw.revenue_csv, scratch + "/src", "file_name", 5)
    store = TableStore(spark, scratch + "/store")
    title_totals.streaming_title_totals(spark, source, store, scratch + "/ck", files_per_batch=2)
    got = title_totals.streaming_title_totals(spark, source, store, scratch + "/ck", files_per_batch=2)
    assert set(tuple(r) for r in got.collect()) == brute.title_totals(valid_lines(raw))


def test_daily_late_matches_file_by_file_rule(spark, raw, scratch):
    source = split_by_file(raw.revenue_csv, scratch + "/src", "file_name", 6)
    got = daily_late.streaming_daily_revenue_late(spark, source, scratch + "/out", scratch + "/ck", files_per_batch=3)
    assert set(tuple(r) for r in got.collect()) == brute.daily_late(valid_lines(raw))


def test_daily_late_single_batch(spark, raw, scratch):
    source = split_by_file(raw.revenue_csv, scratch + "/src", "file_name", 1)
    got = daily_late.streaming_daily_revenue_late(spark, source, scratch + "/out", scratch + "/ck")
    assert set(tuple(r) for r in got.collect()) == brute.daily_late(valid_lines(raw))


def test_revenue_ingest_equals_merge(spark, raw, scratch):
    source = split_by_file(raw.revenue_csv, scratch + "/src", "file_name", 4)
    store = TableStore(spark, scratch + "/store", seeds={"revenues_per_day": raw.path("revenues_per_day")})
    got = revenue_ingest.streaming_revenue_ingest(spark, source, store, scratch + "/ck", files_per_batch=2)
    want = D.merge_revenue_deliveries(raw.revenues, raw.revenue_csv)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_title_changes_retract_what_an_id_held(spark):
    """Lines made up for this test: a restated id, one repeated by an earlier delivery, and a line without an id."""
    header = "file_name string, line_number long, line string, received_at timestamp"

    def lines(day, *texts):
        time = dt.datetime(2025, 11, day)
        return spark.createDataFrame([(f"f{day}.csv", i, text, time) for i, text in enumerate(texts, 2)], header)

    first = title_totals.latest_changes(lines(2, "R1,2025-11-01,Tide,10,1,X", "R2,2025-11-01,Tide,5,1,X", ",2025-11-01,Tide,,1,X"), None)
    second = title_totals.latest_changes(lines(3, "R1,2025-11-01,Harbor2020 IMAX,7,1,X"), first)
    late = title_totals.latest_changes(lines(1, "R2,2025-11-01,Tide,99,1,X"), first)
    assert {tuple(r) for r in title_totals.title_deltas(first).collect()} == {("Tide", 3, 15, 2)}
    assert {tuple(r) for r in title_totals.title_deltas(second).collect()} == {("Tide", -1, -10, -1), ("Harbor", 1, 7, 1)}
    assert late.count() == 0
    assert "Pandas" not in second._jdf.queryExecution().toString()
