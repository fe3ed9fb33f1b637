"""Delivered revenue files: parsing, quarantine and merges against plain-Python versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from marquee.plans import deliveries as D
from marquee.schemas import REVENUE_CSV_SCHEMA, REVENUE_COLUMNS
from marquee.sources import revenue_csv as RC
from marquee.sources.raw import RawTables
from marquee.sources.store import TableStore

# Made-up delivery lines covering each rule.
ODD_LINES = [
    "id,date,title,revenue,theaters,distributor",
    'a1,2025-01-02,"Comma, Title",10,5,North',
    'a2,2025-01-02,"Say ""Hi""",-3,,"East, Inc."',
    "a3,2025-02-30,Bad Day,1,1,North",
    "a4,02/01/2025,Foreign,1,1,North",
    "a5,2025-01-02,Float,1e6,1,North",
    "a6,2025-01-02,Comma,12,5,1,North",
    "a7,2025-01-02,Short,1,North",
    'a8,2025-01-02,"Open,1,1,North',
    "",
    ",,,,,",
    "a9,2025-01-02, padded ,99999999999999999999,1,North",
    "a10,2025-01-03,Fine,,,",
]


def odd_lines(spark):
    import datetime as dt
    rows = [("drop/x.csv", i + 1, line, dt.datetime(2025, 1, 3, 8, 0)) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, REVENUE_CSV_SCHEMA)


def _valid_and_bad(spark, lines_df):
    lines = [tuple(r) for r in lines_df.collect()]
    return lines, brute.load_lines(lines)


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_load_and_quarantine_cover_every_line(spark, sf001, which):
    lines_df = odd_lines(spark) if which == "odd" else RawTables(spark, sf001).revenue_csv
    lines, (valid, bad) = _valid_and_bad(spark, lines_df)
    got_valid = Counter(tuple(r) for r in RC.load_revenue_csv(lines_df).collect())
    want_valid = Counter((v[0], v[1]) + tuple(v[3:]) for v in valid)
    assert got_valid == want_valid
    got_bad = Counter(tuple(r) for r in RC.revenue_line_quarantine(lines_df).collect())
    assert got_bad == Counter(bad)
    data_lines = sum(1 for f, n, line, _ in lines if n != 1 and line != "")
    assert sum(got_valid.values()) + sum(got_bad.values()) == data_lines


def test_odd_line_reasons(spark):
    got = {r["line_number"]: r["reason"] for r in RC.revenue_line_quarantine(odd_lines(spark)).collect()}
    assert got == {4: "bad_date", 5: "bad_date", 6: "bad_revenue", 7: "field_count", 8: "field_count",
                   9: "bad_quote", 12: "bad_revenue"}


def test_merge_matches_brute_force(spark, sf001):
    raw = RawTables(spark, sf001)
    lines, (valid, _) = _valid_and_bad(spark, raw.revenue_csv)
    revenues = [tuple(r) for r in raw.revenues.collect()]
    want = Counter(brute.merge(revenues, valid))
    got = Counter(tuple(r) for r in D.merge_revenue_deliveries(raw.revenues, raw.revenue_csv).collect())
    assert got == want


def test_merge_is_idempotent(spark, sf001):
    raw = RawTables(spark, sf001)
    once = D.merge_revenue_deliveries(raw.revenues, raw.revenue_csv).cache()
    twice = D.merge_revenue_deliveries(once, raw.revenue_csv)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


def test_incremental_fact_equals_full_rebuild(spark, sf001):
    raw = RawTables(spark, sf001)
    incremental = D.incremental_warehouse_refresh(raw.revenues, raw.revenue_csv, raw.film)
    merged = D.merge_revenue_deliveries(raw.revenues, raw.revenue_csv)
    full = D.fact_by_title(merged, raw.film).drop("revenue_id")
    assert Counter(tuple(r) for r in incremental.collect()) == Counter(tuple(r) for r in full.collect())


def test_apply_deliveries_in_parts_and_again(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    want = Counter(tuple(r) for r in D.merge_revenue_deliveries(raw.revenues, raw.revenue_csv).collect())
    store = TableStore(spark, scratch, seeds={"revenues_per_day": raw.path("revenues_per_day")})
    files = sorted(r[0] for r in raw.revenue_csv.select("file_name").distinct().collect())
    half = files[len(files) // 2]
    late_first = raw.revenue_csv.where(F.col("file_name") >= half)
    early = raw.revenue_csv.where(F.col("file_name") < half)
    D.apply_deliveries(store, late_first)
    D.apply_deliveries(store, early)
    result = D.apply_deliveries(store, raw.revenue_csv)
    assert Counter(tuple(r) for r in result.select(*REVENUE_COLUMNS).collect()) == want


def test_read_delivery_files_and_load(spark, scratch):
    # Two made-up delivery files written as plain CSV text.
    import os
    os.makedirs(f"{scratch}/drop/2025-01-02")
    with open(f"{scratch}/drop/2025-01-02/a.csv", "w") as fh:
        fh.write("id,date,title,revenue,theaters,distributor\nb1,2025-01-01,\"One, Two\",5,3,North\nb2,bad,X,1,1,N\n")
    with open(f"{scratch}/drop/2025-01-02/b.csv", "w") as fh:
        fh.write("id,date,title,revenue,theaters,distributor\r\nb3,2025-01-01,Three,,,\r\n")
    lines = RC.read_delivery_files(spark, f"{scratch}/drop/*/*.csv")
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_number"], r["line"]) for r in lines.collect())
    assert got == [("a.csv", 1, "id,date,title,revenue,theaters,distributor"), ("a.csv", 2, 'b1,2025-01-01,"One, Two",5,3,North'),
                   ("a.csv", 3, "b2,bad,X,1,1,N"), ("b.csv", 1, "id,date,title,revenue,theaters,distributor"),
                   ("b.csv", 2, "b3,2025-01-01,Three,,,")]
    store = TableStore(spark, f"{scratch}/store")
    valid, bad = RC.load_deliveries(store, lines)
    assert sorted(r["id"] for r in valid.collect()) == sorted(r["id"] for r in store.read("revenues_per_day").collect()) == ["b1", "b3"]
    assert [(r["line_number"], r["reason"]) for r in bad.collect()] == [(3, "bad_date")]


def test_read_revenues_csv_and_raw_tables(spark, scratch):
    # One made-up delivery file.
    import os
    from marquee.sources.documents import create_raw_tables
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/d.csv", "w") as fh:
        fh.write("id,date,title,revenue,theaters,distributor\nc1,2025-03-01,T,7,1,D\nc2,2025-03-01,T,7.5,1,D\n")
    rows, bad = RC.read_revenues_csv(spark, f"{scratch}/in/*.csv")
    assert [r["id"] for r in rows.collect()] == ["c1"] and [r["reason"] for r in bad.collect()] == ["bad_revenue"]
    store = TableStore(spark, f"{scratch}/raw")
    assert sorted(create_raw_tables(store)) == sorted(["film", "film_temp", "revenues_per_day", "revenue_csv", "lookup_responses"])
    assert create_raw_tables(store) == []
    assert store.read("film").count() == 0 and len(store.read("film").columns) == 26


def test_loose_title_match_matches_python(spark, sf001):
    import unicodedata

    from marquee.plans.quality import loose_title_match

    raw = RawTables(spark, sf001)

    def loose(t):
        c = brute.clean(t)
        return " ".join(unicodedata.normalize("NFKC", c).casefold().split())

    film_titles = {r[0] for r in raw.film.select("Title").collect() if r[0] is not None}
    revenue_titles = {r[0] for r in raw.revenues.select("title").collect() if r[0] is not None}
    by_key = {}
    for f in film_titles:
        by_key.setdefault(loose(f), set()).add(f)
    want = set()
    for t in revenue_titles:
        if brute.clean(t) in film_titles:
            continue
        k = loose(t)
        if k:
            want |= {(t, f) for f in by_key.get(k, ())}
    got = {tuple(r) for r in loose_title_match(raw.revenues, raw.film).collect()}
    assert got == want


def test_very_long_quoted_fields(spark):
    import datetime as dt

    quotes = '""' * 20_000
    lines = [("drop/y.csv", 2, f'b1,2025-01-02,"a,{quotes},z",10,5,North', dt.datetime(2025, 1, 3)),
             ("drop/y.csv", 3, f'b2,2025-01-02,"a,{quotes},z,10,5,North', dt.datetime(2025, 1, 3))]
    frame = spark.createDataFrame(lines, REVENUE_CSV_SCHEMA)
    good = RC.load_revenue_csv(frame).collect()
    assert [(r["id"], r["title"]) for r in good] == [("b1", "a," + '"' * 20_000 + ",z")]
    assert [(r["line_number"], r["reason"]) for r in RC.revenue_line_quarantine(frame).collect()] == [(3, "bad_quote")]


def test_jobs_write_what_they_return(spark, sf001, scratch):
    from marquee import jobs

    raw = jobs.raw_tables(spark, sf001)
    merged = jobs.merge_revenue_deliveries(spark, sf001, scratch)
    want = Counter(tuple(r) for r in D.merge_revenue_deliveries(raw.revenues, raw.revenue_csv).collect())
    assert Counter(tuple(r) for r in merged.collect()) == want
    again = jobs.merge_revenue_deliveries(spark, sf001, scratch)
    assert Counter(tuple(r) for r in again.collect()) == want


def test_upsert_shuffles_few_of_the_loaded_rows(spark, scratch):
    loaded = spark.range(20000).selectExpr("'made up ' || id id", "date'2024-01-01' date", "'t' title", "id revenue", "'1' theaters", "'d' distributor")
    loaded.write.parquet(f"{scratch}/loaded")
    loaded = spark.read.parquet(f"{scratch}/loaded")
    merged = D.upsert_revenues(loaded, loaded.where("revenue < 10").withColumn("revenue", F.lit(-1).cast("long")))
    assert merged.count() == 20000 and merged.where("revenue = -1").count() == 10
    assert "_bits" in merged._jdf.queryExecution().optimizedPlan().toString()


def test_incremental_fact_joins_only_rows_that_may_have_changed(spark, sf001):
    raw = RawTables(spark, sf001)
    fact = D.incremental_warehouse_refresh(raw.revenues, raw.revenue_csv, raw.film)
    assert "_bits" in fact._jdf.queryExecution().optimizedPlan().toString()
