"""Adding promoted films equals a rebuild, table by table."""

import os
from collections import Counter

import pytest

import compare
from marquee import jobs
from marquee.plans import backfill, ingest
from marquee.plans import warehouse as W
from marquee.sources.batches import BatchTables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_rebuild(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    raw = jobs.raw_tables(spark, data_dir)
    gained = compare.rows_of_spark(jobs.backfill_promoted_films(spark, data_dir, scratch))
    new = ingest.promote_films(raw.film_temp, raw.film)
    tables = BatchTables(spark, scratch, "film")
    rebuilt = W.build_warehouse(raw.film.unionByName(new), raw.revenues).tables()
    for name, expected in {"film": raw.film.unionByName(new), **rebuilt}.items():
        got, want = compare.rows_of_spark(tables.read(name).select(expected.columns)), compare.rows_of_spark(expected)
        assert got == want, name + compare.diff(got, want)
    # Plain Python: revenue by cleaned title, for each new film.
    rows = [r for r in W.matched_revenues(raw.revenues).collect()]
    by_title = {}
    for r in rows:
        by_title.setdefault(r["_clean_title"], []).append(r)
    assert gained == Counter(compare._norm(x) for f in new.collect() for r in by_title.get(f.Title, []) for x in [
        (r.date, f.Title, f.imdbID, r.distributor, r.theaters, r.revenue)]) and gained
    assert jobs.backfill_promoted_films(spark, data_dir, scratch).count() == 0
    assert tables.read("film").count() == raw.film.count() + new.count()


def test_a_stopped_batch_is_never_read(spark, scratch):
    tables = BatchTables(spark, scratch, "b")
    tables.add({"a": spark.range(3), "b": spark.range(2)})
    spark.range(5).write.parquet(f"{scratch}/a/stopped")
    assert (tables.read("a").count(), tables.read("b").count()) == (3, 2)
    tables.add({"b": spark.range(1), "a": spark.range(1)})
    assert (tables.read("a").count(), tables.read("b").count(), len(tables.batches())) == (4, 3, 2)
