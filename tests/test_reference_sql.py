"""Every job that has a reference SQL definition returns the same rows as DuckDB, on clean and odd data."""

import os

import pytest

import compare
from marquee import jobs
from marquee.plans.sql import available, reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = compare.duck(data_dir)
    got = compare.rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = compare.rows_of_duck(con, reference_sql(name))
    assert got == want, compare.diff(got, want)
