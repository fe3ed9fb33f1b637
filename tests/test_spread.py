"""Joins with a key that holds most rows."""

import re

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.spread import spread_join


@pytest.fixture
def shuffled_joins(spark):
    """Joins that deal their rows out by key, as they do on large tables."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_of_a_large_key_are_joined_in_several_tasks(spark, shuffled_joins):
    rows = spark.range(1000).select("id", F.expr("case when id < 900 then 'hot' when id < 990 then 'k' || id end").alias("key"))
    films = spark.createDataFrame([("hot", 1), ("hot", 2), ("k950", 3), ("other", 4), (None, 5)], "title string, film int")
    joined = spread_join(rows, "key", films, "title", F.col("id") >= F.col("film"))
    plain = rows.join(films, (F.col("key") == F.col("title")) & (F.col("id") >= F.col("film")))
    assert joined.columns == plain.columns
    assert sorted(joined.collect()) == sorted(plain.collect())
    assert joined.where("key = 'hot'").select(F.spark_partition_id()).distinct().count() > 1


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_joined_without_sorting_them(spark, shuffled_joins):
    films = spark.createDataFrame([("k1", 1), ("k2", 2)], "title string, film int")
    plan = executed(spread_join(spark.range(100).select(F.concat(F.lit("k"), "id").alias("key")), "key", films, "title"))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_figures_of_a_film_are_dealt_out_among_its_genres(spark, shuffled_joins, sf001):
    plan = executed(jobs.approx_revenue_quantiles_by_genre(spark, sf001))
    assert len(re.findall(r"ShuffledHashJoin \[\w+#\d+, _slice#", plan)) == 2
