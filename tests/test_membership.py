"""Filters by the keys of another table."""

from pyspark.sql import functions as F

from marquee.operators.membership import split_by_keys, without_keys


def test_rows_without_keys_equal_an_anti_join(spark):
    rows = spark.range(3000).select(F.expr("case when id % 100 > 0 then 'r' || id % 900 end").alias("key"), "id")
    keys = spark.range(0, 3000, 7).select(F.expr("'r' || id").alias("key")).unionByName(spark.createDataFrame([(None,), ("r7",)], "key string"))
    got = without_keys(rows, keys, "key")
    assert got.columns == ["key", "id"]
    assert sorted(got.collect(), key=lambda r: r.id) == sorted(rows.join(keys, "key", "left_anti").select("key", "id").collect(), key=lambda r: r.id)


def test_only_rows_that_may_have_a_partner_are_joined(spark):
    rows, keys = spark.range(10000).withColumnRenamed("id", "key"), spark.range(50).withColumnRenamed("id", "key")
    maybe, others = split_by_keys(rows, keys, "key")
    assert 50 <= maybe.count() < 60 and maybe.count() + others.count() == 10000
    assert maybe.where("key < 50").count() == 50
