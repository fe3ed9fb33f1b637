"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SLICES = 16


def spread_join(rows: DataFrame, key: str, others: DataFrame, other_key: str, condition: Column | None = None) -> DataFrame:
    """Inner join of ``rows`` with the much smaller ``others`` on equal keys and ``condition``.

    A plain join brings all rows of a key into one task. Here they are dealt
    into ``SLICES`` slices by the partition they come from, and ``others`` is
    repeated for each slice. That costs less than counting the rows of each key
    first, where keys are computed from text, and keeps similar rows together,
    which compress well. Each task holds its part of ``others`` in a hash table
    and reads past it, so the many ``rows`` are never sorted.
    """
    dealt = rows.withColumn("_slice", F.spark_partition_id() % SLICES)
    repeated = others.withColumn("_other_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    matches = (F.col(key) == F.col(other_key)) & (F.col("_slice") == F.col("_other_slice"))
    joined = dealt.join(repeated.hint("shuffle_hash"), matches if condition is None else matches & condition)
    return joined.drop("_slice", "_other_slice")
