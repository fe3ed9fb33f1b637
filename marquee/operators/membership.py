"""Filters by whether another table holds a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Bits that stand for all keys in split_by_keys: 16 MB however many keys there are.
KEY_BITS = 1 << 27


def not_in_filter(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is NOT IN ``right.right_col``.

    SQL's null-aware rule: with an empty right side every row is kept, NULL
    included; if the right side holds a NULL no row is kept; otherwise a row is
    kept when its value is not NULL and matches nothing. The anti join is a
    plain equi-join that Spark may shuffle or broadcast as sizes dictate, and
    the two facts about the right side are scalar subqueries, so nothing
    passes through the driver.
    """
    rv = F.col(right_col)
    stats = right.agg(F.count(F.lit(1)).alias("n"), F.count_if(rv.isNull()).alias("nulls"))
    n_right = stats.select("n").scalar()
    n_null = stats.select("nulls").scalar()
    distinct_right = right.where(rv.isNotNull()).select(rv.alias("_r")).distinct()
    anti = left.join(distinct_right, F.col(left_col) == F.col("_r"), "left_anti")
    return anti.where((n_right == 0) | ((n_null == 0) & F.col(left_col).isNotNull()))


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be among ``keys``, and those whose ``key`` surely is not.

    Every key sets one bit, chosen by its hash, and a row whose bit is not set
    has no partner. The bits go to all tasks, so no row is shuffled. A join of
    the first part alone then moves few rows of a large table where few change.
    """
    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(KEY_BITS))

    def word(value: Column) -> Column:
        return F.shiftright(place(value), 6)

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (place(value) % 64).cast("int"))

    k = F.col(key)
    words = keys.where(k.isNotNull()).groupBy(word(k).alias("_word")).agg(F.bit_or(bit(k)).alias("_bits"))
    marked = rows.join(F.broadcast(words), word(k) == F.col("_word"), "left")
    maybe = k.isNotNull() & F.coalesce(F.col("_bits").bitwiseAND(bit(k)) != 0, F.lit(False))
    return marked.where(maybe).select(*rows.columns), marked.where(~maybe).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is NULL or not among ``keys``."""
    maybe, others = split_by_keys(rows, keys, key)
    return maybe.join(keys.select(key), key, "left_anti").unionByName(others)
