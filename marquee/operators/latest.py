"""Latest row per key without a window: a max_by aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order`` tuple.

    Implemented as ``max_by(struct(values), struct(order))`` so Spark combines
    partial results before the shuffle; a key with very many rows never has
    to be sorted or buffered by one task, unlike a row_number window.
    Order columns should be unique within a key (ties pick any maximal row).
    """
    keys = list(keys)
    values = [c for c in (value_cols if value_cols is not None else df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    ordering = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, ordering).alias("_latest"))
        .select(*keys, *[F.col("_latest")[c].alias(c) for c in values])
    )
