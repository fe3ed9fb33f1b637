"""Deterministic surrogate keys.

A key is the first 32 hex digits of SHA-256 over the table name and the
natural key, each part written as ``<length>:<value>`` or ``N`` for NULL.
Keys are therefore stable across rebuilds, and a bridge or fact can compute
the key of a genre, person or distributor from its name without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _part(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.length(c).cast("string"), F.lit(":"), c))


def surrogate_key(kind: str, *cols) -> Column:
    """Key of a dimension row of table ``kind`` identified by ``cols``."""
    parts = [F.lit(kind)] + [_part(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)
