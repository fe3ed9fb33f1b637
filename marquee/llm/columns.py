"""Column expressions shared by the operators that stay in Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# ASCII white space: space and 0x09 to 0x0D.
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters without ASCII white space; none for an empty text."""
    return F.array_remove(F.split(text, SPACE), "")


def upto(count: Column) -> Column:
    """The numbers from 0 to ``count - 1``; none if ``count`` is 0 or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
