"""Finding the film that a misspelt revenue title means.

A title cut into four pieces keeps two of them whole under any two edits. Titles
are therefore looked up by pairs of pieces, and only those that share a pair
with a spelling are compared in full. A title has six pairs whatever its length,
and as two pieces hold half of its characters, few unrelated titles share one.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, functions as F

from marquee.functions import clean_title
from marquee.functions.unicode import nfkc_casefold_spaces

EDITS = 2
PIECES = EDITS + 2
MIN_LENGTH = 8


def title_spellings(revenues: DataFrame, *by: Column) -> DataFrame:
    """Revenue rows and their revenue per folded spelling of the cleaned title, and per value of ``by``."""
    figures = revenues.where(F.col("title").isNotNull()).groupBy("title", *by).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"))
    return figures.withColumn("spelling", nfkc_casefold_spaces(clean_title("title"))).drop("title")


def _piece(text: str, length: Column, number: Column, shift: Column) -> Column:
    """A piece of a title of ``length`` characters, read from a text in which it stands ``shift`` characters later."""
    start, end = (F.floor(length * n / PIECES).cast("int") for n in (number, number + 1))
    return F.when(start + shift >= 0, F.substring(F.col(text), start + shift + 1, end - start))


def _pairs(rows: DataFrame, text: str, moves: list[tuple[int, int, int]]) -> DataFrame:
    """Pairs of pieces that a title may share with a text in which edits move the text before, between and behind them."""
    places = F.inline(F.array(*[
        F.struct(*[F.lit(x).alias(name) for name, x in zip(("one", "two", "before", "between", "behind"), (*pair, *move))])
        for pair in combinations(range(PIECES), 2) for move in moves]))
    length = F.col("length")
    return (
        rows.select("*", places)
        .withColumn("length", F.length(text) - F.col("before") - F.col("between") - F.col("behind"))
        .withColumn("pieces", F.concat(_piece(text, length, F.col("one"), F.col("before")),
                                       _piece(text, length, F.col("two"), F.col("before") + F.col("between"))))
        .where("pieces is not null").drop("before", "between", "behind")
    )


def misspelt_title_match(spelt: DataFrame, film: DataFrame) -> DataFrame:
    """The nearest film title of every misspelt revenue title: ``spelling, film_title, edits, rows, revenue``.

    ``spelt`` has the columns of :func:`title_spellings`. A spelling of at least
    eight characters that is no film's title is misspelt; it is matched if one
    or two inserted, deleted or replaced characters make it one. Of equally near
    titles the smallest counts.
    """
    forms = film.where(F.col("Title").isNotNull()).select(F.col("Title").alias("film_title")).distinct().groupBy(
        nfkc_casefold_spaces("film_title").alias("form")).agg(F.min("film_title").alias("film_title"))
    unknown = (
        spelt.where(F.length("spelling") >= MIN_LENGTH).groupBy("spelling")
        .agg(F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"))
        .join(forms, F.col("spelling") == F.col("form"), "left_anti")
    )
    moves = [move for move in product(range(-EDITS, EDITS + 1), repeat=3) if sum(map(abs, move)) <= EDITS]
    titles = _pairs(forms.where(F.length("form") >= MIN_LENGTH - EDITS), "form", [(0, 0, 0)])
    near = _pairs(unknown, "spelling", moves).join(titles, ["length", "one", "two", "pieces"])
    edits = F.levenshtein("spelling", "form", EDITS)
    return (
        near.select("spelling", "rows", "revenue", "film_title", edits.cast("long").alias("edits")).where("edits >= 0")
        .groupBy("spelling", "rows", "revenue").agg(F.min(F.struct("edits", "film_title")).alias("best"))
        .select("spelling", "best.film_title", "best.edits", "rows", "revenue")
    )
