"""Rule-based quality filter with line frequencies across documents.

A document fails if it is too short or repeats itself too much. Beyond that,
lines that many different texts of the same source share (menus, notices,
templates) are removed, and a document that such lines make up for the most
part fails as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.columns import SPACE, let, upto, words
from marquee.operators.scratch import Scratch

SYMBOLS = "#*$%&|<>"


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more among ``tokens``."""
    windows = F.sort_array(F.transform(upto(F.size(tokens) - 2), lambda i: F.struct(
        F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("hash"), i.alias("at"))))

    def starts(ordered: Column) -> Column:
        def twice(window: Column, k: Column) -> Column:
            same = (F.get(ordered, k - 1)["hash"] == window["hash"]) | (F.get(ordered, k + 1)["hash"] == window["hash"])
            return F.when(same, window["at"])

        return F.sort_array(F.array_compact(F.transform(ordered, twice)))

    def covered(at: Column) -> Column:
        widths = F.transform(at, lambda start, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - start, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    return let(let(windows, starts), covered)


def filter_by_rules(documents: DataFrame, shared_by: int = 20, min_own_share: float = 0.5) -> DataFrame:
    """Rule figures and verdict of every document, and its text without shared lines.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, shared_share, text``. ``base_failed``
    holds for fewer than 50 words, or if more than half of the words lie in
    repeated 3-word windows. A line, compared without case, digits and spacing,
    counts as shared if more than ``shared_by`` different texts of one
    ``source`` hold it; exact copies of a text count once. ``text`` lacks every
    occurrence of such lines and is otherwise unchanged; the figures describe
    the text as given. ``shared_share`` is the share of letters that were in
    shared lines. ``kept`` needs ``base_failed`` to be false and at least
    ``min_own_share`` of the letters outside shared lines.

    A NULL text counts as empty and fails; it stays NULL. Documents without a
    source form one group with those of an empty one. Every input row gives one
    output row, also with a NULL or repeated ``doc_id``; other columns are
    ignored.
    """
    text, source = F.coalesce("text", F.lit("")), F.coalesce("source", F.lit(""))
    plain = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\n]+", ""), "\n")
    lines = Scratch(documents.sparkSession, "quality-rules").save(documents.select(
        source.alias("source"), F.xxhash64("text").alias("content"),
        F.transform(F.array_distinct(F.array_remove(plain, "")), lambda line: F.xxhash64(line)).alias("lines")), "lines")
    lines = lines.select("source", "content", F.explode("lines").alias("line"))
    shared = (lines.groupBy("source", "line", "content").agg(F.lit(1).alias("one"))
              .groupBy("source", "line").agg(F.count("one").alias("texts")).where(F.col("texts") > shared_by))
    gone = lines.join(shared, ["source", "line"]).groupBy("source", "content").agg(F.collect_set("line").alias("gone"))

    full_lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    rows = documents.select(
        "doc_id", "text", source.alias("source"), F.xxhash64("text").alias("content"),
        let(words(text), lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"), repeated_words(tokens).alias("n_repeat_words"))).alias("count"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(full_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )

    def without_shared(entries: Column) -> Column:
        def letters(some: Column) -> Column:
            return F.aggregate(some, F.lit(0), lambda total, entry: total + entry["size"])

        return F.struct(
            (letters(F.filter(entries, lambda entry: entry["shared"])) / letters(entries)).alias("share"),
            F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.get(entries, i)["shared"]), "\n").alias("text"))

    marked = F.transform(plain, lambda line: F.struct(
        F.length(line).alias("size"), F.array_contains("gone", F.xxhash64(line)).alias("shared")))
    whole = F.struct(F.lit(0.0).alias("share"), F.col("text"))
    own = F.when(F.col("gone").isNotNull(), let(marked, without_shared)).otherwise(whole)
    n, repeated, share = F.col("count.n_words"), F.col("count.n_repeat_words"), F.col("own.share")
    failed = (n < 50) | (100 * repeated > 50 * n)
    return rows.join(gone, ["source", "content"], "left").withColumn("own", let(own, lambda x: x)).select(
        "doc_id", n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (share <= 1 - min_own_share)).alias("kept"), share.alias("shared_share"), "own.text")
