"""Prepare a training corpus: the stages that a crawl of documents runs through.

Each stage is a function of the session, the documents that its predecessor
kept and the data folder. It returns the columns of ``documents``; the last one
adds the number of the copy. :func:`run` saves every stage before the next one
starts, so a failure repeats one stage at most.

All stages keep the columns of their input, whatever their names, and change
none but those that they name. Each repeated row counts and is judged like the
first. Rows without a ``doc_id`` are compared with no other row and stay, as
long as their text does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm import benchmark, language, mixing, near_copies, passages
from marquee.operators.scratch import Scratch


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no column an operator adds replaces one of them."""
    return docs.select("doc_id", "text", F.struct(*[f"`{name}`" for name in docs.columns if name not in ("doc_id", "text")]).alias("document"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[name if name in ("doc_id", "text") else f"document.`{name}`" for name in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and fill in the language of those that have none given, if any could be learned."""
    found = language.identify(packed(docs), language.train(docs)).where(F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("document.lang", F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    return unpacked(found.withColumn("document", F.col("document").withField("lang", lang)), docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    dropped = near_copies.group_near_copies(docs).where("not kept").select("doc_id")
    # A large share of all ids, so never broadcast.
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds, and drop documents left without words."""
    cut = passages.remove_repeats(packed(docs)).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("document.n_chars"))
    length = length.cast(docs.schema["n_chars"].dataType)
    return unpacked(cut.withColumn("document", F.col("document").withField("n_chars", length)), docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # Saved, so that Spark knows how few ids there are and need not shuffle the texts.
    leaks = Scratch(spark, "leaks").save(leaks.select("doc_id").distinct(), "ids")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents so that small sources gain weight, in random order."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", no_repeated_passages),
    ("benchmark items", no_benchmark_items),
    ("source mixture", weighted_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
