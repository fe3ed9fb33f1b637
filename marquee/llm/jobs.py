"""The operators of this package applied to the tables of a data folder.

Every function takes the session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, works on whole tables and
returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm import alignment, benchmark, language, licences, mixing, near_copies, nearest, passages, quality, rules, tokens, urls

# Hosts and paths that a crawl leaves out, and the parts of them that it takes.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
TOKENIZER, OTHER_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(of: int) -> Column:
    """Number of the fold that a document belongs to, from 0 to ``of - 1``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return tokens.count_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw fold 1 of 3."""
    documents = table(spark, data_dir, "documents")
    model = quality.train(documents, table(spark, data_dir, "labels").where(fold(3) != 1))
    return quality.score(documents, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents and the one that stays of each."""
    return near_copies.group_near_copies(table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mixture as large as the corpus, with small sources lifted."""
    return mixing.mix(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 50-word passages leaves of every document, as counts and a digest."""
    cut = passages.remove_repeats(table(spark, data_dir, "documents"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that never saw fold 2 of 4."""
    documents = table(spark, data_dir, "documents")
    model = language.train(documents.where(fold(4) != 2))
    return language.identify(documents, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or re-parameterised."""
    return benchmark.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures of every document, whether it passes them, and a digest of its text without shared lines."""
    judged = rules.filter_by_rules(table(spark, data_dir, "documents"))
    return judged.withColumn("own_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict on the address of every page."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return licences.find_licences(table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, OTHER_TOKENIZER)]
    return alignment.align_tokens(table(spark, data_dir, "documents"), *files)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.highest_products(vectors, vectors.where("vec_id % 100 = 0"))
