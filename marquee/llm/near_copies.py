"""Group documents whose texts nearly repeat each other, by b-bit MinHash.

Documents are compared as sets of ``SHINGLE``-word runs. Each set is reduced to
the minima of 128 hash functions. Documents that agree in all four minima of one
of 32 bands become candidates (at a similarity of 0.75 a pair is missed about
five times in a million). Only the low four bits of each minimum are kept as a
signature; counting equal fields and correcting for chance agreement estimates
the similarity, and what comes near the threshold is confirmed on the full sets.

Large groups stay affordable: equal sets are one node; a band's documents are
compared with its smallest one, not with each other; and only where that leaves
a band's documents in different groups are those compared in blocks, inside
tasks, returning the links and no other pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.words import WordHashes, shingles, spread
from marquee.llm.workers import prepare
from marquee.operators.graph import components_of_edges
from marquee.operators.scratch import Scratch

SHINGLE = 5
BANDS, ROWS, BITS = 32, 4, 4
# Room for the estimate's error below the threshold: more than five standard deviations.
MARGIN = 0.25
BLOCK = 1000
_FACTORS = spread(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND = spread(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def minima(hashes: np.ndarray) -> np.ndarray:
    """Least value of a set under each of the hash functions."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 2048):
        least = np.minimum(least, (hashes[None, start:start + 2048] * _FACTORS[:, None]).min(1))
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """One key per band, equal for sets that agree in all of the band's minima."""
    rows = spread(least).reshape(BANDS, ROWS) * (spread(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1))
    return spread(rows.sum(1) + _BAND).view(np.int64)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, 16 to a 64-bit number."""
    low = (spread(least) & np.uint64(2**BITS - 1)).reshape(-1, 64 // BITS)
    return (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(1).astype(np.uint64).view(np.int64)


def estimate(one: Column, two: Column) -> Column:
    """Similarity of two sets from their signatures, corrected for fields that agree by chance."""
    def unequal(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    total = F.aggregate(F.zip_with(one, two, unequal), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-BITS
    return (1 - total / F.lit(BANDS * ROWS) - chance) / (1 - chance)


def links_between(left: list[np.ndarray], right: list[np.ndarray], left_group: np.ndarray, right_group: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """For every left set, one similar right set in each other group that has any."""
    if not left or not right:
        return []
    owner = np.repeat(np.arange(len(right)), [len(x) for x in right])
    values = np.concatenate(right)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    sizes = np.array([len(x) for x in right])
    found = []
    for i, own in enumerate(left):
        first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        common = np.bincount(owner[places], minlength=len(right))
        similar = np.flatnonzero((100 * common >= percent * (len(own) + sizes - common)) & (right_group != left_group[i]))
        found += [(i, int(similar[k])) for k in np.unique(right_group[similar], return_index=True)[1]]
    return found


def group_near_copies(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group of near copies of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of 5-word runs, with A-Z lower-cased,
    have at least ``percent`` of their union in common; a text with fewer words
    is one run. ``component_id`` is the smallest ``doc_id`` reachable over
    links, and the document that bears it is ``kept``.

    Texts without words, NULL included, have no runs and no links. Rows with a
    NULL ``doc_id`` are linked with nothing and kept, with a NULL
    ``component_id``. Rows that share a ``doc_id`` count as one document, but
    each gives an output row. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare(spark)
    scratch = Scratch(spark, "near-copies")
    docs = documents.select("doc_id", "text")
    key = docs.schema[0].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sizes, sets, keys, signatures = [], [], [], []
            for text in batch.column(1):
                own = shingles(text.as_py(), SHINGLE, words)
                sizes.append(len(own))
                sets.append(xxhash.xxh3_128_digest(own.tobytes()))
                least = minima(own) if len(own) else None
                keys.append([] if least is None else bands(least))
                signatures.append([] if least is None else packed(least))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(keys, longs), pa.array(signatures, longs)],
                ["doc_id", "n_shingles", "same", "bands", "bits"])

    sketches = scratch.save(docs.mapInArrow(
        sketch, f"doc_id {key}, n_shingles long, same binary, bands array<long>, bits array<long>"), "sketches")
    full = sketches.where("doc_id is not null and n_shingles > 0")
    firsts = scratch.save(full.groupBy("same").agg(F.min("doc_id").alias("node")), "firsts")
    nodes = full.join(firsts, (full["same"] == firsts["same"]) & (full["doc_id"] == firsts["node"]), "left_semi")

    # Every band key with several nodes names its smallest node as their centre.
    keyed = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    centres = keyed.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    families = scratch.save(keyed.join(centres, "band").where("node <> centre").select("centre", "node").distinct(), "families")

    def sides(column: str, name: str) -> DataFrame:
        return nodes.select(F.col("doc_id").alias(column), F.col("bits").alias(f"{name}_bits"), F.col("n_shingles").alias(f"{name}_size"))

    near = (
        families.join(sides("centre", "a"), "centre").join(sides("node", "b"), "node")
        .where((100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
               & (estimate(F.col("a_bits"), F.col("b_bits")) >= percent / 100 - MARGIN))
        .select("centre", "node")
    )
    involved = families.select("node").union(families.select("centre")).distinct()
    # These ids grow with the corpus, so they are never broadcast.
    texts = scratch.save(docs.join(involved.hint("merge"), docs["doc_id"] == involved["node"], "left_semi")
                         .select(F.col("doc_id").alias("node"), "text"), "texts")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        runs = lru_cache(64)(lambda text: shingles(text, SHINGLE, words))
        for batch in batches:
            yes = []
            for one, two in zip(batch.column(2), batch.column(3)):
                a, b = runs(one.as_py()), runs(two.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                yes.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(yes, pa.bool_()))

    centre_texts = texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text"))
    links = scratch.save(near.join(texts, "node").join(centre_texts, "centre").select("centre", "node", "centre_text", "text")
                         .mapInArrow(confirm, f"a {key}, b {key}"), "links")
    groups = components_of_edges(links)

    # Families whose members are still in different groups: compare those outside the largest group with all others.
    placed = scratch.save(families.join(groups, "node", "left").select(
        "centre", "node", F.coalesce("component", "node").alias("group")), "placed")
    parts = placed.groupBy("centre", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("centre").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("members"),
                                        (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    rows = placed.join(mixed, "centre").withColumns({
        "across": F.ceil(F.col("members") / BLOCK).cast("int"), "down": F.ceil(F.col("others") / BLOCK).cast("int")})
    spot = F.xxhash64("node")
    left = rows.where(F.col("group") != F.col("main")).select(
        "centre", "node", "group", F.lit(True).alias("left"), F.pmod(spot, "down").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("j"))
    right = rows.select(
        "centre", "node", "group", F.lit(False).alias("left"), F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("i"),
        F.pmod(spot, "across").cast("int").alias("j"))

    def compare(block: pa.Table) -> pa.Table:
        words = WordHashes()
        ids, group, is_left = (block.column(name).to_pylist() for name in ("node", "group", "left"))
        sets = [shingles(text.as_py(), SHINGLE, words) for text in block.column("text")]
        number = np.unique(np.array(group), return_inverse=True)[1]
        sides = [np.flatnonzero(np.array(is_left) == side) for side in (True, False)]
        found = links_between(*([sets[i] for i in side] for side in sides), *(number[side] for side in sides), percent)
        return pa.table({"a": pa.array([ids[sides[0][i]] for i, _ in found], block.schema.field("node").type),
                         "b": pa.array([ids[sides[1][j]] for _, j in found], block.schema.field("node").type)})

    more = scratch.save(left.unionByName(right).join(texts, "node").groupBy("centre", "i", "j")
                        .applyInArrow(compare, f"a {key}, b {key}"), "more-links")
    if not more.isEmpty():
        groups = components_of_edges(links.unionByName(more))

    members = firsts.join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNull(), None).when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return (sketches.select("doc_id", "n_shingles", "same").join(members, "same", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
