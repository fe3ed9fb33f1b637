"""Align the tokens of two tokenizers over a corpus.

Every distinct text is tokenised twice and aligned once, however many documents
hold it. Where tokens of both sides end at the same byte, the text is cut into
groups; two tokens are linked where their bytes overlap. How often a pair of
tokens is linked in the whole corpus tells which tokens stand for each other.

A task reports the links of its texts in parts of bounded size: the pairs of a
part with their counts, and each text's links as places in that list. Only the
pairs of parts are shuffled to be counted and come back with their total, not
one row per text and pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.tokens import PRE_TOKEN
from marquee.llm.workers import prepare
from marquee.operators.scratch import Scratch

PART_LINKS = 4_000_000
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    values = {chr(byte): byte for byte in plain}
    return values | {chr(256 + n): byte for n, byte in enumerate(byte for byte in range(256) if byte not in plain)}


class Aligner:
    """Both tokenizers, with the bytes behind each of their tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        values, vocabulary = _byte_values(), Tokenizer.from_file(byte_level_file).get_vocab(with_added_tokens=False)
        ranks = {bytes(values[c] for c in token): number for token, number in vocabulary.items()}
        # Numbered in the order of their merges, the tokens are ranks too, by which texts are encoded several times faster.
        self.a = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in some]) for some in (self.a_bytes, self.b_bytes))
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))

    def align(self, text: str) -> tuple[tuple[int, int, int, int], str, np.ndarray] | None:
        """Counts of tokens, groups and links of a text; its groups as text; and the linked pairs, as numbers."""
        spaced = " " + text
        a, b = self.a.encode_ordinary(spaced), self.b.encode(text)
        if not b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]) == spaced.encode():
            return None
        a_ids, b_ids = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        # Between two neighbouring ends of either side lies the overlap of exactly one pair.
        ends = np.union1d(a_ends, b_ends)
        pairs = a_ids[np.searchsorted(a_ends, ends)] * len(self.b_bytes) + b_ids[np.searchsorted(b_ends, ends)]
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        names, groups, i, j = self.names, [], 0, 0
        for next_i, next_j in zip((np.searchsorted(a_ends, common) + 1).tolist(), (np.searchsorted(b_ends, common) + 1).tolist()):
            if next_i - i == 1 == next_j - j:
                groups.append(f"{names[a[i]]}|{names[b[j]]}")
            else:
                groups.append(f"{','.join([names[x] for x in a[i:next_i]])}|{','.join([names[x] for x in b[j:next_j]])}")
            i, j = next_i, next_j
        return (len(a), len(b), len(groups), len(pairs)), ";".join(groups), pairs


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def _packed(places: np.ndarray, times: np.ndarray) -> bytes:
    steps = np.diff(places, prepend=0)
    return pa.compress(np.concatenate([steps, times]).astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.int32)
    return np.cumsum(both[:n]), both[n:]


_TEXTS = pa.schema([("part", pa.int64()), ("text_key", pa.binary()), *((name, pa.int64()) for name in _COUNTS), ("groups_sha256", pa.string()),
                    ("n_pairs", pa.int64()), ("places", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def _part(number: int, texts: list[tuple], found: list[np.ndarray], weighed: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows of a part: its texts with their links as places in the part's pairs, and one row with those pairs."""
    pairs, places = np.unique(np.concatenate(found), return_inverse=True)
    totals = np.zeros(len(pairs), np.int64)
    np.add.at(totals, places, np.concatenate(weighed))
    ends = np.cumsum([len(x) for x in found])
    rows = [(number, key, *counts, digest, len(times), _packed(places[end - len(times):end], times), None, None)
            for (key, counts, digest, times), end in zip(texts, ends)]
    rows.append((number, None, None, None, None, None, None, None, None, pairs, totals))
    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _TEXTS)], schema=_TEXTS)


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``byte_level_file`` is a byte-level BPE for ``tokenizers`` with the usual
    split pattern and tokens numbered in the order of their merges (side A) and
    ``piece_file`` a ``sentencepiece`` model with byte fallback (side B), both
    readable by every worker. Texts are encoded after one space, without
    special tokens. Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``: tokens of either side, groups between common
    ends, links of overlapping tokens; links whose pair is the most frequent
    one of its B token in the corpus, ties included; the links' summed corpus
    counts; and a digest of the groups, written ``a1,a2|b1;a3|b2``.

    NULL and empty texts, and those that either side does not give back byte by
    byte, have no tokens: zeros and an empty digest. Every input row gives one
    output row and counts, also with a NULL or repeated ``doc_id``. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    prepare(spark)
    scratch = Scratch(spark, "token-alignment")
    docs = documents.select("doc_id", "text")
    text_key = F.unhex(F.sha2("text", 256))
    distinct = docs.where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        part, size = TaskContext.get().partitionId() << 24, 0
        texts, found, weighed = [], [], []
        for batch in batches:
            for key, text, copies in zip(*(column.to_pylist() for column in batch.columns)):
                aligned = aligner.align(text)
                if aligned is None:
                    continue
                counts, groups, pairs = aligned
                pairs, times = np.unique(pairs, return_counts=True)
                texts.append((key, counts, hashlib.sha256(groups.encode()).hexdigest(), times))
                found.append(pairs)
                weighed.append(times * copies)
                size += len(pairs)
                if size >= PART_LINKS:
                    yield from _part(part, texts, found, weighed)
                    part, size, texts, found, weighed = part + 1, 0, [], [], []
        if texts:
            yield from _part(part, texts, found, weighed)

    aligned = scratch.save(distinct.select(text_key.alias("text_key"), "text", "copies").mapInArrow(
        run, "part long, text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "n_pairs long, places binary, pairs array<long>, times array<long>"), "aligned")
    width = SentencePieceProcessor(model_file=piece_file).vocab_size()
    local = (aligned.where("pairs is not null").select("part", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x"))
             .select("part", "place", F.col("x.pairs").alias("pair"), F.col("x.times").alias("n")))
    totals = scratch.save(local.groupBy("pair").agg(F.sum("n").alias("total")), "totals")
    side_b = F.col("pair") % width
    highest = totals.groupBy(side_b.alias("b")).agg(F.max("total").alias("highest"))
    totals = totals.join(highest, side_b == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = local.join(totals, "pair").select(F.col("part").alias("of_part"), "place", "total", "best")

    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["place"].to_numpy())
        total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy()[order]
        sums = []
        for data, n in zip(texts["places"].to_pylist(), texts["n_pairs"].to_pylist()):
            places, times = _unpacked(data, n)
            sums.append((int(times[best[places]].sum()), int((times * total[places]).sum())))
        n_best, count_sum = zip(*sums)
        return (texts.select(["text_key", *_COUNTS]).append_column("n_best", pa.array(n_best, pa.int64()))
                .append_column("count_sum", pa.array(count_sum, pa.int64())).append_column("groups_sha256", texts["groups_sha256"]))

    measures = (
        aligned.where("text_key is not null").drop("pairs", "times").groupBy("part").cogroup(known.groupBy("of_part"))
        .applyInArrow(weigh, "text_key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
    numbers = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in (*_COUNTS, "n_best", "count_sum")]
    return docs.select("doc_id", text_key.alias("text_key")).join(measures, "text_key", "left").select(
        "doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
