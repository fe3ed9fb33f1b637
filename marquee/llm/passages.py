"""Remove long passages that repeat across documents.

Passages are compared by hashes of their words, in two steps:

* Texts are first compared by runs of ``PREFIX`` words. It is enough to do that
  where a document's hashes pick a run: every passage of ``length`` words holds
  a picked run, and equal passages hold the same ones.
* A run in one document only has no repeat around it and is left out. Where the
  others are, all windows of ``length`` words are compared, and the smallest
  ``doc_id`` of equal windows is the one that keeps the text.

Hashes are rows, so a passage in a third of all documents is reduced by partial
aggregation and never gathered in one task. Exact copies of a text are settled
beforehand: one of them stands for all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.words import WordHashes, run_hashes
from marquee.llm.workers import prepare
from marquee.operators.scratch import Scratch

PREFIX = 16
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _prefixes(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of ``length`` words, the place of its least prefix hash; and all prefix hashes."""
    hashes = run_hashes(words, min(PREFIX, length))
    span = length - min(PREFIX, length) + 1
    view = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return np.arange(len(view)) + view.argmin(1), hashes


def _sketch(text: str | None, length: int, hashes: WordHashes) -> tuple[int, int, int, bytes]:
    """Words of a text, two hashes of their sequence, and the picked prefix hashes."""
    words = _encoded(text).split()
    if len(words) < length:
        return len(words), 0, 0, b""
    picked, prefixes = _prefixes(hashes.of(words), length)
    whole = np.frombuffer(xxhash.xxh3_128_digest(b" ".join(words)), np.int64).tolist()
    return len(words), *whole, np.unique(prefixes[np.unique(picked)]).tobytes()


def _removed(starts: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Whether each word lies in a passage of ``length`` words that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:-1] > 0


def _without(text: str, removed: np.ndarray) -> str:
    """The text without the marked words; the spacing around what stays is kept."""
    data, kept = _encoded(text), []
    places = [match.span() for match in _WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        stop = places[end][0] if end < len(places) else len(data)
        kept.append(data[places[first][0]:stop])
    return b"".join(kept).rstrip().decode("utf-8", "surrogatepass")


def _cut(text: str | None, starts: pa.Array | None, copy: bool | None, length: int) -> tuple[str, int, int]:
    """What stays of a text, its words, and how many of them went."""
    n = len(_encoded(text).split())
    if copy:
        return "", n, n
    if starts is None:
        return text or "", n, 0
    removed = _removed(starts.to_numpy(), n, length)
    return _without(text, removed), n, int(removed.sum())


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the passages that a document with a smaller ``doc_id`` holds too.

    Returns all input columns, with ``text`` cut, and ``n_words`` and
    ``n_removed``, counts of the words before and of those cut. A word goes if it lies in a run
    of ``length`` words that also occurs in a document with a smaller ``doc_id``;
    runs are judged on the input, not on what is left, and repeats within one
    document stay. Words are runs of characters without ASCII white space,
    compared as they are. Texts without removals are returned unchanged.

    NULL texts have no words and become empty, as do fully removed ones. Rows
    with a NULL ``doc_id`` keep their text and are compared with nothing; rows
    that share a ``doc_id`` count as one document. Input columns named like the
    two counts are replaced.
    """
    spark = documents.sparkSession
    prepare(spark)
    scratch = Scratch(spark, "passages")
    docs = documents.select("doc_id", "text")
    key = docs.schema[0].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [_sketch(text.as_py(), length, hashes) for text in batch.column(1)]
            n, one, two, prefixes = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array([np.frombuffer(p, np.int64) for p in prefixes], pa.list_(pa.int64()))],
                ["doc_id", "n", "one", "two", "prefixes"])

    sketches = scratch.save(
        docs.where("doc_id is not null").mapInArrow(sketch, f"doc_id {key}, n long, one long, two long, prefixes array<long>")
        .where(F.col("n") >= length), "sketches")
    firsts = scratch.save(sketches.groupBy("n", "one", "two").agg(F.min("doc_id").alias("doc_id")), "firsts")
    nodes = sketches.join(firsts.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("prefixes").alias("prefix"))
    shared = nodes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    grown = scratch.save(nodes.join(shared.select("prefix"), "prefix").groupBy("doc_id")
                         .agg(F.collect_set("prefix").alias("prefixes")), "shared")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc_id, text, prefixes in zip(*batch.columns):
                words = hashes.of(_encoded(text.as_py()).split())
                if len(words) < length:
                    continue
                picked, found = _prefixes(words, length)
                starts = np.flatnonzero(np.isin(found, np.array(prefixes.as_py(), np.int64).view(np.uint64))[picked])
                if not len(starts):
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc_id, len(starts)), pa.array(starts, pa.int32()),
                     *[pa.array(run_hashes(words, length, seed)[starts].view(np.int64)) for seed in (1, 2)]],
                    ["doc_id", "start", "one", "two"])

    leaves = scratch.save(docs.join(grown, "doc_id").select("doc_id", "text", "prefixes")
                          .mapInArrow(grow, f"doc_id {key}, start int, one long, two long"), "leaves")
    deep = leaves.groupBy("one", "two").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    starts = (leaves.join(deep.select("one", "two", "owner"), ["one", "two"]).where("owner < doc_id")
              .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    copies = sketches.join(firsts.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.lit(True).alias("copy")).distinct()
    changes = scratch.save(starts.join(copies, "doc_id", "full"), "changes")

    result = StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])

    @F.arrow_udf(result)
    def cut(text: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
        rows = [_cut(own.as_py(), at.values, copied.as_py(), length) for own, at, copied in zip(text, starts, copy)]
        columns = zip(*rows) if rows else ((),) * 3
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))], result.names)

    names = [name for name in documents.columns if name.lower() not in ("n_words", "n_removed")]
    rows = documents.select(F.struct(*names).alias("document"))
    cuts = rows.join(changes, F.col("document.doc_id") == F.col("doc_id"), "left").select(
        "document", cut("document.text", "starts", "copy").alias("cut"))
    return cuts.select(*[F.col("cut.text" if name.lower() == "text" else f"document.`{name}`").alias(name) for name in names],
                       "cut.n_words", "cut.n_removed")
