"""Token counts of whole texts without producing token ids.

A byte-level tokenizer first splits a text into pre-tokens (roughly: words
with their leading space) and then splits each of them on its own. The number
of tokens of a text is therefore the sum, over its distinct pre-tokens, of
frequency times pieces. Pieces are counted once per distinct pre-token and
joined to the frequencies of each document inside the scan: a corpus holds far
more (document, pre-token) pairs than documents, and shuffling those pairs
would cost more than the texts themselves.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marquee.llm.workers import prepare

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KEPT_PIECES = 1_000_000


class PieceCounts(dict):
    """Number of tokens of a pre-token; at most ``KEPT_PIECES`` counts are kept."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model

    def __missing__(self, piece: str) -> int:
        count = sum(len(self.model.tokenize(part)) for part, _ in self.split(piece))
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[piece] = count
        return count


@lru_cache(maxsize=2)
def _counter(path: str):
    """Token counter of the tokenizer file at ``path``; built once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    pieces = PieceCounts(tokenizer)
    whole = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    added = regex.compile("|".join(map(regex.escape, sorted(whole, key=len, reverse=True)))) if whole else None

    def count(text: str) -> int:
        parts = added.split(text) if added else [text]
        frequencies = Counter()
        for part in parts:
            frequencies.update(PRE_TOKEN.findall(part))
        return len(parts) - 1 + sum(pieces[piece] * n for piece, n in frequencies.items())

    return count


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file with a byte-level BPE
    model that every worker can read. Added tokens such as ``<|endoftext|>``
    inside a text count as one token each, as that library does by default.
    A NULL text counts as empty; every input row gives one output row, also
    with a NULL or repeated ``doc_id``. Other columns are ignored.
    """
    prepare(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_file)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            sizes = [(len(text.encode("utf-8", "surrogatepass")), count(text)) for text in texts]
            n_bytes, n_tokens = zip(*sizes) if sizes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > limit for n in n_tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    key = documents.select("doc_id").schema[0].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_bytes long, n_tokens long, over_limit boolean")
