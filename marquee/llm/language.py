"""Language identification by cross-parsing.

For every language, a suffix automaton of a sample of labelled text accepts
exactly the strings that occur in the sample. A text is cut greedily into the
longest phrases that the automaton knows. Text in the same language needs few,
long phrases; ``phrases * log2(sample size) / characters`` estimates its cross
entropy, and the language with the lowest estimate wins. Each language has an
alphabet of its own, and letters outside it cost extra.

Texts are cut into pieces of ``PIECE`` characters that are parsed side by side
with array operations, so a long text costs no more per character than a short
one. A cut adds at most one phrase per piece, the same for every language.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marquee.llm.workers import prepare

PIECE = 256
TEXTS = 500  # parsed at a time, which bounds a worker's memory
LETTERS = 250  # of a language that have a symbol of their own; rarer ones share one, which matters to Chinese and Japanese only
LITERAL = 16  # bits that it takes to write out a letter that a language does not use
UNKNOWN = "und"
# Codes of non-letters, of a language's rare letters, of padding, and of letters that the language does not use.
_OTHER, _RARE, _PAD, _FOREIGN = range(4)
# Numbers of no character, for padding and for all characters beyond 16 bits.
_END, _BEYOND = 0xFFFF, 0xFFFE


@lru_cache(maxsize=1)
def _no_alphabet() -> np.ndarray:
    table = np.array([_FOREIGN if chr(c).isalpha() else _OTHER for c in range(0x10000)], np.uint8)
    table[_END], table[_BEYOND] = _PAD, _RARE
    return table


def _alphabet(sample: str) -> tuple[np.ndarray, int]:
    """Code of every character in the language of a sample, and the number of codes."""
    table = _no_alphabet().copy()
    counts = Counter(c for c in sample.lower() if c.isalpha() and ord(c) < _BEYOND)
    for place, (letter, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))):
        table[ord(letter)] = _FOREIGN + 1 + place if place < LETTERS else _RARE
    return table, _FOREIGN + 1 + min(len(counts), LETTERS)


def _characters(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32), _BEYOND).astype(np.uint16)


def automaton(symbols: np.ndarray, codes: int) -> np.ndarray:
    """Transitions of the suffix automaton of a text, one row per state and one column per code; 0 where there is none."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols.tolist():
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at != -1:
            target = following[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and following[at].get(symbol) == target:
                    following[at][symbol] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    table = np.zeros((len(following), codes), np.min_scalar_type(len(following)))
    for state, edges in enumerate(following):
        for symbol, target in edges.items():
            table[state, symbol] = target
    table[:, _PAD] = np.arange(len(following))
    return table


def phrases(pieces: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Number of longest-match phrases of every row of ``pieces`` (symbols, padded at the end)."""
    flat, width = table.reshape(-1), table.shape[1]
    state = np.zeros(len(pieces), np.int64)
    count = np.ones(len(pieces), np.int64)
    for column in np.ascontiguousarray(pieces.T):
        moved = flat[state * width + column]
        stuck = np.flatnonzero((moved == 0) & (column != _PAD))
        count[stuck] += state[stuck] != 0
        moved[stuck] = flat[column[stuck]]
        lost = stuck[moved[stuck] == 0]
        count[lost] += 1  # a symbol that the sample never shows is a phrase of its own
        state = moved.astype(np.int64)
    return count


@dataclass(frozen=True)
class LanguageModel:
    """Languages with the text sample that their automata are built from."""

    languages: tuple[str, ...]
    samples: tuple[str, ...]


@lru_cache(maxsize=2)
def _automata(model: LanguageModel) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Alphabet, automaton and sample size per language; built once per Python worker."""
    found = []
    for sample in model.samples:
        alphabet, codes = _alphabet(sample)
        symbols = alphabet[_characters(sample)]
        found.append((alphabet, automaton(symbols, codes), len(symbols)))
    return found


def train(labelled: DataFrame, passages: int = 64, characters: int = 320) -> LanguageModel:
    """Learn the languages in column ``lang`` from column ``text``.

    The sample is bounded: at most ``passages`` passages of at most
    ``characters`` characters per language, from texts picked by hash. Rows
    without text, letters or language are left out.
    """
    order = F.xxhash64("text")
    start = F.pmod(F.shiftrightunsigned(order, 20), F.greatest(F.length("text") - characters, F.lit(1))) + 1
    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.pmod(order, F.lit(passages)).alias("slot"), order.alias("order"),
                F.substring("text", start.cast("int"), F.lit(characters)).alias("passage"))
        .groupBy("lang", "slot").agg(F.min_by("passage", "order").alias("passage"))
        .orderBy("lang", "slot").collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["passage"])
    return LanguageModel(tuple(samples), tuple(map("\n".join, samples.values())))


def _entropies(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Estimated bits per character of every text (rows) in every language (columns)."""
    characters = [_characters(text) for text in texts]
    lengths = np.array([len(x) for x in characters], np.int64)
    counts = -(-lengths // PIECE)
    pieces = np.full((int(counts.sum()), PIECE), _END, np.uint16)
    flat, at = pieces.reshape(-1), 0
    for own, count in zip(characters, counts.tolist()):
        flat[at:at + len(own)] = own
        at += count * PIECE
    owner = np.repeat(np.arange(len(texts)), counts)
    bits = []
    for alphabet, table, size in _automata(model):
        symbols = alphabet[pieces]
        cost = phrases(symbols, table) * np.log2(size + 1) + LITERAL * np.count_nonzero(symbols == _FOREIGN, axis=1)
        bits.append(np.bincount(owner, cost, len(texts)))
    return np.stack(bits, 1) / np.maximum(lengths, 1)[:, None]


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with the language of their whole text, ``lang_pred``, and its ``score``.

    ``score`` compares the winner's entropy over one word's length (six
    characters) with those of all languages, from 0 to 1. A text that is NULL,
    empty or without a letter gets ``und`` and score 0, as does every text if
    the model knows no language. Input columns named like the two new ones are
    replaced; rows stay as they are otherwise.
    """
    prepare(documents.sparkSession)

    @F.arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def judge(text: pa.Array, letters: pa.Array) -> pa.Array:
        found, scores = [UNKNOWN] * len(text), [0.0] * len(text)
        readable = [i for i, has in enumerate(letters.to_pylist()) if has and model.languages]
        for start in range(0, len(readable), TEXTS):
            some = readable[start:start + TEXTS]
            bits = _entropies(text.take(pa.array(some)).to_pylist(), model)
            sure = 1 / np.exp2(6 * (bits.min(1)[:, None] - bits)).sum(1)
            for i, k, score in zip(some, bits.argmin(1).tolist(), sure.tolist()):
                found[i], scores[i] = model.languages[k], score
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    names = [f"`{name}`" for name in documents.columns if name.lower() not in ("lang_pred", "score")]
    verdict = judge("text", F.col("text").rlike(r"\p{L}")).alias("verdict")
    rows = documents.select(F.struct(*names).alias("document"), verdict)
    return rows.select(*[f"document.{name}" for name in names], "verdict.*")
