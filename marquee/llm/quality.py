"""Text quality by a generalised additive model with pairwise interactions.

The score of a text is the logistic function of a sum of table entries: one
table per feature and one per chosen pair of features. Each table can be read
and plotted on its own. Tables are learned by cyclic boosting: feature after
feature, a tree with at most four leaves is fitted to what the model still gets
wrong and added to that feature's table, a small step each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marquee.llm.workers import prepare

FEATURES = (
    "log_words", "mean_word_length", "upper_share", "digit_share", "symbol_share", "exclamation_share",
    "stop_share", "comma_share", "non_ascii_share", "repeated_line_share", "repeated_word_share",
    "same_as_previous_share", "symbol_end_share", "words_per_line",
)
_UPPER, _DIGIT = np.arange(65, 91), np.arange(48, 58)
_SYMBOL = np.frombuffer(b"#*$%&|<>{}[]~^=_@\\", np.uint8)


def features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all are 0 for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, n = counts.sum() - counts[32] - counts[9:14].sum(), len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        float(np.log(n)), size / n, counts[_UPPER].sum() / size, counts[_DIGIT].sum() / size,
        counts[_SYMBOL].sum() / size, counts[33] / size, counts[46] / n, counts[44] / n, counts[128:].sum() / size,
        1 - len(set(lines)) / len(lines), 1 - len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(word[-1] in b"#*$%&|" for word in words) / n, n / len(lines),
    ]


@dataclass
class AdditiveModel:
    """Bin edges and score tables per feature, score tables per pair of features."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, j], "right") for j, e in enumerate(self.edges)], 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of feature values."""
        bins = self.bins(values)
        total = np.full(len(values), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return residual**2 / (weight + 1.0)


def _line_tree(residual: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a tree of that depth over ordered bins, from their summed residuals and weights."""
    if depth and len(residual) > 1:
        left_r, left_w = np.cumsum(residual)[:-1], np.cumsum(weight)[:-1]
        split = _gain(left_r, left_w) + _gain(residual.sum() - left_r, weight.sum() - left_w)
        cut = int(split.argmax()) + 1
        if split[cut - 1] > _gain(residual.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_line_tree(residual[:cut], weight[:cut], depth - 1),
                                   _line_tree(residual[cut:], weight[cut:], depth - 1)])
    return np.full(len(residual), residual.sum() / (weight.sum() + 1.0))


def _cross_tree(residual: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best four-way cut of a grid of bins, and how much it explains."""
    r, w = residual.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = [(x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1],
                 x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + x[:-1, :-1]) for x in (r, w)]
    if not quarters[0][0].size:
        return np.zeros_like(residual), 0.0
    explained = sum(_gain(a, b) for a, b in zip(*quarters))
    i, j = np.unravel_index(explained.argmax(), explained.shape)
    values = [a[i, j] / (b[i, j] + 1.0) for a, b in zip(*quarters)]
    tree = np.empty_like(residual)
    tree[:i + 1, :j + 1], tree[:i + 1, j + 1:], tree[i + 1:, :j + 1], tree[i + 1:, j + 1:] = values
    return tree, float(explained[i, j] - _gain(r[-1, -1], w[-1, -1]))


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, bins: int = 32,
        step: float = 0.15) -> AdditiveModel:
    """Learn the tables from feature rows and 0/1 labels by cyclic boosting."""
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(values[:, j], quantiles)) for j in range(values.shape[1])]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    at = model.bins(values)
    total = np.full(len(labels), model.intercept)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(where, labels - chance, size), np.bincount(where, chance * (1 - chance), size)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            tree = step * _line_tree(*sums(at[:, j], len(table)))
            table += tree
            total += tree[at[:, j]]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(model.tables[a]), len(model.tables[b])
        return at[:, a] * shape[1] + at[:, b], shape

    def cross(a: int, b: int) -> tuple[np.ndarray, float]:
        where, shape = grid(a, b)
        return _cross_tree(*(x.reshape(shape) for x in sums(where, shape[0] * shape[1])))

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -cross(*p)[1])
    model.pairs = ranked[:pairs]
    model.pair_tables = [np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in model.pairs]
    for _ in range(rounds // 3):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            tree = step * cross(a, b)[0]
            table += tree
            total += tree[at[:, a], at[:, b]]
    return model


def train(documents: DataFrame, labels: DataFrame, rows: int = 20_000) -> AdditiveModel | None:
    """Fit the model on documents with a 0/1 ``quality`` in ``labels``.

    At most ``rows`` labelled documents, picked by a hash of ``doc_id``, are
    used. Labels that are NULL or belong to no document are ignored; None is
    returned if nothing is left.
    """
    spark = documents.sparkSession
    prepare(spark)
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["label", "x"])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = sample.mapInArrow(run, "label double, x array<double>").toPandas()
    if found.empty:
        return None
    return fit(np.array(found["x"].tolist()), found["label"].to_numpy())


def score(documents: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """Quality of every whole text: ``doc_id, score, predicted``.

    ``score`` is the estimated chance of label 1, ``predicted`` is 1 from 0.5
    on. NULL and empty texts have features of 0 and are scored like others.
    Without a model every score is 0.5. Every input row gives one output row;
    other columns are ignored.
    """
    prepare(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([features(text.as_py()) for text in batch.column(1)]).reshape(-1, len(FEATURES))
            scores = model.score(values) if model else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, score double, predicted int")
