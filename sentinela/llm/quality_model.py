"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and a few per pair of
features. The tables are learned by cyclic boosting: the features take turns, and
in its turn a feature adds a small step from a shallow tree that splits only its
own bins. Scoring a document finds its bins and adds up the table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import labelled, map_texts

BINS = 32
COARSE = 8
# Labelled documents of either class from which the model is learned, at most.
TRAINING_ROWS = 10_000

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
FEATURES = (
    "words", "bytes_per_word", "symbols_per_word", "exclamations_per_word", "upper_share", "digit_share",
    "letter_share", "distinct_words", "distinct_pairs", "same_as_last", "repeated_lines", "words_per_line",
)


def features(text: bytes) -> tuple[float, ...]:
    """The features of one text, all 0 if it has no words."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)

    def without(signs: bytes) -> int:
        return size - len(text.translate(None, signs))

    lines = [line for line in text.split(b"\n") if line]
    return (
        n,
        size / n,
        without(b"#*$%&|<>") / n,
        without(b"!?") / n,
        without(UPPER) / size,
        without(b"0123456789") / size,
        without(LETTERS) / size,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        n / len(lines),
    )


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; scores are the logistic of the summed entries."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Bin numbers, one row per feature."""
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)])

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every row of feature values."""
        total = np.full(len(values), self.base)
        if not len(values) or not self.tables:
            return 1 / (1 + np.exp(-total))
        bins = self.bins(values)
        for table, found in zip(self.tables, bins):
            total += table[found]
        coarse = bins * COARSE // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step for every bin from a tree that halves a run of bins where it helps most."""
    total, mass = slope.sum(), weight.sum()
    if depth and len(slope) > 1:
        left, left_mass = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left, left_mass) + _gain(total - left, mass - left_mass)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(total, mass) + 1e-9:
            halves = (slice(None, cut), slice(cut, None))
            return np.concatenate([shallow_tree(slope[h], weight[h], depth - 1) for h in halves])
    return np.full(len(slope), total / (mass + 1.0))


def pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Step for every cell of a pair from one cut per feature, and what it gains."""
    best, found = None, -1.0
    for i in range(1, len(slope)):
        for j in range(1, slope.shape[1]):
            quarters = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            gain = float(sum(_gain(slope[q].sum(), weight[q].sum()) for q in quarters))
            if gain > found:
                best, found = quarters, gain
    step = np.zeros_like(slope)
    for q in best:
        step[q] = slope[q].sum() / (weight[q].sum() + 1.0)
    return step, found


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables of single features first, then those of the pairs that explain most of the rest.

    Both classes weigh the same, however many rows they have.
    """
    # Equal shares of the rows, but the lowest value, often a plain 0, has a bin of its own.
    steps = np.linspace(0, 1, BINS)[1:-1]
    model = AdditiveModel(
        [np.unique(np.concatenate([np.unique(v)[1:2], np.quantile(v, steps)])) for v in values.T]
    )
    bins = model.bins(values)
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    row_weight = 0.5 / share
    total = np.zeros(len(labels))

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        slope = np.bincount(cells, row_weight * (labels - chance), size)
        return slope, np.bincount(cells, row_weight * chance * (1 - chance), size)

    model.tables = [np.zeros(BINS) for _ in bins]
    for _ in range(rounds):
        for table, cells in zip(model.tables, bins):
            step = rate * shallow_tree(*slopes(cells, BINS))
            table += step
            total += step[cells]

    coarse = bins * COARSE // BINS
    square = (COARSE, COARSE)
    cells = {(a, b): coarse[a] * COARSE + coarse[b] for a, b in combinations(range(len(bins)), 2)}
    gains = {p: pair_tree(*(s.reshape(square) for s in slopes(c, COARSE**2)))[1] for p, c in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros(square) for _ in model.pairs]
    for _ in range(rounds // 5):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * pair_tree(*(s.reshape(square) for s in slopes(cells[pair], COARSE**2)))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, folds: int = 3, held_out: int = 1) -> AdditiveModel:
    """Learn from at most ``rows`` labelled documents of either class, none of them in fold ``held_out``.

    Only their features come to the driver. If a class has no labels, every text
    scores the one label seen, or one half without any.
    """
    chosen = F.broadcast(labelled(labels, "quality", folds, held_out, rows))
    known = quality_features(docs.join(chosen, "doc_id")).join(chosen, "doc_id").orderBy("doc_id").collect()
    marks = np.array([r.label for r in known])
    if len(set(marks.tolist())) < 2:
        return AdditiveModel([np.zeros(0)] * len(FEATURES), base=8.0 * (2 * marks[0] - 1) if len(marks) else 0.0)
    return fit(np.array([r.features for r in known]), marks)


def quality_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the list of its text's features."""
    return map_texts(docs, "features array<double>", lambda texts: [[features(t) for t in texts]])


def quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from one half) of every row.

    A null text counts as empty.
    """

    def compute(texts: list[bytes]) -> list:
        scores = model.scores(np.array([features(t) for t in texts]))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, "score double, predicted int", compute)
