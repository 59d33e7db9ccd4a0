"""A quality classifier: gradient-boosted trees over statistics of a text.

Trees grow over histograms of binned statistics, level by level, and are stored as
arrays, so that a batch of texts walks down each tree with a few numpy steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.text_maps import add_from_text

TRAINING_ROWS = 12_000  # labelled documents (about) that the trees are fitted on
TREES, DEPTH, BINS, RATE, LEAF_WEIGHT = 80, 4, 64, 0.15, 1.0
MARKS = b"!?.,;:|#$%&*+-=/\\<>[](){}@_~^\"'"


def text_statistics(text: str | None) -> list[float]:
    """Shares of kinds of characters, word lengths, and how much words and lines repeat; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = max(1, len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    distinct = len(set(words))
    repeats = sum(map(bytes.__eq__, words[1:], words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), counts[65:91].sum() / letters, counts[48:58].sum() / n, counts[128:].sum() / n,
        lengths.mean(), lengths.std(), lengths.max(), distinct / n_words, distinct / np.sqrt(n_words), repeats / n_words,
        len(set(lines)) / n_lines, len(words) / n_lines, sum(line[-1:] in b".!?" for line in lines) / n_lines, sum(len(line) < 40 for line in lines) / n_lines,
        *(counts[mark] / n_words for mark in MARKS),
    ]


class BoostedTrees:
    """Trees for a 0 or 1 label, each level by level in arrays: node i has the children 2i+1 and 2i+2."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = np.asarray(x, np.float64), np.asarray(y, np.float64)
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, x.T, strict=True)], 1)
        mean = y.mean().clip(0.01, 0.99)
        self.base = float(np.log(mean / (1 - mean)))
        inner, nodes = 2**DEPTH - 1, 2 ** (DEPTH + 1) - 1
        self.feature, self.cut, self.value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, nodes))
        margin = np.full(len(y), self.base)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = y - chance, chance * (1 - chance)
            at = np.zeros(len(y), np.int64)
            for node in range(inner):
                rows = np.flatnonzero(at == node)
                feature, cut = self.best_split(binned[rows], slope[rows], bend[rows])
                right = np.zeros(len(rows), bool)
                if feature >= 0:
                    self.feature[tree, node], self.cut[tree, node] = feature, self.cuts[feature][cut]
                    right = binned[rows, feature] > cut
                at[rows] = 2 * node + 1 + right
            sums, bends = np.bincount(at, slope, nodes), np.bincount(at, bend, nodes)
            self.value[tree] = RATE * sums / (bends + LEAF_WEIGHT)
            margin += self.value[tree][at]

    def best_split(self, binned: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int]:
        """The statistic and bin with most gain; -1 if none gains."""
        best, found = 1e-6, (-1, 0)
        if len(slope) < 2:
            return found
        total, weight = slope.sum(), bend.sum()
        for feature, cuts in enumerate(self.cuts):
            bins = len(cuts) + 1
            left, light = np.bincount(binned[:, feature], slope, bins).cumsum()[:-1], np.bincount(binned[:, feature], bend, bins).cumsum()[:-1]
            gain = left**2 / (light + LEAF_WEIGHT) + (total - left) ** 2 / (weight - light + LEAF_WEIGHT) - total**2 / (weight + LEAF_WEIGHT)
            if len(gain) and gain.max() > best:
                best, found = gain.max(), (feature, int(gain.argmax()))
        return found

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        x, rows, margin = np.asarray(x, np.float64), np.arange(len(x)), np.full(len(x), self.base)
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            margin += value[at]
        return 1 / (1 + np.exp(-margin))


def fit_quality(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> BoostedTrees | None:
    """Fits on about TRAINING_ROWS rows with a label of 0 or 1, chosen by a hash of their key; null without such rows."""
    labelled = labelled.where(F.col(label).isin(0, 1))
    parts = 1 << 30
    share = int(parts * min(1, TRAINING_ROWS / max(1, labelled.count())))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit("quality"), key), F.lit(parts)) < share)
    rows = add_from_text(chosen.select(F.col(label).alias("label"), F.col(text).alias("text")), "text",
                         lambda: lambda texts: [[text_statistics(t) for t in texts]], {"x": pa.list_(pa.float64())}).collect()
    return BoostedTrees(np.array([r.x for r in rows]), np.array([r.label for r in rows])) if rows else None


def score_quality(docs: DataFrame, model: BoostedTrees | None, text: str = "text", column: str = "score", keep_text: bool = False) -> DataFrame:
    """Adds the chance that a text is good; null counts as empty, and without a model every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        return lambda texts: [known.scores(np.array([text_statistics(t) for t in texts])) if known else [0.5] * len(texts)]

    return add_from_text(docs, text, start, {column: pa.float64()}, keep_text)
