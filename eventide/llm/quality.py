"""A quality classifier: boosted histogram trees over document statistics.

Spark trains the trees on binned statistics of all labelled documents.  The fitted trees
are flattened into arrays, so executors score a batch of documents by moving all of them
down one level of a tree at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = [
    "log_words", "mean_word", "word_spread", "distinct_words", "top_word", "repeated_pairs",
    "upper", "digits", "marks", "symbols", "pipes", "exclamations", "stops", "words_per_line",
    "repeated_lines", "words_per_stop", "capitalized", "symbol_words",
]


def statistics(text: str | None) -> list[float]:
    """The numbers of ``STATISTICS`` for one text; all zero without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    lengths = np.fromiter(map(len, words), np.int32, n)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    data = np.frombuffer(text.encode(), np.uint8)
    bytes_ = np.bincount(data, minlength=128)
    stops = int(bytes_[46] + bytes_[63])
    symbols = int(bytes_[[35, 36, 37, 38, 42, 60, 62, 64, 94, 126]].sum())
    marks = int(bytes_[33:48].sum() + bytes_[58:65].sum())
    lines = [line for line in text.split("\n") if line]
    symbol_words = sum(not w[-1].isalnum() and not w[-2:-1].isalnum() for w in counts)
    return [
        float(np.log(n)), float(lengths.mean()), float(lengths.std()), len(counts) / n,
        max(counts.values()) / n, 1 - pairs / max(1, n - 1), int(bytes_[65:91].sum()) / size,
        int(bytes_[48:58].sum()) / size, marks / size, symbols / size, int(bytes_[124]) / n,
        int(bytes_[33]) / n, stops / n, n / max(1, len(lines)),
        1 - len(set(lines)) / max(1, len(lines)), n / (stops + 1),
        sum(w[0].isupper() for w in counts) / len(counts), symbol_words / len(counts),
    ]


def document_statistics(text: Column | str) -> Column:
    """``statistics`` of a text column as ``array<double>``."""

    @F.arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = len(STATISTICS)
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch], float).reshape(-1)
            offsets = pa.array(np.arange(len(batch) + 1) * width, pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(rows))

    return measured(text)


@dataclass
class Trees:
    """All trees in flat arrays; a leaf is its own child and holds a value."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of statistics."""
        margin, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[every, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            margin += self.value[node]
        return 1 / (1 + np.exp(-2 * margin))


def flatten(model: GBTClassificationModel) -> Trees:
    """The arrays of a fitted model; each tree's weight is part of its leaf values."""
    nodes: list[list[float]] = []

    def add(node, weight: float) -> tuple[int, int]:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth() == 0:
            return at, 0
        split = node.split()
        nodes[at][:2] = split.featureIndex(), split.threshold()
        (nodes[at][2], a), (nodes[at][3], b) = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at, 1 + max(a, b)

    added = [add(t._call_java("rootNode"), w) for t, w in zip(model.trees, model.treeWeights)]
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes))
    roots, depths = zip(*added)
    return Trees(np.array(roots), feature, threshold, left, right, value, max(depths))


def constant(share: float) -> Trees:
    """A single leaf that gives every row the score ``share``."""
    none = np.zeros(1, int)
    margin = np.array([np.log(share / (1 - share)) / 2])
    return Trees(none, none, np.zeros(1), none, none, margin, 0)


def fit(labelled: DataFrame, trees: int = 20, depth: int = 4, bins: int = 64) -> Trees:
    """Train on ``statistics`` (array) and ``label`` (0 or 1), one row per document.

    All rows with both are used; Spark bins them and gathers only histograms.  If one of the
    labels does not occur, every score is the share of label 1, counted with one more row of
    each: one half without any rows.
    """
    labelled = labelled.where("statistics IS NOT NULL AND label IS NOT NULL")
    n, ones = labelled.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if ones in (0, n):
        return constant((ones + 1) / (n + 2))
    rows = labelled.select(
        array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label")
    )
    boosting = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.3, seed=7)
    return flatten(boosting.fit(rows))


def score(trees: Trees, rows: DataFrame, statistics: str = "statistics") -> Column:
    """The score of each row's statistics, from 0 to 1; null statistics count as those of an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            table = batch.flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            yield pa.array(shared.value.score(table))

    return scored(F.coalesce(statistics, F.array_repeat(F.lit(0.0), len(STATISTICS))))
