"""Quality classifier: gradient-boosted trees over text statistics.

Training bins every feature into a histogram and grows trees of fixed depth on the
gradients of the logistic loss. A tree is complete, so its nodes lie in flat arrays (the
children of node ``i`` are ``2i + 1`` and ``2i + 2``) and a whole batch of documents walks
down all trees at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.columns import free_name
from clickflow.llm.statistics import count_texts, feature_matrix, labelled_sample

#: Labelled documents that the trees are fitted on, at most.
MAX_LABELLED_ROWS = 20_000

#: Scores from here on count as good quality.
GOOD_SCORE = 0.3

#: One document in this many is held out from training.
FOLDS = 5


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` per tree and inner node, ``value`` per tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, *, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, ridge: float = 1.0, min_rows: int = 5) -> Trees:
    """Fit boosted trees to labels 0 and 1.

    Without rows, or with one label only, every score is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    bias, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not len(y) or y.min() == y.max():
        return Trees(feature[:0], threshold[:0], value[:0], bias)

    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)]
    total = np.full(len(y), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for j, (edge, column) in enumerate(zip(edges, binned)):
                if not len(edge):
                    continue
                slot = (node - first) * bins + column
                g, h, n = (np.bincount(slot, w, width * bins).reshape(width, bins).cumsum(axis=1)
                           for w in (gradient, weight, None))
                gain = (g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                        - g[:, -1:] ** 2 / (h[:, -1:] + ridge))
                gain[(n < min_rows) | (n[:, -1:] - n < min_rows)] = 0
                cut = gain[:, :len(edge)].argmax(axis=1)
                top = gain[np.arange(width), cut]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[t, first + better] = j
                threshold[t, first + better] = edge[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (
            np.bincount(leaf, weight, inner + 1) + ridge)
        total += value[t, leaf]
    return Trees(feature, threshold, value, bias)


def score_column(trees: Trees, text: str) -> Column:
    """The score of each whole text: 0 to 1, higher for better quality; NULL is empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(trees.score(feature_matrix(count_texts(batch))))

    return score(F.col(text))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in ``FOLDS``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def fit_on_documents(docs: DataFrame, labels: DataFrame,
                     max_rows: int = MAX_LABELLED_ROWS) -> Trees:
    """Trees for ``labels.quality``, from at most ``max_rows`` documents not held out."""
    sample = labelled_sample(docs, labels.where(~held_out("doc_id")), "doc_id", "text",
                             "quality", max_rows)
    return fit(feature_matrix(sample), sample["label"].to_numpy(float))


def score_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document.

    Every row is scored by its text alone, so repeated rows get equal scores. A NULL or
    empty text has a score like any other.
    """
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        score_column(trees, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def keep_good(docs: DataFrame, trees: Trees) -> DataFrame:
    """The rows of ``docs`` that score as good quality, with their own columns only."""
    score = free_name(docs, "score")
    return (docs.withColumn(score, score_column(trees, "text"))
            .where(F.col(score) >= GOOD_SCORE).select(*docs.columns))
