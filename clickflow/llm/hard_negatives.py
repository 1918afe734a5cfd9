"""Hard negatives for contrastive training, by exact integer scores of a residue number system.

Vectors are scaled to integers. To score a block of anchors against a block of rows, both
component matrices are reduced modulo a few small primes and multiplied in float32, where every
product sum stays below 2**24 and is exact. The residues of a score then give the score itself,
sign included, by Chinese remaindering. So scores have no rounding error, are equal on every
machine, and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.plans.workspace import store

#: Moduli, used from the first on until their product exceeds the range of the scores.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

#: Components multiplied at once: 1024 products of balanced residues sum to less than 2**24.
DIMENSIONS = 1024

#: Rows and anchors in one block. A task holds the scores of one pair of blocks.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 512

#: Squared vector lengths from here on are refused: a hundred times a score must fit a long.
LONGEST = 2.0 ** 56

_BLOCK = "n long, width long, ids binary, labels binary, parts binary, positives binary"


def balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """The residue of ``x`` that is nearest to 0."""
    return x - prime * np.rint(x / prime)


def residues(parts: np.ndarray, prime: int) -> np.ndarray:
    return balanced(parts.astype(np.float64), prime).astype(np.float32)


def modular_product(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    """``a @ b.T`` modulo ``prime``, for matrices of balanced residues in float32."""
    total = np.zeros((len(a), len(b)), dtype=np.float32)
    for at in range(0, a.shape[1], DIMENSIONS):
        part = a[:, at:at + DIMENSIONS] @ b[:, at:at + DIMENSIONS].T
        # The quotient of a large sum may round to a neighbour, so it is reduced twice.
        total = balanced(total + balanced(balanced(part, prime), prime), prime)
    return total


def moduli(largest: float) -> tuple[int, ...]:
    """So many primes that their residues tell apart all scores from -largest to largest."""
    product, count = 1, 0
    while product <= 2 * largest + 1:
        product *= PRIMES[count]
        count += 1
    return PRIMES[:count]


def exact_scores(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of the integer rows of ``a`` and ``b``, as int64.

    Digits in the mixed radix of the primes are found one after another. Balanced digits stand
    for numbers on both sides of 0, so signs need no further step.
    """
    score, digits = np.zeros((len(a), len(b)), dtype=np.int64), []
    for i, prime in enumerate(primes):
        digit = modular_product(residues(a, prime), residues(b, prime), prime)
        for earlier, known in zip(primes, digits):
            digit = balanced((digit - known) * pow(earlier, -1, prime), prime)
        digits.append(digit)
    for prime, digit in zip(reversed(primes), reversed(digits)):
        score *= prime
        score += digit.astype(np.int64)
    return score


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of ``(id, label, parts, positives)`` as blocks of at most ``size`` rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                block = batch.iloc[at:at + size]
                width = max(map(len, block["parts"]))
                parts = np.zeros((len(block), width), dtype="<i4")
                for i, values in enumerate(block["parts"]):
                    parts[i, :len(values)] = values
                yield pd.DataFrame([(
                    len(block), width, block["id"].to_numpy("<i8").tobytes(),
                    block["label"].to_numpy("<i8").tobytes(), parts.tobytes(),
                    np.array(block["positives"].tolist(), "<i8").tobytes())],
                    columns=[field.split()[0] for field in _BLOCK.split(", ")])

    return store(rows.select("id", "label", "parts", "positives").mapInPandas(pack, _BLOCK),
                 "vector-blocks")


def _first(found: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Of the positions ``found``, the ``count`` of the highest scores; ties: smaller ids."""
    if len(found) > count:
        found = found[scores[found] >= np.partition(scores[found], -count)[-count]]
    return found[np.lexsort((ids[found], -scores[found]))[:count]]


def _meet(anchors: DataFrame, rows: DataFrame, largest: float, pick, schema: str) -> DataFrame:
    """What ``pick`` finds for each anchor among the rows of each block.

    The anchors are a stated set of queries, and every one of them has to meet every row. Only
    blocks are paired: Spark sends the blocks of anchors to all tasks while they are few, and
    else reads both sides block by block, without a shuffle.
    """
    primes = moduli(largest)
    names = [field.split()[0] for field in schema.split(", ")]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.to_dict("records"):
                a_ids, ids, a_labels, labels = (np.frombuffer(pair[c], "<i8") for c in (
                    "a_ids", "ids", "a_labels", "labels"))
                width = max(pair["a_width"], pair["width"])
                a, b = (np.pad(np.frombuffer(pair[p], "<i4").reshape(pair[n], pair[w]),
                               ((0, 0), (0, width - pair[w])))
                        for p, n, w in (("a_parts", "a_n", "a_width"), ("parts", "n", "width")))
                positives = np.frombuffer(pair["a_positives"], "<i8").reshape(len(a_ids), -1)
                found = [row for i, scores in enumerate(exact_scores(a, b, primes))
                         for row in pick(a_ids[i], labels == a_labels[i], scores, ids, positives[i])]
                yield pd.DataFrame(found, columns=names)

    pairs = rows.drop("positives").crossJoin(
        anchors.select(*(F.col(c).alias(f"a_{c}") for c in anchors.columns)))
    return pairs.mapInPandas(search, schema)


def _ranked(found: DataFrame, group: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                   positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A component ``x`` counts as the integer ``floor(scale * x)`` and a score is an inner product
    of such vectors; the shorter of two vectors is filled up with zeros. Higher scores come
    first, of equal ones the smaller id. An anchor's positives are its first ``positives`` rows
    of the same label. For each, the first ``negatives`` rows of other labels are returned whose
    score lies in ``window``, in percent of the positive's score, both ends included.

    ``is_anchor`` marks the anchors among ``vectors``. Rows without an id, a label or a vector,
    or with a component that is NULL or not finite, take no part. Rows with the anchor's own id
    are never its positives; other repeated rows count each time. Vectors so long that a
    score might not fit a long are an error. An empty table gives no rows.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.when(finite, whole).alias("parts"), is_anchor.alias("is_anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND parts IS NOT NULL")
    squared = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x)
    largest = rows.agg(F.max(squared)).first()[0] or 0.0
    if largest >= LONGEST:
        raise ValueError(f"vectors are too long for exact scores: scale them down from {scale}")

    rows = rows.withColumn("parts", F.col("parts").cast("array<int>"))
    none = F.array().cast("array<long>")
    blocks = _packed(rows.withColumn("positives", none), BLOCK_ROWS)
    anchors = rows.where("is_anchor").withColumn("positives", none)

    def same_label(anchor, same, scores, ids, _):
        best = _first(np.flatnonzero(same & (ids != anchor)), scores, ids, positives)
        return [(anchor, ids[j], scores[j]) for j in best]

    found = _meet(_packed(anchors, BLOCK_ANCHORS), blocks, largest, same_label,
                  "anchor_id long, positive_id long, positive_score long")
    found = store(_ranked(found, ["anchor_id"], "positive_score", "positive_id", positives),
                  "positives")

    # Positives with equal scores have equal negatives, so each score is looked for once.
    scores = found.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("s"))
    fill = F.array_repeat(F.lit(-1).cast("long"), positives)
    anchors = (anchors.drop("positives").join(scores, F.col("id") == F.col("anchor_id"))
               .withColumn("positives", F.slice(F.concat("s", fill), 1, positives)))
    low, high = window

    def other_label(anchor, same, scores, ids, wanted):
        for score in wanted[wanted >= 0]:
            inside = ~same & (100 * scores >= low * score) & (100 * scores <= high * score)
            for j in _first(np.flatnonzero(inside), scores, ids, negatives):
                yield anchor, score, ids[j], scores[j]

    mined = _meet(_packed(anchors, BLOCK_ANCHORS), blocks, largest, other_label,
                  "anchor_id long, positive_score long, negative_id long, negative_score long")
    mined = _ranked(mined, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return (found.drop("rank").join(mined, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
