import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm.hard_negatives import exact_scores, hard_negatives, moduli

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, s int"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows, anchors, positives=5, negatives=10):
    """All scores as Python integers, in order, for rows of (id, integer vector, label)."""
    out = []
    for a, x, la in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, lb) for b, y, lb in rows)
        for sp, p, _ in [s for s in scored if s[2] == la and s[1] != a][:positives]:
            inside = [(sn, n) for sn, n, ln in scored if ln != la and 30 * -sp <= 100 * -sn <= 90 * -sp]
            out += [(a, p, i + 1, n, -sp, -sn) for i, (sn, n) in enumerate(inside[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("size, width", [(3, 5), (200, 64), (2 ** 21, 3000), (2 ** 27, 1)])
def test_scores_are_exact(size, width):
    rng = np.random.default_rng(7)
    a, b = (rng.integers(-size, size, (n, width), endpoint=True).astype("<i4") for n in (9, 30))
    a[0], b[0] = size, -size
    exact = a.astype(np.int64) @ b.astype(np.int64).T
    largest = float(max((m.astype(float) ** 2).sum(axis=1).max() for m in (a, b)))
    assert (exact_scores(a, b, moduli(largest)) == exact).all()


def test_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    parts = rng.integers(-3, 6, (160, 4))
    parts[40:90] = parts[40]  # one vector that a third of all rows share
    rows = [(i, parts[i].tolist(), int(rng.integers(0, 3))) for i in range(160)]
    frame = spark.createDataFrame(
        [(i, [p / 256 for p in v], label, "extra", 0) for i, v, label in rows], SCHEMA).repartition(3)
    got = hard_negatives(frame, F.col("vec_id") % 20 == 0)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == brute_force(rows, set(range(0, 160, 20)))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.5, 9.0], 2), (2, [0.5, 9.0], 2)]
    bad = [(3, None, 1), (4, [1.0, None], 1), (5, [nan, 1.0], 2), (6, [inf, 1.0], 2), (7, [1.0, 1.0], None),
           (None, [1.0, 1.0], 1)]
    frame = spark.createDataFrame([(*r, None, None) for r in good + bad], SCHEMA)
    got = hard_negatives(frame, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
    with pytest.raises(ValueError):
        hard_negatives(spark.createDataFrame([(0, [1e30], 1, None, None)], SCHEMA), F.lit(True))
