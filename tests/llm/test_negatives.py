"""Hard negatives against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import negatives


@pytest.mark.parametrize("size", [10, 2**20, 2**28])
def test_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (n, 33)) for n in (20, 31))
    assert (negatives.exact_scores(a.astype(float), b.astype(float)) == a @ b.T).all()


def test_scores_of_long_vectors_are_exact():
    a = np.full((2, 5000), 125.0)
    a[1] = -125
    assert negatives.exact_scores(a, a).tolist() == [[78125000, -78125000], [-78125000, 78125000]]


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = [(i, label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows]
    found = []
    for anchor, label, v in rows:
        if anchor % 100:
            continue
        scores = sorted((-int(v @ w), i, other) for i, other, w in rows if i != anchor)
        for top, positive, _ in [x for x in scores if x[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scores if other != label and 80 * -top <= 100 * -s <= 100 * -top][:5]
            found += [(anchor, positive, rank, i, -top, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 12))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=12) / 3).tolist()) for i in range(-100, 500)]
    rows += [(i, i % 2, [0.5] * 12) for i in range(600, 640)]
    odd = [(700, None, [1.0] * 12), (800, 1, None), (900, 1, [float("nan")] * 12), (1000, 1, [None] * 12), (None, 1, [1.0] * 12)]
    odd += [(1100, 1, []), (1200, 1, [1e300] * 12), (1300, 1, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, v array<double>").withColumn("score", F.lit("x"))
    found = negatives.hard_negatives(spark, table.repartition(5), F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r)[:6] for r in found.collect()) == brute_force(rows)
    assert negatives.hard_negatives(spark, table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
