"""Hard negatives equal a full sort of all scores."""

import numpy as np
from pyspark.sql import functions as F

from tidyledger.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def by_sorting(rows, positives, count, low, high):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, out = np.array([r[2] for r in rows]), set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort([ids, -scores]) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fitting = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fitting[:count])}
    return out


def test_search_is_exact_over_several_segments(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.integers(-9, 9, (5, 7))
    # Half of the rows share a label, and many are equal.
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), (centres[i % 5] + rng.integers(-2, 3, 7)).astype(float).tolist(), "x") for i in range(600)]
    monkeypatch.setattr(negatives, "SEGMENT_ROWS", 150)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 25)
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 8)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=4, window=(20, 95)).collect()
    expected = by_sorting(rows, 3, 4, 20, 95)
    assert len(found) == len(expected) > 300 and set(map(tuple, found)) == expected


def test_odd_rows_take_no_part(spark):
    good = [(0, 1, [1.0, 2.0]), (1, 1, [1.0, 2.0]), (2, 2, [1.0, 1.0]), (2, 2, [1.0, 1.0]), (3, 3, [-5.0, 0.0])]
    odd = [(None, 2, [1.0, 1.0]), (4, None, [1.0, 1.0]), (5, 2, None), (6, 2, [1.0, None]), (7, 2, [float("nan"), 1.0]), (8, 2, [float("inf"), 1.0])]
    df = spark.createDataFrame([(*r, None) for r in good + odd], SCHEMA)
    anchors = F.col("vec_id") == 0
    assert [tuple(r) for r in negatives.hard_negatives(df, anchors).collect()] == [(0, 1, 1, 2, 5.0, 3.0)]
    assert negatives.hard_negatives(df.limit(0), anchors).count() == negatives.hard_negatives(df, F.col("vec_id") == 99).count() == 0


def test_cells_come_by_falling_sum():
    first, second = np.array([3.0, -1.0, 2.0]), np.array([0.5, 4.0])
    seen = list(negatives.cells_by_bound(first, second))
    assert [s for s, _, _ in seen] == sorted((a + b for a in first for b in second), reverse=True)
    assert all(first[i] + second[j] == s for s, i, j in seen)
