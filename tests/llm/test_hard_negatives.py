"""Hard-negative mining against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmarket.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score int, window int"


def all_pairs(rows, every: int) -> set[tuple]:
    """The result by scoring every row at every anchor with Python's whole numbers."""
    width = max(len(v) for _, _, v in rows)
    whole = {k: (label, [math.floor(256 * x) for x in v] + [0] * (width - len(v))) for k, label, v in rows}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), k, other_label == label)
                        for k, (other_label, other) in whole.items() if k != anchor)
        positives = [(-s, k) for s, k, same in scored if same][:5]
        for score, positive in positives:
            fitting = [(k, -s) for s, k, same in scored
                       if not same and 50 * score <= -100 * s <= 95 * score][:3]
            found |= {(anchor, positive, rank, k, score, s) for rank, (k, s) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("steps, size", [(1, 1.0), (1, 3e5)])
def test_negatives_equal_all_pairs(spark, monkeypatch, steps, size):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 8)
    picks = np.random.default_rng(5)
    centres = picks.normal(size=(6, 8))
    rows = [(k, int(k % 3), (size * (centres[k % 6] + 0.1 * picks.normal(size=8))).astype("f4").tolist())
            for k in range(300)]
    rows += [(k, 1, rows[0][2]) for k in range(300, 340)]  # equal vectors tie
    rows += [(340, 0, []), (341, 0, [1.0, 2.0]), (345, 7, [0.5] * 8)]
    unusable = [(400, None, [1.0] * 8), (405, 1, None), (410, 1, [math.nan] * 8), (415, 1, [math.inf] * 8),
                (420, 1, [None] * 8), (None, 1, [1.0] * 8)]
    repeated = [(7, 2, [9.0 * size] * 8)]  # the smaller label of an id counts
    vectors = spark.createDataFrame([(*r, 0, 0) for r in rows + unusable + repeated], SCHEMA).repartition(4)
    found = mining.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == all_pairs(rows, 5)


def test_tree_bounds_save_scores_and_lose_none():
    picks = np.random.default_rng(1)
    centres = picks.integers(-99, 99, (20, 16))
    points = np.repeat(centres, 30, axis=0) + picks.integers(-2, 3, (600, 16)).astype(float)
    anchors = points[::6]
    tree = mining.AnchorTree(np.arange(100), np.zeros(100), anchors, mining.spanning_steps(anchors))
    assert sorted(step[0] for step in tree.steps) == list(range(100))
    wanted = 0.8 * np.square(anchors).sum(axis=1)
    scored = 0
    for anchor, places, scores in mining.scores_in_reach(
            tree, points, lambda k, low, high: high >= wanted[k]):
        exact = points @ anchors[anchor]
        assert set(np.flatnonzero(exact >= wanted[anchor])) <= set(places)
        assert (scores == exact[places]).all()
        scored += len(places)
    assert scored < 0.3 * len(points) * len(anchors)


def test_no_vectors_or_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(none, F.col("vec_id") % 5 == 0).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], 0, 0), (5, 1, [1.0], 0, 0)], SCHEMA)
    assert mining.hard_negatives(one, F.col("vec_id") % 50 == 0).count() == 0
    assert mining.hard_negatives(one, F.col("vec_id") % 5 == 0).count() == 0
