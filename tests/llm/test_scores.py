"""Exact top-k search and hard negatives against all pairs, on made-up vectors."""

from fractions import Fraction
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives, scores, top_k

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank int"


def made_up_rows(size=6, n=260):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(n, size)) + np.repeat(rng.normal(size=(n // 20, size)), 20, 0)
    vectors[40:70] = vectors[40]  # a group of copies
    rows = [(k, v.tolist(), int(k % 3), "x", 1) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [2.0, 1.0]]
    rows += [(1000 + 10 * k, v, 0, None, None) for k, v in enumerate(odd)] + [(1200, [1.5, -1.0], 0, "y", 2), (1201, [1.5, 1.0], 1, "y", 2)]
    return rows + [rows[20], (None, rows[3][1], 1, "z", 3), (1300, rows[5][1], None, "z", 3)]


def usable(rows, scale):
    kept = [(k, r[0], [floor(Fraction(x) * scale) for x in r[1]], r[2]) for k, r in enumerate(rows)
            if r[0] is not None and r[1] and all(x is not None and isfinite(x) for x in r[1])]
    return [(k, i, p, label) for k, i, p, label in kept]


def ranked(row, rows, fits=lambda label, score: True):
    k, _, point, _ = row
    found = [(-sum(a * b for a, b in zip(point, p)), i, n) for n, i, p, label in rows if n != k and len(p) == len(point)]
    labels = {n: label for n, _, _, label in rows}
    return sorted(f for f in found if fits(labels[f[2]], -f[0]))


@pytest.mark.parametrize("values", [1 << 20, 150])
def test_top_matches_equal_all_pairs(spark, monkeypatch, values):
    monkeypatch.setattr(top_k, "SHARD_VALUES", values)
    monkeypatch.setattr(top_k, "TILE_VALUES", values)
    monkeypatch.setattr(scores, "FAN_IN", 3)
    rows = made_up_rows()
    points = usable(rows, 1024)
    want = [(q[1], rank + 1, i, -s) for q in points if q[1] % 10 == 0 for rank, (s, i, _) in enumerate(ranked(q, points)[:7])]
    found = top_k.top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("values", [1 << 20, 300])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", values)
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", values)
    rows = made_up_rows()
    points = [r for r in usable(rows, 256) if r[3] is not None]
    want = []
    for anchor in points:
        if anchor[1] % 10 == 0:
            for s, i, _ in ranked(anchor, points, lambda label, _, own=anchor[3]: label == own)[:4]:
                near = ranked(anchor, points, lambda label, x, own=anchor[3], best=-s: label != own and 40 * best <= 100 * x <= 90 * best)
                want += [(anchor[1], i, rank + 1, other, -s, -score) for rank, (score, other, _) in enumerate(near[:2])]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, F.col("label"), 4, 2, 40, 90)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert len(want) > 100 and sorted(map(tuple, found.collect())) == sorted(want)


def test_small_boxes_find_what_all_points_hold():
    rng = np.random.default_rng(2)
    points, labels = rng.integers(-40, 40, (900, 3)).astype(float), rng.integers(0, 4, 900)
    order = hard_negatives.packed_order([labels, *points.T], 8)
    assert sorted(order) == list(range(900))
    tree = hard_negatives.Tree(order, order, labels[order], points[order], 8)
    for k in range(0, 900, 30):
        products = points @ points[k]
        for same in (True, False):
            wanted = [hard_negatives.Wanted(3, low, high) for low, high in ((-np.inf, np.inf), (0, 500), (100, 90), (-50, -50))]
            for w, found in zip(wanted, tree.search(k, points[k], labels[k], same, wanted)):
                fits = ((labels == labels[k]) == same) & (products >= w.least) & (products <= w.most) & (np.arange(900) != k)
                assert found == sorted((-products[i], i, i) for i in np.flatnonzero(fits))[:3]


def test_huge_components_and_empty_tables(spark):
    rows = [(k, [x, 1.0], k % 2, "", 0) for k, x in enumerate([2.0**40, 2.0**41, -(2.0**40), 1e300, 3.0])]
    found = top_k.top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 4, 4).collect()
    assert [(r.vec_id, r.score) for r in found][0] == (3, 2**63 - 1) and len(found) == 4
    assert found[1].score == 2**51 * 3072 + 1024**2 and found[3].score == -(2**50) * 3072 + 1024**2
    empty = spark.createDataFrame([], SCHEMA)
    assert top_k.top_matches(empty, F.col("vec_id") > 0).count() == 0
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") > 0, F.col("label")).count() == 0
