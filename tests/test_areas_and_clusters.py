"""Dense areas and k-means clusters against direct computations on small point sets."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyspace.operators.areas import dense_areas
from tallyspace.operators.clusters import k_means
from tallyspace.operators.farthest_first import farthest_first
from tallyspace.plans import points as plans

SCHEMA = "id long, vec array<double>"


def areas_of(rows, radius, share):
    """All distances at once, then areas by spreading the smallest id over links."""
    ids, at = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    near = np.sqrt(((at[:, None] - at[None]) ** 2).sum(axis=2)) <= radius
    crowded = near.sum(axis=1) / len(rows) >= share
    ids, at, near = ids[crowded], at[crowded], near[crowded][:, crowded]
    area, before = ids.copy(), None
    while before is None or (area != before).any():
        before = area
        area = np.array([before[links].min() for links in near], dtype=np.int64)
    return {int(a): (int((area == a).sum()), *at[area == a].mean(axis=0)) for a in np.unique(area)}


def check_areas(df, expected):
    got = {r[0]: tuple(r)[1:] for r in df.collect()}
    assert got.keys() == expected.keys()
    for area, row in expected.items():
        assert got[area] == pytest.approx(row, rel=1e-9)


@pytest.mark.parametrize("share", [0.004, 0.02, 0.05])
def test_areas_equal_all_distances(spark, share):
    rng = np.random.default_rng(3)
    arc = np.linspace(0, 3, 300)
    bent = np.column_stack([np.cos(arc), np.sin(arc)]) + rng.normal(0, 0.02, (300, 2))
    spots = np.concatenate([bent, rng.normal(-2, 0.1, (200, 2)), rng.uniform(-4, 4, (150, 2)), np.full((60, 2), 3.5)])
    rows = [(int(i), [float(x), float(y)]) for i, (x, y) in zip(rng.permutation(len(spots)), spots)]
    expected = areas_of(rows, 0.15, share)
    assert len(expected) > 1
    check_areas(dense_areas(spark.createDataFrame(rows, SCHEMA), 0.15, share), expected)


def test_areas_of_coordinate_lines(spark, sf0001):
    rows = [(r.id, list(r.vec)) for r in plans.line_points(spark, sf0001).collect()]
    df = plans.dense_areas(spark, sf0001)
    assert df.columns == ["area_id", "n_points", "lat", "lon"]
    check_areas(df, areas_of(rows, 0.00205, 0.001))


def test_no_points_no_areas(spark):
    assert dense_areas(spark.createDataFrame([], SCHEMA), 1.0, 0.1).count() == 0
    assert k_means(spark.createDataFrame([], SCHEMA)).count() == 0


def assigned(at, centers):
    sq = ((at[:, None] - centers[None]) ** 2).sum(axis=2)
    return sq.argmin(axis=1), sq.min(axis=1)


def check_settled(points, found, k):
    at = np.array([r.vec for r in points.collect()])
    rows = sorted(found.collect(), key=lambda r: r.cluster)
    centers = np.array([r.center for r in rows])
    assert [r.cluster for r in rows] == list(range(1, min(k, len(np.unique(at, axis=0))) + 1))
    own, sq = assigned(at, centers)
    assert [r.n_points for r in rows] == np.bincount(own, minlength=len(rows)).tolist()
    assert min(r.n_points for r in rows) > 0
    assert [r.cost for r in rows] == pytest.approx(np.bincount(own, sq).tolist(), rel=1e-9, abs=1e-12)
    means = np.array([at[own == c].mean(axis=0) for c in range(len(rows))])
    assert sq.sum() - assigned(at, means)[1].sum() <= 0.001 * sq.sum() + 1e-12
    first = min(r.id for r in points.collect())
    far = np.array([r.vec for r in farthest_first(points, k, start_ids=first)[0].collect()])
    assert sq.sum() <= assigned(at, far)[1].sum() * (1 + 1e-9)


def test_clusters_of_stored_points(spark, sf0001):
    points = plans.set_points(spark, sf0001).persist()
    found = plans.k_means_clusters(spark, sf0001)
    check_settled(points, found, 8)
    assert sorted(found.collect()) == sorted(plans.k_means_clusters(spark, sf0001).collect())


def test_fewer_vectors_than_clusters(spark):
    points = spark.createDataFrame([(i, [float(i % 3), 1.0, 2.0]) for i in range(20)], SCHEMA)
    check_settled(points, k_means(points, 5), 5)


def test_clusters_far_from_zero(spark):
    """Points around 1.7e12 that spread over 5: one more round must not lower the cost noticeably."""
    rng = random.Random(8)
    vecs = [[1.7e12 + rng.uniform(0, 5), rng.uniform(0, 5)] for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(vecs)), "id long, vec array<double>")
    found = k_means(df, 4).collect()
    centers = [r.center for r in found]
    near = [min(range(4), key=lambda c: math.dist(v, centers[c])) for v in vecs]
    means = [[sum(x) / len(x) for x in zip(*(v for v, c in zip(vecs, near) if c == k))] for k in range(4)]
    again = sum(min(math.dist(v, m) for m in means) ** 2 for v in vecs)
    cost = sum(r.cost for r in found)
    assert cost - again <= 0.002 * cost
