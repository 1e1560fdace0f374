"""Work over all pairs and farthest pairs against brute force, across several blocks and with copies."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tallyspace.operators.diameter import farthest_pairs
from tests.geometry_helpers import sqdist


def random_points(n, dim, seed, dup_every=0):
    rng = random.Random(seed)
    vecs = {}
    for i in range(n):
        if dup_every and i % dup_every == 0 and i:
            vecs[i * 3 - 7] = list(vecs[next(iter(vecs))])
        else:
            vecs[i * 3 - 7] = [round(rng.uniform(-5, 5), 2) for _ in range(dim)]
    return vecs


def frame(spark, vecs):
    return spark.createDataFrame([(i, v) for i, v in vecs.items()], "id long, vec array<double>")


def farthest(vecs):
    """The first of the farthest pairs as (id_a, id_b, squared distance), or None."""
    found = [(min(a, b), max(a, b), sqdist(vecs[a], vecs[b])) for a, b in itertools.combinations(vecs, 2)]
    return min(found, key=lambda p: (-p[2], p[0], p[1]), default=None)


def clustered_points(n, dim, seed):
    """Points in a few tight clusters plus a hot spot holding many copies of one coordinate."""
    rng = random.Random(seed)
    centers = [[rng.uniform(-50, 50) for _ in range(dim)] for _ in range(4)]
    vecs = {}
    for i in range(n):
        if i % 4 == 0:
            vecs[i] = list(centers[0])
        else:
            c = centers[i % len(centers)]
            vecs[i] = [round(x + rng.gauss(0, 1), 3) for x in c]
    return vecs


@pytest.mark.parametrize("n, dim", [(2, 1), (50, 1), (120, 2), (90, 3), (40, 16)])
def test_farthest_pair_matches_brute_force(spark, n, dim):
    vecs = clustered_points(n, dim, seed=n + dim)
    assert [tuple(r) for r in farthest_pairs(frame(spark, vecs)).collect()] == [farthest(vecs)]


def test_only_points_far_from_the_center_are_compared(spark):
    from tallyspace.operators.diameter import _far_out

    rng = np.random.default_rng(3)
    vecs = {i: v.tolist() for i, v in enumerate(rng.normal(size=(2000, 3)))}
    kept = _far_out(frame(spark, vecs), ())
    assert kept.count() < 200 and {*farthest(vecs)[:2]} <= {r.id for r in kept.collect()}


def test_farthest_pair_of_one_point_and_copies(spark):
    assert farthest_pairs(frame(spark, {5: [1.0, 2.0]})).collect() == []
    assert farthest_pairs(frame(spark, {}), []).collect() == []
    for dim in (2, 3):
        got = farthest_pairs(frame(spark, {3: [1.0] * dim, 1: [1.0] * dim, 2: [1.0] * dim})).collect()
        assert [tuple(r) for r in got] == [(1, 2, 0.0)]


def test_set_with_short_vectors_does_not_fail(spark):
    rows = [(i, "s", 3, [float(i), float(i % 5), 1.0]) for i in range(30)] + [(99, "s", 3, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, set_name string, dim int, vec array<double>")
    from tallyspace.operators.points import set_points

    points = set_points(df, "s")
    got = farthest_pairs(points).collect()
    assert got[0]["sqdist"] == max(sqdist(a[3], b[3]) for a, b in itertools.combinations(rows[:30], 2))
