"""Farthest-first traversal, coresets and the diameter estimates built on them."""

from __future__ import annotations

import math
import random

from tallyspace.operators import farthest_first as ff
from tallyspace.plans import points as plans
from tests.geometry_helpers import diameter, farthest_first


def frame(spark, vecs):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vecs.items()], "id long, vec array<double>")


LINE = {0: [0], 1: [1], 2: [4], 3: [9], 4: [10]}
SQUARE = {0: [0, 0], 1: [1, 0], 2: [0, 1], 3: [1, 1]}


def test_line_from_first_point(spark):
    rows = ff.k_center(frame(spark, LINE), 3, start_id=0).orderBy("step").collect()
    assert [r["id"] for r in rows] == [0, 4, 2]
    assert rows[0]["pick_distance"] is None and rows[1]["pick_distance"] == 10.0 and rows[2]["pick_distance"] == 4.0


def test_square_ties_go_to_smallest_id(spark):
    rows = ff.k_center(frame(spark, SQUARE), 4, start_id=0).orderBy("step").collect()
    assert [r["id"] for r in rows] == [0, 3, 1, 2]


def test_copies_stop_early(spark):
    rows = ff.k_center(frame(spark, {0: [1, 1], 1: [1, 1], 2: [1, 1]}), 3, start_id=0).collect()
    assert [r["id"] for r in rows] == [0]


def test_centers_for_k_are_a_prefix_of_k_plus_one(spark):
    rng = random.Random(5)
    vecs = {i * 7: [rng.random(), rng.random()] for i in range(60)}
    df = frame(spark, vecs)
    a = [r["id"] for r in ff.k_center(df, 5, seed=3).orderBy("step").collect()]
    b = [r["id"] for r in ff.k_center(df, 6, seed=3).orderBy("step").collect()]
    assert b[:5] == a
    assert a == farthest_first(vecs, 5, a[0])


def test_pick_distances_never_increase(spark):
    rng = random.Random(8)
    vecs = {i: [rng.random() * 10, rng.random()] for i in range(80)}
    picks = [r["pick_distance"] for r in ff.k_center(frame(spark, vecs), 10, seed=1).orderBy("step").collect()][1:]
    assert all(x >= y for x, y in zip(picks, picks[1:]))


def test_coreset_matches_per_bucket_brute_force(spark):
    rng = random.Random(2)
    vecs = {i - 20: [rng.randint(0, 9), rng.randint(0, 9)] for i in range(70)}
    df = frame(spark, vecs)
    core, radius = ff.coreset(df, 4, 3, seed=11, with_radius=True)
    got = {}
    for r in core.orderBy("bucket", "step").collect():
        got.setdefault(r["bucket"], []).append(r["id"])
    for b, ids in got.items():
        members = {i: v for i, v in vecs.items() if i % 3 == b}
        assert ids == farthest_first(members, 4, ids[0])
    radii = {r["bucket"]: r["radius"] for r in radius.collect()}
    for b, ids in got.items():
        members = {i: v for i, v in vecs.items() if i % 3 == b}
        expect = max(min(math.dist(v, vecs[c]) for c in ids) for v in members.values())
        assert math.isclose(radii[b], expect)


def test_coreset_with_one_bucket_is_k_center(spark):
    rng = random.Random(4)
    df = frame(spark, {i: [rng.random(), rng.random()] for i in range(40)})
    core = [r["id"] for r in ff.coreset(df, 6, 1, seed=9).orderBy("step").collect()]
    kc = [r["id"] for r in ff.k_center(df, 6, seed=9).orderBy("step").collect()]
    assert core == kc


def test_estimates_lie_within_bounds(spark):
    rng = random.Random(6)
    vecs = {i: [rng.gauss(0, 1), rng.gauss(0, 3)] for i in range(50)}
    df = frame(spark, vecs)
    d = diameter(vecs)
    for k in (2, 3, 8):
        s = plans.sampled_diameter_of(df, k, 42).first()["diameter_estimate"]
        c = plans.k_center_diameter_of(df, k, 42).first()["diameter_estimate"]
        assert d / 2 - 1e-12 <= s <= d + 1e-12
        assert d / 2 - 1e-12 <= c <= d + 1e-12
    assert math.isclose(plans.sampled_diameter_of(df, 50, 42).first()["diameter_estimate"], d)
    assert plans.k_center_diameter_of(df, 1, 42).first()["diameter_estimate"] == 0.0
