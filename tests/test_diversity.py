"""Greedy matching and two-round diversity maximization against brute force."""

from __future__ import annotations

import math
import random

import pytest

from tallyspace.operators import diversity, farthest_first
from tests.geometry_helpers import greedy_matching


def frame(spark, vecs):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vecs.items()], "id long, vec array<double>")


LINE = {0: [0], 1: [1], 2: [4], 3: [9], 4: [10]}


@pytest.mark.parametrize("k, expected", [(4, [0, 4, 1, 3]), (3, [0, 4, 1]), (5, [0, 1, 2, 3, 4]), (9, [0, 1, 2, 3, 4]), (1, [0])])
def test_line(spark, k, expected):
    rows = diversity.greedy_matching(frame(spark, LINE), k).orderBy("step").collect()
    assert [r["id"] for r in rows] == expected


def test_square_and_copies(spark):
    square = {0: [0, 0], 1: [1, 0], 2: [0, 1], 3: [1, 1]}
    assert [r["id"] for r in diversity.greedy_matching(frame(spark, square), 2).orderBy("step").collect()] == [0, 3]
    copies = {0: [1, 1], 1: [1, 1], 2: [1, 1]}
    assert [r["id"] for r in diversity.greedy_matching(frame(spark, copies), 2).orderBy("step").collect()] == [0, 1]


@pytest.mark.parametrize("k", [2, 5, 6])
def test_random_sets_match_brute_force(spark, k):
    rng = random.Random(k)
    vecs = {i * 5 + 1: [rng.randint(0, 6), rng.randint(0, 6)] for i in range(45)}
    rows = diversity.greedy_matching(frame(spark, vecs), k).orderBy("step").collect()
    assert [r["id"] for r in rows] == greedy_matching(vecs, k)


def test_one_bucket_diversity_is_k_center(spark):
    rng = random.Random(1)
    df = frame(spark, {i: [rng.random(), rng.random()] for i in range(30)})
    picks = [(r["step"], r["id"]) for r in diversity.maximize_diversity(df, 5, 1, 42).orderBy("step").collect()]
    centers = [(r["step"], r["id"]) for r in farthest_first.k_center(df, 5, 42).orderBy("step").collect()]
    assert picks == centers


def test_two_points_with_many_buckets(spark):
    df = frame(spark, {0: [0, 0], 1: [3, 4]})
    assert diversity.maximize_diversity(df, 8, 8, 42).count() == 2


def test_selection_diversity(spark):
    df = frame(spark, {0: [0], 1: [1], 2: [4], 3: [9], 4: [10]})
    row = diversity.selection_diversity(df, [0, 1, 2, 3, 4, 4, 99]).first()
    assert row["n_points"] == 5 and math.isclose(row["avg_distance"], 5.6) and row["min_distance"] == 1.0
    one = diversity.selection_diversity(df, [2]).first()
    assert one["n_points"] == 1 and one["avg_distance"] is None and one["min_distance"] is None


@pytest.mark.parametrize("dim", [1, 2, 3])
@pytest.mark.parametrize("k", [2, 4, 7])
def test_clustered_points_match_brute_force(spark, k, dim):
    rng = random.Random(10 + k)
    vecs = {i: [rng.choice([0, 0, 5]) + round(rng.random(), 1) for _ in range(dim)] for i in range(90)}
    df = frame(spark, vecs).repartition(5)
    assert [r["id"] for r in diversity.greedy_matching(df, k).orderBy("step").collect()] == greedy_matching(vecs, k)


@pytest.mark.parametrize("k", [1, 2, 5, 8, 40])
def test_another_order_decides_ties(spark, k):
    from pyspark.sql import functions as F

    rng = random.Random(k)
    vecs = {i: [rng.randint(0, 4), rng.randint(0, 4)] for i in range(30)}
    df = frame(spark, vecs).withColumn("place", 100 - F.col("id"))
    got = [r["id"] for r in diversity.greedy_matching(df, k, order_col="place").orderBy("step").collect()]
    assert got == [100 - i for i in greedy_matching({100 - i: v for i, v in vecs.items()}, k)]


def test_many_buckets(spark):
    rng = random.Random(5)
    df = frame(spark, {i: [rng.random(), rng.random(), rng.random()] for i in range(3000)})
    found = diversity.maximize_diversity(df, 6, 1000, 42).collect()  # nearly every point is in the coreset
    assert len({r["id"] for r in found}) == 6


@pytest.mark.parametrize("k", [3, 4])
def test_matching_reaches_half_the_optimum(spark, k):
    import itertools

    rng = random.Random(20 + k)
    vecs = {i: [rng.random() * 10, rng.random() * 10] for i in range(9)}

    def score(ids):
        pairs = list(itertools.combinations(ids, 2))
        return sum(math.dist(vecs[a], vecs[b]) for a, b in pairs) / len(pairs)

    best = max(score(c) for c in itertools.combinations(vecs, k))
    picked = [r["id"] for r in diversity.greedy_matching(frame(spark, vecs), k).collect()]
    assert score(picked) >= best / 2
