"""Whole-job reports and estimates against values worked out by hand or by brute force."""

from __future__ import annotations

import itertools
import math
import tempfile
import time

import numpy as np
import pytest

from tallyspace.operators import diversity, hull, sketches
from tallyspace.plans import classes, points, words

RECORDS = "line_id long, line string"


def test_class_count_report_and_its_totals(spark):
    root = tempfile.mkdtemp(prefix="tallyspace-report-")
    lines = ["1 b", "2 b", "3 a", "x", None, "4 a", "5 c"]
    spark.createDataFrame(list(enumerate(lines)), RECORDS).write.parquet(f"{root}/record_lines.parquet")
    for k in (1, 4):
        report = sorted(map(tuple, classes.class_count_report(spark, root, k=k).collect()))
        assert report == [("a", 2, 1, True), ("b", 2, 2, False), ("c", 1, 3, False)]
        totals = classes.class_count_totals(spark).first()
        assert totals.n_invalid == 2
        assert totals.max_partition_size == classes.max_partition_size(spark, root, k=k).first().max_partition_size
        assert math.ceil(7 / k) <= totals.max_partition_size <= 7


def test_word_report_counts_by_three_routes(spark, sf0001):
    plan = words.corpus_word_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "salt" in plan and "part" in plan


def test_vocabulary_estimate_counts_the_empty_token(spark):
    lines = spark.createDataFrame([("",), ("a",), ("a",)], "body string")
    assert round(sketches.approx_vocabulary_size(lines).first()[0]) == 2


def test_diversity_report_averages_the_selection(spark, sf0001):
    rows = points.diversity_report(spark, sf0001, k=5).collect()
    found = [math.dist((a.lat, a.lon), (b.lat, b.lon)) for a, b in itertools.combinations(rows, 2)]
    assert len(rows) == 5
    assert rows[0].avg_distance == pytest.approx(sum(found) / len(found))


def test_sampled_mean_distance_is_near_the_exact_one(spark, sf0001):
    exact = points.mean_pairwise_distance(spark, sf0001).first().avg_distance
    assert points.approx_mean_pairwise_distance(spark, sf0001).first().avg_distance_estimate == pytest.approx(exact, rel=0.1)


def test_matching_ends_when_most_points_coincide(spark):
    rows = [(i, [0.0, 0.0]) for i in range(3000)] + [(3000, [5.0, 0.0]), (3001, [0.0, 7.0])]
    df = spark.createDataFrame(rows, "id long, vec array<double>")
    began = time.monotonic()
    assert [r.id for r in diversity.greedy_matching(df, 6).orderBy("step").collect()] == [3000, 3001, 0, 1, 2, 3]
    assert time.monotonic() - began < 60


def test_layers_hold_every_corner_left_after_removals(spark, monkeypatch):
    monkeypatch.setattr(hull, "HELD_ROWS", 50)  # outlines are reduced again and again
    rng = np.random.default_rng(7)
    places = {i: v.tolist() for i, v in enumerate(rng.integers(0, 12, (500, 2)).astype(float) + 1e6)}
    df = spark.createDataFrame(list(places.items()), "id long, vec array<double>").repartition(4)
    kept = {r.id for r in hull.outer_layers(df, depth=5, copies=9).collect()}
    ids = np.array(list(places))
    for _ in range(4):  # the corners of what is left, taken away one by one
        corners = ids[hull.layer_rows(ids, np.array([places[i] for i in ids]), copies=1)]
        assert set(corners.tolist()) <= kept
        ids = ids[ids != rng.choice(corners)]


def test_hull_of_equal_points(spark):
    df = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(5)], "id long, vec array<double>")
    assert sorted(r.id for r in hull.outer_layers(df).collect()) == [0, 1]
