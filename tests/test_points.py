"""Coordinate parsing, vector validity and distances to a few fixed points.

All coordinate lines and vectors in this module are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyspace.operators import points as pts


def points_of(spark, vecs):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)], "id long, vec array<double>")


@pytest.mark.parametrize(
    "line, vec, reason",
    [
        ("45.1,9.2", [45.1, 9.2], None),
        (" 45.1 , 9.2 ", [45.1, 9.2], None),
        ("45.1,9.2,", [45.1, 9.2], None),
        ("45.1,9.2,,", [45.1, 9.2], None),
        ("45.1,9.2\r", [45.1, 9.2], None),
        ("4.51e1,-9.2E0", [45.1, -9.2], None),
        ("+45.,.5", [45.0, 0.5], None),
        ("45.1,9.2,\r", None, "field_count"),
        ("45.1", None, "field_count"),
        ("45.1,9.2,7", None, "field_count"),
        ("45,1;9,2", None, "field_count"),
        ("", None, "field_count"),
        ("NaN,9.2", None, "not_finite"),
        ("45.1,Infinity", None, "not_finite"),
        ("1e999,9.2", None, "not_finite"),
        ("lat,lon", None, "not_number"),
        (",9.2", None, "not_number"),
        ("45.1d,9.2", None, "not_number"),
        ("0x1p3,9.2", None, "not_number"),
        (None, None, "null"),
    ],
)
def test_parse_coordinate_lines(spark, line, vec, reason):
    df = spark.createDataFrame([(1, line)], "line_id long, line string")
    row = pts.parse_points(df).first()
    assert row["reason"] == reason
    assert row["vec"] == vec


def test_set_points_keep_only_valid_vectors(spark):
    rows = [
        (1, "s", 2, [1.0, 2.0]),
        (2, "s", 2, None),
        (3, "s", 2, [1.0]),
        (4, "s", 2, [1.0, float("nan")]),
        (5, "s", 2, [float("inf"), 1.0]),
        (6, "t", 2, [0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, set_name string, dim int, vec array<double>")
    assert [r["id"] for r in pts.set_points(df, "s").collect()] == [1]
    counts = {r["set_name"]: (r["n_valid"], r["n_invalid"]) for r in pts.point_counts(df).collect()}
    assert counts == {"s": (1, 4), "t": (1, 0)}


def test_duplicates_fold_negative_zero(spark):
    df = points_of(spark, [[0.0, 1.0], [-0.0, 1.0], [2.0, 2.0], [2.0, 2.0], [2.0, 2.0], [3.0, 3.0]])
    rows = sorted((r["min_id"], r["n_points"], tuple(r["vec"])) for r in pts.duplicate_points(df).collect())
    assert rows == [(0, 2, (0.0, 1.0)), (2, 3, (2.0, 2.0))]


def test_sample_is_seeded_and_sized(spark):
    df = points_of(spark, [[i, 0] for i in range(30)])
    a = sorted(r["id"] for r in pts.sample_points(df, 5, 7).collect())
    b = sorted(r["id"] for r in pts.sample_points(df.repartition(4), 5, 7).collect())
    assert a == b and len(set(a)) == 5
    assert pts.sample_points(df, 100, 7).count() == 30
    one = points_of(spark, [[1, 1]])
    assert pts.sample_points(one, 5, 1).count() == 1


def test_nearest_center_ties_go_to_smaller_center(spark):
    df = points_of(spark, [[0], [2], [1], [5]])
    rows = {r["id"]: (r["center_id"], r["dist"]) for r in pts.nearest_center(df, [1, 0]).collect()}
    assert rows == {0: (0, 0.0), 1: (1, 0.0), 2: (0, 1.0), 3: (1, 3.0)}
    radius = pts.covering_radius(df, [0, 1]).first()
    assert (radius["n_centers"], radius["radius"]) == (2, 3.0)


def test_many_centers_use_the_folded_path(spark):
    vecs = [[float(i), float(i % 7)] for i in range(100)]
    df = points_of(spark, vecs)
    centers = list(range(0, 100, 1))
    rows = pts.nearest_center(df, centers).collect()
    assert all(r["center_id"] == r["id"] and r["dist"] == 0.0 for r in rows)


def test_probe_and_vector_distances(spark):
    df = points_of(spark, [[0, 0], [3, 4], [6, 8]])
    rows = {(r["id"], r["probe_id"]): r["dist"] for r in pts.probe_distances(df, [1]).collect()}
    assert rows == {(0, 1): 5.0, (1, 1): 0.0, (2, 1): 5.0}
    vd = {r["id"]: (r["sqdist"], r["dist"]) for r in pts.vector_distance(df).collect()}
    assert vd == {0: (0.0, 0.0), 1: (25.0, 5.0), 2: (100.0, 10.0)}
    assert math.isclose(vd[1][1], math.sqrt(vd[1][0]))


def test_vector_distance_of_empty_set(spark):
    empty = spark.createDataFrame([], "id long, vec array<double>")
    assert pts.vector_distance(empty).count() == 0
    assert empty.filter(F.col("id") > 0).count() == 0
