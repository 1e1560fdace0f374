"""Sums of distances over cells of the plane against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyspace.operators.plane_sums import plane_distance_sum
from tallyspace.plans import points


def frame(spark, places, name="pickups"):
    rows = [(i, name, 2, vec) for i, vec in enumerate(places.tolist())]
    return spark.createDataFrame(rows, "vec_id long, set_name string, dim int, vec array<double>")


def all_distances(places):
    return sum(float(np.sqrt(((places[i + 1 :] - p) ** 2).sum(axis=1)).sum()) for i, p in enumerate(places))


@pytest.mark.parametrize("n", [2, 4000])
def test_sum_equals_that_of_all_pairs(spark, n):
    rng = np.random.default_rng(n)
    places = np.concatenate([rng.normal(size=(n // 2, 2)), rng.normal(size=(n // 2, 2)) * 0.01 + [3, 1]])
    places[: n // 4] = places[-1]
    found = plane_distance_sum(frame(spark, places).withColumnRenamed("vec_id", "id"))
    assert math.isclose(found, all_distances(places), rel_tol=1e-12)


def test_many_points_do_not_meet_in_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(points, "MANY_POINTS", 500)
    monkeypatch.setattr(points.pairs, "distance_sums", None)
    places = np.random.default_rng(1).normal(size=(900, 2))
    frame(spark, places).write.parquet(f"{tmp_path}/point_sets.parquet")
    n, mean = points.mean_pairwise_distance(spark, str(tmp_path)).first()
    assert n == 900 and math.isclose(mean, all_distances(places) / (900 * 899 / 2), rel_tol=1e-12)
