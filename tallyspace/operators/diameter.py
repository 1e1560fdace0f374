"""Exact farthest pairs from the few points that can be an end of one.

In the plane these are the corners of the convex hull. In any other dimension, take a pair at a known
distance L and a center with the farthest point at distance R: both ends of a pair at least L apart lie
at least L - R from the center. All groups of a set are worked through in the same few steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.vectors import distance
from tallyspace.operators.hull import outer_layers
from tallyspace.operators.pairs import beside_group, farthest_of_all, farthest_two, squared_distances, vector_matrix
from tallyspace.session import store

_SLACK = 1e-9
_STEPS = 6


def farthest_pairs(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., id_a, id_b, sqdist)``: per group the pair at the largest distance.

    Ties go to the smallest ``(id_a, id_b)``; groups with fewer than two points have no row. The points of
    a group must have the same dimension.
    """
    points = points.select(*keys, "id", "vec")
    flat = F.size("vec") == 2
    plane, other = points.agg(F.count_if(flat), F.count_if(~flat)).first()
    ends = []
    if plane or not other:
        ends.append(outer_layers(points.where(flat), keys))
    if other:
        ends.append(_far_out(store(points.where(~flat), "points"), keys))
    return farthest_of_all(store(ends[0] if len(ends) == 1 else ends[0].union(ends[1]), "outermost-points"), keys)


def plane_outline(points: DataFrame) -> DataFrame:
    """``(id, vec, sqdist)``: corners of the hull of points in the plane, each with the squared diameter.

    The outline stands for its points: that of some outlines together is that of all their points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            ids, places = (np.concatenate(x) for x in zip(*((np.asarray(b["id"]), vector_matrix(b["vec"])) for b in held)))
            a, b = farthest_two(ids, places) if len(ids) > 1 else (ids[0], ids[0])
            square = squared_distances(places[ids == a][:1], places[ids == b][:1])[0, 0]
            for batch in held:
                yield pa.record_batch([*batch.columns, pa.array(np.full(len(batch), square))], ["id", "vec", "sqdist"])

    return outer_layers(points).mapInArrow(run, "id long, vec array<double>, sqdist double")


def _far_out(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The points that are far enough from a center to be an end of the longest distance.

    The center starts at a point, goes to the farthest point and half the way back, and then a few times
    towards the point that is farthest from it, so that all points come within little more than L / 2.
    """
    known, reach = F.col("_known"), F.col("_reach")
    center = points.groupBy(*keys).agg(F.min_by("vec", "id").alias("_center"), F.lit(0.0).alias("_known"))
    for step in range(_STEPS):
        away = beside_group(points, center, keys).withColumn("_d", distance(F.col("vec"), F.col("_center")))
        far = store(away.groupBy(*keys).agg(
            F.max_by("vec", "_d").alias("_far"), F.max("_d").alias("_reach"), F.any_value("_center").alias("_center"),
            F.max("_d" if step < 2 else "_known").alias("_known"),
        ), "centers")
        share = F.lit(1.0) if step == 0 else F.when(reach > 0, 1 - known / (2 * F.greatest(reach, F.lit(1e-300)))).otherwise(0.0)
        moved = F.zip_with("_center", "_far", lambda c, x: c + (x - c) * F.col("_share"))
        center = far.withColumn("_share", share).select(*keys, moved.alias("_center"), "_known")
    least = known * (1 - _SLACK) - reach * (1 + _SLACK)
    rows = beside_group(points, far.select(*keys, "_center", least.alias("_least")), keys)
    return rows.where(distance(F.col("vec"), F.col("_center")) >= F.col("_least")).select(*points.columns)
