"""k-means clusters by Lloyd's rounds over distributed points.

A round is one pass: the centers are compiled into the projection, and every map task sums its
points per cluster, so only k rows per task are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.vectors import seeded_rank
from tallyspace.operators.farthest_first import farthest_first
from tallyspace.operators.points import _sq_to_each
from tallyspace.session import cut_lineage


@dataclass
class _Clusters:
    rows: list[tuple[int, list[float], int, float]]  # cluster, center, points, cost
    cost: float


def k_means(points: DataFrame, k: int = 8, seed: int = 42, tolerance: float = 0.001) -> DataFrame:
    """``(cluster, center, n_points, cost)``: ``min(k, distinct vectors)`` clusters, none empty.

    The rounds run from two starts, the farthest-first centers from the smallest id and a seeded
    sample of distinct vectors, and the cheaper result is returned; so its cost never exceeds that of
    the farthest-first centers. Rounds end once another would lower the cost by at most ``tolerance``
    of itself. No points give no rows.
    """
    schema = "cluster int, center array<double>, n_points long, cost double"
    origin = points.agg(F.min_by("vec", "id")).first()[0]
    if origin is None:
        return points.sparkSession.createDataFrame([], schema)
    # Clusters far from zero would lose the digits that tell their points apart.
    nearby = F.array(*[F.get("vec", F.lit(i)) - x for i, x in enumerate(origin)])
    held = cut_lineage(points.select("id", nearby.alias("vec")))
    first = held.agg(F.min("id")).first()[0]
    far = [list(r.vec) for r in farthest_first(held, k, seed, start_ids=first)[0].orderBy("step").collect()]
    distinct = held.groupBy("vec").agg(F.min("id").alias("id"))
    drawn = distinct.orderBy(seeded_rank(seed, F.col("id")), "id").limit(len(far)).collect()
    settled = [_settle(held, start, tolerance) for start in (far, [list(r.vec) for r in drawn])]
    best = min(settled, key=lambda c: c.cost).rows
    rows = [(c, [x + o for x, o in zip(center, origin)], n, cost) for c, center, n, cost in best]
    return points.sparkSession.createDataFrame(rows, schema)


def _settle(points: DataFrame, centers: list[list[float]], tolerance: float) -> _Clusters:
    """Move the centers to their means until that no longer pays; an empty cluster restarts at the farthest point."""
    before = None
    while True:
        found = {r.cluster: r for r in _assign(points, centers).collect()}
        cost = sum(found[c].cost for c in sorted(found))
        if before is not None and before.cost - cost <= tolerance * before.cost:
            return before
        empty = next((c for c in range(1, len(centers) + 1) if c not in found), None)
        rows = [(c, centers[c - 1], found[c].n_points, found[c].cost) for c in sorted(found)]
        before = _Clusters(rows, cost) if empty is None else None
        # 12 digits: sums of doubles differ in their last bits with the order in which tasks end.
        centers = [
            [float(f"{s / found[c].n_points:.12g}") for s in found[c].sums] if c in found else center
            for c, center in enumerate(centers, 1)
        ]
        if empty is not None:
            centers[empty - 1] = list(max((r.farthest for r in found.values()), key=lambda f: (f.sqdist, f.id)).vec)


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Per cluster with points: their number, coordinate sums, cost and farthest point; ties to the lower cluster."""
    near = points.select("id", "vec", F.array_min(_sq_to_each(F.col("vec"), list(enumerate(centers, 1)))).alias("_b"))
    sums = F.array(*[F.sum(F.get("vec", F.lit(i))) for i in range(len(centers[0]))])
    sqdist = F.col("_b.sqdist")
    return near.groupBy(F.col("_b.fid").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(sqdist).alias("cost"), sums.alias("sums"),
        F.max_by(F.struct(sqdist.alias("sqdist"), "id", "vec"), F.struct(sqdist, "id")).alias("farthest"),
    )
