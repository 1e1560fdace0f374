"""Diversity maximization: greedy farthest-pair matching and its two-round coreset version.

Greedy matching (Hassin, Rubinstein and Tamir) repeatedly takes the farthest pair of unused points.
In the plane that pair lies on the hull of the unused points, and as at most k - 2 points are used before
the last round, only the first k - 1 layers of the points can ever be on it. In other dimensions the pair
of a round is among the k - 1 farthest partners of one of its ends, so one pass over all pairs keeps
those. The two-round version (Ceccarello, Pietracaprina, Pucci and Upfal) first shrinks the input to a
per-bucket farthest-first coreset of at most k*L points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.operators.farthest_first import coreset
from tallyspace.operators.hull import layer_rows, outer_layers
from tallyspace.operators.pairs import distance_sums, farthest_partners, farthest_two, vector_matrix


def greedy_matching(points: DataFrame, k: int = 8, order_col: str = "id") -> DataFrame:
    """``(step, id)``: k points picked by greedy farthest-pair matching.

    ``order_col`` (unique per point; default the id) orders points for ties between equally far
    pairs, for the extra point of an odd k (the first unused one) and for k >= n (all points in
    that order). Each pair is emitted lower ``order_col`` first. Ids are distinct even when
    points coincide.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    named = points.select(F.col(order_col).alias("_o"), F.col("id").alias("_id"), "vec")
    n, plane = named.agg(F.count("*"), F.count_if(F.size("vec") == 2)).first()
    if k >= n:
        w = Window.orderBy("_o")  # at most k rows
        return named.select(F.row_number().over(w).cast("int").alias("step"), F.col("_id").alias("id"))
    keyed = named.select(F.col("_o").alias("id"), "vec")
    chosen = [] if k == 1 else _match_layers(keyed, k) if plane == n else _match_partners(keyed, k)
    if k % 2 == 1:
        chosen.append(named.where(~F.col("_o").isin(chosen)).agg(F.min("_o")).first()[0])
    picks = points.sparkSession.createDataFrame([(i + 1, o) for i, o in enumerate(chosen)], "step int, _o long")
    return named.join(F.broadcast(picks), "_o").select("step", F.col("_id").alias("id"))


def _match_layers(points: DataFrame, k: int) -> list[int]:
    """The pairs of the plane in the order they are taken; one task peels the outer layers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("id").to_numpy(), vector_matrix(b.column("vec"))) for b in batches if len(b)]
        if not held:
            return
        (ids, places), taken = (np.concatenate(x) for x in zip(*held)), []
        for _ in range(k // 2):
            rim = layer_rows(ids, places)
            taken += farthest_two(ids[rim], places[rim])
            free = ~np.isin(ids, taken)
            ids, places = ids[free], places[free]
        yield pa.record_batch([pa.array(range(len(taken)), pa.int32()), pa.array(taken, pa.int64())], ["at", "id"])

    layers = outer_layers(points, depth=k - 1, copies=k)
    return [r.id for r in sorted(layers.mapInArrow(run, "at int, id long").collect())]  # at most k rows


def _match_partners(points: DataFrame, k: int) -> list[int]:
    """The pairs of any space in the order they are taken, from each point's farthest partners."""
    # At most k points are taken in all, so of equal points only the first k can be among them.
    copies = Window.partitionBy("vec").orderBy("id")
    few = points.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k).drop("_copy")
    partners = farthest_partners(few, k - 1)
    pairs = partners.select(
        F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b"), "sqdist"
    ).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    chosen: list[int] = []
    for _ in range(k // 2):
        free = pairs.where(~F.col("a").isin(chosen) & ~F.col("b").isin(chosen)) if chosen else pairs
        chosen += free.agg(F.min_by(F.struct("a", "b"), F.struct(-F.col("sqdist"), "a", "b"))).first()[0]
    pairs.unpersist()
    return chosen


def maximize_diversity(points: DataFrame, k: int = 8, n_buckets: int = 4, seed: int = 42) -> DataFrame:
    """``(step, id)``: k diverse points from a per-bucket coreset followed by greedy matching.

    Round 1 picks k farthest-first centers in each bucket ``id mod n_buckets``; round 2 runs greedy
    matching on those at most k*L points, breaking ties in coreset order (bucket, step). Both rounds are
    distributed, so ``n_buckets`` can be large.
    """
    core = coreset(points, k, n_buckets, seed)
    position = F.row_number().over(Window.orderBy("bucket", "step")).cast("long")  # k*L rows, set by the parameters
    return greedy_matching(core.select("id", "vec", position.alias("_position")), k, "_position")


def selection_diversity(points: DataFrame, ids) -> DataFrame:
    """``(n_points, avg_distance, min_distance)`` of the valid points among ``ids``."""
    wanted = sorted({int(i) for i in ids})
    chosen = points.filter(F.col("id").isin(wanted)).select("id", "vec")
    n = chosen.count()
    if n < 2:
        spark = points.sparkSession
        return spark.createDataFrame([(n, None, None)], "n_points long, avg_distance double, min_distance double")
    sums = distance_sums(chosen)
    return sums.select(
        F.lit(n).cast("long").alias("n_points"),
        (F.col("sum_dist") / F.col("n_pairs")).alias("avg_distance"),
        F.col("min_dist").alias("min_distance"),
    )
