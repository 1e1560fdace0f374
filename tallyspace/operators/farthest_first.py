"""Farthest-first traversal (Gonzalez's 2-approximate k-center) as distributed rounds.

The points stay distributed. Every point carries the squared distance to its nearest center
chosen so far; a round folds in the newest centers (one per group, joined by broadcast, since
there are at most as many as groups) and finds, per group, the point farthest from its centers
with one partial aggregation. Only the picked centers (one row per group and round) reach the
driver. Grouping runs the traversal independently in every bucket at once, which is how the
coreset is built: k rounds, whatever the number of buckets. The state is persisted between
rounds, and its lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspace.functions.vectors import seeded_rank, sq_distance, sq_distance_to
from tallyspace.session import cut_lineage

# Up to this many groups the round's centers are compiled into the projection; beyond it they
# are joined by broadcast (one row per group).
INLINE_GROUPS = 64

_CENTER_SCHEMA = T.StructType([
    T.StructField("_g", T.LongType()),
    T.StructField("_cvec", T.ArrayType(T.DoubleType())),
])


def farthest_first(
    points: DataFrame,
    k: int,
    seed: int = 42,
    group_col: str | None = None,
    start_ids: Mapping[int, int] | int | None = None,
    with_radius: bool = False,
    checkpoint_every: int = 4,
) -> tuple[DataFrame, DataFrame | None]:
    """Pick up to k centers per group by farthest-first traversal.

    The first center of a group is ``start_ids`` (an id, or a map group -> id) or else the point
    with the lowest ``md5("<seed>:<id>")``. Each next center is the point whose distance to its
    nearest chosen center is largest, ties to the smallest id; a group stops early once that
    distance is 0. Returns ``(centers, radius)``: ``centers`` has ``(group, step, id, vec,
    pick_distance)`` with ``pick_distance`` null at step 1, and ``radius`` (when requested) has
    ``(group, radius)``, the largest distance from a point of the group to its nearest center.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    gkey = (F.col(group_col) if group_col else F.lit(0)).cast("long")
    base = points.select(gkey.alias("_g"), "id", "vec")

    if isinstance(start_ids, int):
        start_ids = {0: start_ids}
    firsts = base.groupBy("_g").agg(
        F.min_by(F.struct("id", "vec"), F.struct(seeded_rank(seed, F.col("id")), F.col("id"))).alias("_c")
    ).select("_g", "_c.id", "_c.vec").collect()
    picked = {r["_g"]: [(1, r["id"], list(r["vec"]), None)] for r in firsts}
    if start_ids:
        wanted = [int(i) for i in start_ids.values()]
        found = {r["id"]: (r["_g"], list(r["vec"])) for r in base.filter(F.col("id").isin(wanted)).collect()}
        for g, sid in start_ids.items():
            if sid not in found or found[sid][0] != g:
                raise ValueError(f"start id {sid} is not a valid point of group {g}")
            picked[g] = [(1, sid, found[sid][1], None)]

    dims = {len(first[0][2]) for first in picked.values()}
    dim = dims.pop() if len(dims) == 1 else None
    state = base.withColumn("_sq", F.lit(float("inf")))
    active = set(picked)
    persisted: list[DataFrame] = []
    last = {g: picked[g][-1] for g in picked}
    radius = None
    for step in range(2, k + 2):
        if step == k + 1 and not with_radius:
            break
        newest = [(g, last[g][2]) for g in sorted(active)]
        if not newest:
            break
        if len(newest) <= INLINE_GROUPS:
            # A few groups: the newest centers go into the projection as literals.
            nearest = None
            for g, cvec in newest:
                nearest = (F.when(F.col("_g") == F.lit(g), sq_distance_to(F.col("vec"), cvec)) if nearest is None
                           else nearest.when(F.col("_g") == F.lit(g), sq_distance_to(F.col("vec"), cvec)))
            state = state.withColumn("_sq", F.coalesce(F.least("_sq", nearest), F.col("_sq")))
        else:
            centers = spark.createDataFrame(newest, _CENTER_SCHEMA)
            state = (
                state.join(F.broadcast(centers), "_g", "left")
                .withColumn("_sq", F.when(F.col("_cvec").isNull(), F.col("_sq"))
                            .otherwise(F.least("_sq", sq_distance(F.col("vec"), F.col("_cvec"), dim))))
                .drop("_cvec")
            )
        if (step - 1) % checkpoint_every == 0:
            state = cut_lineage(state)
        else:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(state)
        if step == k + 1:
            if with_radius:
                radius = state.groupBy("_g").agg(F.sqrt(F.max("_sq")).alias("radius"))
                radius = spark.createDataFrame(radius.collect(), "_g long, radius double")
            break
        far = state.filter(F.col("_g").isin(sorted(active))).groupBy("_g").agg(
            F.max_by(F.struct("id", "vec", "_sq"), F.struct(F.col("_sq"), F.bitwise_not(F.col("id")))).alias("_f")
        ).select("_g", "_f.id", "_f.vec", "_f._sq").collect()
        last = {}
        for r in far:
            if r["_sq"] is None or r["_sq"] <= 0.0:
                active.discard(r["_g"])
                continue
            entry = (step, r["id"], list(r["vec"]), float(r["_sq"]) ** 0.5)
            picked[r["_g"]].append(entry)
            last[r["_g"]] = entry
        active &= set(last)
        if len(persisted) > 1:
            persisted[-2].unpersist()
        if not active and not with_radius:
            break
        if not active:
            # Every group stopped early: its state already covers all of its centers.
            radius = state.groupBy("_g").agg(F.sqrt(F.max("_sq")).alias("radius"))
            radius = spark.createDataFrame(radius.collect(), "_g long, radius double")
            break
    for df in persisted:
        df.unpersist()
    if with_radius and radius is None:  # no points
        radius = spark.createDataFrame([], "_g long, radius double")

    rows = [(g, s, i, v, d) for g, entries in picked.items() for (s, i, v, d) in entries]
    schema = "_g long, step int, id long, vec array<double>, pick_distance double"
    centers_df = spark.createDataFrame(rows, schema)
    if group_col:
        centers_df = centers_df.withColumnRenamed("_g", group_col)
        if radius is not None:
            radius = radius.withColumnRenamed("_g", group_col)
    else:
        centers_df = centers_df.drop("_g")
        if radius is not None:
            radius = radius.drop("_g")
    return centers_df, radius


def k_center(points: DataFrame, k: int = 8, seed: int = 42, start_id: int | None = None) -> DataFrame:
    """``(step, id, pick_distance)``: k farthest-first centers in pick order."""
    centers, _ = farthest_first(points, k, seed, start_ids=start_id)
    return centers.select("step", "id", "pick_distance")


def coreset(points: DataFrame, k: int = 8, n_buckets: int = 4, seed: int = 42, with_radius: bool = False):
    """``(bucket, step, id, vec)``: k farthest-first centers in every bucket ``id mod n_buckets``.

    With ``with_radius`` also returns ``(bucket, radius)``: how far any point is from the
    nearest coreset point of its own bucket.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    bucketed = points.withColumn("bucket", F.pmod(F.col("id"), F.lit(n_buckets).cast("long")))
    centers, radius = farthest_first(bucketed, k, seed, group_col="bucket", with_radius=with_radius)
    centers = centers.select(F.col("bucket").cast("int").alias("bucket"), "step", "id", "vec")
    if with_radius:
        return centers, radius.select(F.col("bucket").cast("int").alias("bucket"), "radius")
    return centers
