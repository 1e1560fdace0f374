"""Point sets: validation, parsing, sampling and distances to a few fixed points.

A point set is a DataFrame ``(id BIGINT, vec ARRAY<DOUBLE>)`` with unique ids; coordinates are
plane Euclidean. Operators that measure against a handful of fixed points (a reference point,
probes, centers) fetch those points once (their number is a parameter, not a data size) and
compile them into the projection as literals, so the pass over the points is a narrow,
code-generated projection with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspace.functions import rows_where
from tallyspace.functions.coords import parse_coordinates
from tallyspace.functions.vectors import seeded_rank, sq_distance_to, valid_vector

# Above this many fixed points the distances are folded over an array literal instead of being
# unrolled into one expression per point.
UNROLL_LIMIT = 64


def set_points(point_sets: DataFrame, set_name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Valid points of one set: ``(id, vec, *keep)``.

    A row is valid when ``vec`` is not null, has ``dim`` entries and all of them are finite;
    the set filter is pushed into the Parquet scan.
    """
    return point_sets.filter(F.col("set_name") == F.lit(set_name)).filter(
        valid_vector(F.col("vec"), F.col("dim"))
    ).select(F.col("vec_id").alias("id"), "vec", *keep)


def point_counts(point_sets: DataFrame) -> DataFrame:
    """``(set_name, dim, n_valid, n_invalid)`` per set."""
    ok = valid_vector(F.col("vec"), F.col("dim"))
    return point_sets.groupBy("set_name").agg(
        F.min("dim").alias("dim"),
        F.count_if(ok).cast("long").alias("n_valid"),
        F.count_if(~ok).cast("long").alias("n_invalid"),
    )


def parse_points(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """All coordinate lines with ``vec`` and ``reason`` (null when the line is valid)."""
    return parse_coordinates(lines, line_col, keep)


def valid_parsed_points(lines: DataFrame, line_col: str = "line", id_col: str = "line_id",
                        keep: Sequence[str] = ()) -> DataFrame:
    """Valid coordinate lines as points ``(id, vec, *keep)`` with ``id`` the line id."""
    cols = list(dict.fromkeys([id_col, *keep]))
    parsed = parse_points(lines, line_col, cols)
    rest = [c for c in keep if c != id_col]
    return rows_where(parsed, F.col("reason").isNull(), [F.col(id_col).alias("id"), "vec", *rest])


def duplicate_points(points: DataFrame) -> DataFrame:
    """``(vec, n_points, min_id)`` for coordinates held by two or more points.

    ``-0.0`` is folded into ``0.0`` first so equal doubles group together. A hot coordinate is
    pre-counted in every map task, so it never lands on one reducer row by row.
    """
    norm = F.transform(F.col("vec"), lambda x: x + F.lit(0.0))
    return (
        points.select(norm.alias("vec"), "id")
        .groupBy("vec")
        .agg(F.count(F.lit(1)).alias("n_points"), F.min("id").alias("min_id"))
        .filter(F.col("n_points") >= 2)
    )


def sample_points(points: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """``(id, vec)``: ``min(k, n)`` distinct points, a uniform k-subset for each seed.

    Points are ranked by ``md5("<seed>:<id>")`` and the k lowest are kept, which Spark plans as a
    per-partition top-k merged into one: only k rows per partition move.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return points.orderBy(seeded_rank(seed, F.col("id")), F.col("id")).limit(k).select("id", "vec")


def fetch_points(points: DataFrame, ids: Sequence[int]) -> list[tuple[int, list[float]]]:
    """The ``(id, vec)`` of a short list of ids, in the order given; unknown ids are skipped."""
    wanted = [int(i) for i in dict.fromkeys(ids)]
    if not wanted:
        return []
    rows = {r["id"]: list(r["vec"]) for r in points.filter(F.col("id").isin(wanted)).select("id", "vec").collect()}
    return [(i, rows[i]) for i in wanted if i in rows]


def _sq_to_each(vec: Column, fixed: Sequence[tuple[int, list[float]]]) -> Column:
    """``array<struct<sqdist, fid>>`` of squared distances to each fixed point."""
    if len(fixed) <= UNROLL_LIMIT:
        return F.array(*[
            F.struct(sq_distance_to(vec, v).alias("sqdist"), F.lit(i).cast("long").alias("fid")) for i, v in fixed
        ])
    lit = F.array(*[
        F.struct(F.lit(i).cast("long").alias("fid"), F.array(*[F.lit(float(x)) for x in v]).alias("v"))
        for i, v in fixed
    ])
    return F.transform(lit, lambda c: F.struct(
        F.aggregate(F.zip_with(vec, c["v"], lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, t: a + t).alias("sqdist"),
        c["fid"].alias("fid"),
    ))


def vector_distance(points: DataFrame, ref_id: int | None = None) -> DataFrame:
    """``(id, sqdist, dist)`` from every point to the reference point (default: smallest id)."""
    if ref_id is None:
        ref_id = points.agg(F.min("id")).first()[0]
        if ref_id is None:
            return points.select("id", F.lit(None).cast("double").alias("sqdist"), F.lit(None).cast("double").alias("dist")).limit(0)
    fixed = fetch_points(points, [ref_id])
    if not fixed:
        raise ValueError(f"reference id {ref_id} is not a valid point")
    sq = sq_distance_to(F.col("vec"), fixed[0][1])
    return points.select("id", sq.alias("sqdist")).withColumn("dist", F.sqrt("sqdist"))


def probe_distances(points: DataFrame, probe_ids: Sequence[int]) -> DataFrame:
    """``(id, probe_id, dist)`` for every point and every probe."""
    fixed = fetch_points(points, probe_ids)
    if not fixed:
        return points.select("id", F.lit(None).cast("long").alias("probe_id"), F.lit(None).cast("double").alias("dist")).limit(0)
    return points.select("id", F.explode(_sq_to_each(F.col("vec"), fixed)).alias("_p")).select(
        "id", F.col("_p.fid").alias("probe_id"), F.sqrt("_p.sqdist").alias("dist")
    )


def nearest_center(points: DataFrame, center_ids: Sequence[int]) -> DataFrame:
    """``(id, center_id, dist)``: each point's nearest center, ties to the smaller center id."""
    fixed = fetch_points(points, center_ids)
    if not fixed:
        raise ValueError("no center is a valid point")
    best = F.array_min(_sq_to_each(F.col("vec"), fixed))
    return points.select("id", best.alias("_b")).select(
        "id", F.col("_b.fid").alias("center_id"), F.sqrt("_b.sqdist").alias("dist")
    )


def covering_radius(points: DataFrame, center_ids: Sequence[int]) -> DataFrame:
    """``(n_centers, radius)``: the largest distance from a point to its nearest center."""
    fixed = fetch_points(points, center_ids)
    nearest = nearest_center(points, [i for i, _ in fixed])
    return nearest.agg(
        F.lit(len(fixed)).cast("long").alias("n_centers"),
        F.coalesce(F.max("dist"), F.lit(0.0)).alias("radius"),
    )
