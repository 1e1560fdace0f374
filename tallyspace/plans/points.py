"""Point-set jobs over ``point_sets`` (stored vectors) and ``point_lines`` (coordinate lines).

Jobs over ``point_sets`` work on one set, ``pickups`` by default; its valid rows are those whose
vector is present, has the declared dimension and only finite coordinates. Jobs over
``point_lines`` parse the lines first; a point's id is its line id.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.functions.vectors import valid_vector
from tallyspace.session import cut_lineage
from tallyspace.operators import areas, clusters, diversity, farthest_first, pairs, points as pts
from tallyspace.operators.diameter import farthest_pairs
from tallyspace.operators.plane_sums import plane_distance_sum
from tallyspace.sources.tables import point_lines, point_sets

DEFAULT_SET = "pickups"
DEFAULT_K = 8
DEFAULT_L = 4
DEFAULT_SEED = 42
MANY_POINTS = 50_000  # from here on, going through all pairs takes longer than the steps over cells


def set_points(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET, keep=()) -> DataFrame:
    """Valid points ``(id, vec)`` of one stored set."""
    return pts.set_points(point_sets(spark, data_dir), set_name, keep)


def line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid coordinate lines as points ``(id, vec)``."""
    return pts.valid_parsed_points(point_lines(spark, data_dir))


# ---- parsing and counting -------------------------------------------------------------------

def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, vec)`` for every valid coordinate line."""
    return line_points(spark, data_dir)


def invalid_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(reason, n, example_line_id)``: rejected coordinate lines by reason."""
    from tallyspace.operators.classes import invalid_lines

    return invalid_lines(pts.parse_points(point_lines(spark, data_dir)))


def point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(set_name, dim, n_valid, n_invalid)`` per stored set."""
    return pts.point_counts(point_sets(spark, data_dir))


def duplicate_points(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(vec, n_points, min_id)``: coordinates shared by several points of the set."""
    return pts.duplicate_points(set_points(spark, data_dir, set_name))


# ---- a few fixed points ---------------------------------------------------------------------

def sample_points(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                  set_name: str = DEFAULT_SET) -> DataFrame:
    """``(id, vec)``: a reproducible uniform sample of min(k, n) points."""
    return pts.sample_points(set_points(spark, data_dir, set_name), k, seed)


def vector_distance(spark: SparkSession, data_dir: str, ref_id: int | None = None,
                    set_name: str = DEFAULT_SET) -> DataFrame:
    """``(id, sqdist, dist)`` to a reference point (default: the smallest id)."""
    return pts.vector_distance(set_points(spark, data_dir, set_name), ref_id)


def _sample_ids(points: DataFrame, k: int, seed: int) -> list[int]:
    return [r["id"] for r in pts.sample_points(points, k, seed).select("id").collect()]


def _center_ids(points: DataFrame, k: int, seed: int) -> list[int]:
    return [r["id"] for r in farthest_first.k_center(points, k, seed).orderBy("step").collect()]


def probe_distances(spark: SparkSession, data_dir: str, probe_ids=None, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(id, probe_id, dist)`` for every point and probe (default: an 8-point seeded sample)."""
    points = set_points(spark, data_dir, set_name)
    if probe_ids is None:
        probe_ids = _sample_ids(points, DEFAULT_K, DEFAULT_SEED)
    return pts.probe_distances(points, probe_ids)


def nearest_center_distance(spark: SparkSession, data_dir: str, center_ids=None,
                            set_name: str = DEFAULT_SET) -> DataFrame:
    """``(id, center_id, dist)``: each point's nearest center (default: k-center for k 8).

    A set without points has no rows.
    """
    points = set_points(spark, data_dir, set_name)
    if center_ids is None:
        center_ids = _center_ids(points, DEFAULT_K, DEFAULT_SEED)
        if not center_ids:
            return spark.createDataFrame([], "id long, center_id long, dist double")
    return pts.nearest_center(points, center_ids)


def covering_radius(spark: SparkSession, data_dir: str, center_ids=None, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(n_centers, radius)``: farthest any point is from its nearest center; zeros without points."""
    points = set_points(spark, data_dir, set_name)
    if center_ids is None:
        center_ids = _center_ids(points, DEFAULT_K, DEFAULT_SEED)
        if not center_ids:
            return spark.createDataFrame([(0, 0.0)], "n_centers long, radius double")
    return pts.covering_radius(points, center_ids)


# ---- exact pair work ------------------------------------------------------------------------

def pairwise_distances(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(id_a, id_b, dist)`` for every unordered pair of points: n(n-1)/2 rows."""
    return pairs.all_pairs(set_points(spark, data_dir, set_name))


def diameter_of(points: DataFrame) -> DataFrame:
    """``(n_points, diameter)``: the exact diameter, 0 below two points."""
    n = points.count()
    return farthest_pairs(points).select(F.sqrt("sqdist").alias("d")).agg(
        F.lit(n).cast("long").alias("n_points"), F.coalesce(F.max("d"), F.lit(0.0)).alias("diameter")
    )


def diameter_exact(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(n_points, diameter)`` of the set."""
    return diameter_of(set_points(spark, data_dir, set_name))


def farthest_pair(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(id_a, id_b, dist)``: the pair realizing the diameter, ties to the smallest ids."""
    return farthest_pairs(set_points(spark, data_dir, set_name)).select("id_a", "id_b", F.sqrt("sqdist").alias("dist"))


def mean_pairwise_distance(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(n_points, avg_distance)`` over all unordered pairs; null below two points.

    Many points of the plane are summed cell by cell, which is as exact but doesn't go through all pairs.
    """
    points = set_points(spark, data_dir, set_name)
    n, plane = points.agg(F.count("*"), F.count_if(F.size("vec") == 2)).first()
    if n == plane and n > MANY_POINTS:
        row = (n, plane_distance_sum(points) / (n * (n - 1) // 2))
        return spark.createDataFrame([row], "n_points long, avg_distance double")
    sums = pairs.distance_sums(points)
    return sums.select(
        F.lit(n).cast("long").alias("n_points"),
        F.when(F.col("n_pairs") > 0, F.col("sum_dist") / F.col("n_pairs")).alias("avg_distance"),
    )


def diameter_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(set_name, n_points, diameter)`` for every stored set, all in one job."""
    rows = point_sets(spark, data_dir)
    valid = valid_vector(F.col("vec"), F.col("dim"))
    sets = rows.groupBy("set_name").agg(F.count_if(valid).alias("n_points"))
    return _with_diameters(sets, rows.where(valid).select("set_name", F.col("vec_id").alias("id"), "vec"), "set_name")


def _with_diameters(groups: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """``groups`` with the diameter of each group's points, 0 below two."""
    far = farthest_pairs(points, [key]).select(F.col(key).alias("_key"), F.sqrt("sqdist").alias("_d"))
    return groups.join(far, F.equal_null(key, "_key"), "left").select(
        *groups.columns, F.coalesce("_d", F.lit(0.0)).alias("diameter")
    )


def utc_hour(ts) -> F.Column:
    """A timestamp truncated to its UTC hour, independent of the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def diameter_per_hour(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(hour, n_points, diameter)`` of the points captured in each UTC hour."""
    points = set_points(spark, data_dir, set_name, keep=("captured_at",)).select(
        "id", "vec", utc_hour(F.col("captured_at")).alias("hour")
    )
    sizes = points.groupBy("hour").agg(F.count(F.lit(1)).alias("n_points"))
    return _with_diameters(sizes, points, "hour")


# ---- estimates ------------------------------------------------------------------------------

def sampled_diameter_of(points: DataFrame, k: int, seed: int) -> DataFrame:
    """``(diameter_estimate)``: largest distance from min(k, n) seeded samples to any point."""
    probes = _sample_ids(points, k, seed)
    if not probes:
        return points.sparkSession.createDataFrame([(0.0,)], "diameter_estimate double")
    return pts.probe_distances(points, probes).agg(
        F.coalesce(F.max("dist"), F.lit(0.0)).alias("diameter_estimate")
    )


def diameter_sampled(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                     set_name: str = DEFAULT_SET) -> DataFrame:
    """``(diameter_estimate)`` within [D/2, D]; equal to D when k >= n."""
    return sampled_diameter_of(set_points(spark, data_dir, set_name), k, seed)


def k_center_diameter_of(points: DataFrame, k: int, seed: int) -> DataFrame:
    """``(n_centers, diameter_estimate)``: exact diameter of the k farthest-first centers."""
    centers, _ = farthest_first.farthest_first(points, k, seed)
    picks = [row.vec for row in centers.select("vec").collect()]  # k rows
    row = (len(picks), max(_distances(picks), default=0.0))
    return points.sparkSession.createDataFrame([row], "n_centers long, diameter_estimate double")


def _distances(picks: list[list[float]]) -> list[float]:
    """Distances of all pairs of a small selection, squares summed from left to right."""
    return [math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b))) for a, b in combinations(picks, 2)]


def diameter_k_center(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                      set_name: str = DEFAULT_SET) -> DataFrame:
    """``(n_centers, diameter_estimate)`` within [D/2, D] for two or more centers."""
    return k_center_diameter_of(set_points(spark, data_dir, set_name), k, seed)


def k_center(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
             start_id: int | None = None, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(step, id, pick_distance)``: farthest-first centers in pick order."""
    return farthest_first.k_center(set_points(spark, data_dir, set_name), k, seed, start_id)


def k_center_assignment(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                        start_id: int | None = None, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(step, center_id, n_points, radius)``: cluster of every farthest-first center.

    Each point joins its nearest center, ties to the earlier step; one pass with the centers
    compiled into the projection, then one aggregation by step.
    """
    points = set_points(spark, data_dir, set_name)
    centers, _ = farthest_first.farthest_first(points, k, seed, start_ids=start_id)
    rows = centers.select("step", "id", "vec").orderBy("step").collect()
    fixed = [(r["step"], list(r["vec"])) for r in rows]
    if not fixed:
        return spark.createDataFrame([], "step int, center_id long, n_points long, radius double")
    step_to_id = {r["step"]: r["id"] for r in rows}
    near = points.select(F.array_min(pts._sq_to_each(F.col("vec"), fixed)).alias("_b")).select(
        F.col("_b.fid").cast("int").alias("step"), F.sqrt("_b.sqdist").alias("dist")
    )
    clusters = near.groupBy("step").agg(F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("radius"))
    ids = spark.createDataFrame(list(step_to_id.items()), "step int, center_id long")
    return ids.join(clusters, "step", "left").select(
        "step", "center_id", F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
        F.coalesce(F.col("radius"), F.lit(0.0)).alias("radius"),
    )


def k_means_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                     set_name: str = DEFAULT_SET) -> DataFrame:
    """``(cluster, center, n_points, cost)``: clusters around their means with small squared distances."""
    return clusters.k_means(set_points(spark, data_dir, set_name), k, seed)


def dense_areas(spark: SparkSession, data_dir: str, radius: float = 0.00205, share: float = 0.001) -> DataFrame:
    """``(area_id, n_points, lat, lon)``: busy areas of any shape among the coordinate lines."""
    found = areas.dense_areas(line_points(spark, data_dir), radius, share)
    return found.withColumnsRenamed({"x": "lat", "y": "lon"})


def coreset(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n_buckets: int = DEFAULT_L,
            seed: int = DEFAULT_SEED, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(bucket, step, id)``: k farthest-first centers in each bucket vec_id mod L."""
    core = farthest_first.coreset(set_points(spark, data_dir, set_name), k, n_buckets, seed)
    return core.select("bucket", "step", "id")


def coreset_radius(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n_buckets: int = DEFAULT_L,
                   seed: int = DEFAULT_SEED, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(bucket, n_points, n_centers, radius)``: how well each bucket's coreset covers it.

    ``radius`` is the largest distance from a point of the bucket to its nearest coreset point
    of the same bucket; it bounds the error of any estimate made from the coreset.
    """
    points = set_points(spark, data_dir, set_name)
    core, radius = farthest_first.coreset(points, k, n_buckets, seed, with_radius=True)
    sizes = points.groupBy(F.pmod(F.col("id"), F.lit(n_buckets).cast("long")).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_points")
    )
    centers = core.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_centers"))
    return sizes.join(centers, "bucket").join(radius, "bucket").select(
        "bucket", F.col("n_points").cast("long").alias("n_points"),
        F.col("n_centers").cast("long").alias("n_centers"), "radius",
    )


def coreset_diameter(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n_buckets: int = DEFAULT_L,
                     seed: int = DEFAULT_SEED, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(diameter_estimate, max_radius)``: diameter of the coreset and its covering radius.

    The exact diameter D satisfies ``D - 2 * max_radius <= diameter_estimate <= D``.
    """
    points = set_points(spark, data_dir, set_name)
    core, radius = farthest_first.coreset(points, k, n_buckets, seed, with_radius=True)
    far = farthest_pairs(core.select("id", "vec"))
    max_radius = radius.agg(F.coalesce(F.max("radius"), F.lit(0.0))).scalar()
    return far.agg(
        F.coalesce(F.sqrt(F.max("sqdist")), F.lit(0.0)).alias("diameter_estimate"),
        max_radius.alias("max_radius"),
    )


def greedy_matching(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(step, id)``: k points by greedy farthest-pair matching, ties in vec_id order."""
    return diversity.greedy_matching(set_points(spark, data_dir, set_name), k)


def maximize_diversity(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n_buckets: int = DEFAULT_L,
                       seed: int = DEFAULT_SEED, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(step, id)``: k diverse points via a per-bucket coreset and greedy matching."""
    return diversity.maximize_diversity(set_points(spark, data_dir, set_name), k, n_buckets, seed)


def selection_diversity(spark: SparkSession, data_dir: str, ids=None, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(n_points, avg_distance, min_distance)`` of a selection (default: maximize_diversity)."""
    points = set_points(spark, data_dir, set_name)
    if ids is None:
        ids = [r["id"] for r in diversity.maximize_diversity(points, DEFAULT_K, DEFAULT_L, DEFAULT_SEED).collect()]
    return diversity.selection_diversity(points, ids)


def approx_mean_pairwise_distance(spark: SparkSession, data_dir: str, sample_size: int = 2000,
                                  seed: int = DEFAULT_SEED, set_name: str = DEFAULT_SET) -> DataFrame:
    """``(n_points, n_sampled, avg_distance_estimate)`` from the pairs of a seeded point sample.

    Every point is kept independently with probability ``sample_size / n`` (by a hash of seed
    and id, so reruns agree); the mean over all pairs of the kept points is an unbiased
    estimate of the mean over all pairs, and its cost is bounded by the sample size.
    """
    points = set_points(spark, data_dir, set_name)
    n = points.count()
    rate = 1.0 if n <= sample_size else sample_size / n
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)).cast("double") / float(1 << 53))
    sample = points.filter(u < F.lit(rate)) if rate < 1.0 else points
    m = sample.count()
    sums = pairs.distance_sums(sample)
    return sums.select(
        F.lit(n).cast("long").alias("n_points"),
        F.lit(m).cast("long").alias("n_sampled"),
        F.when(F.col("n_pairs") > 0, F.col("sum_dist") / F.col("n_pairs")).alias("avg_distance_estimate"),
    )


# ---- whole jobs over coordinate lines -------------------------------------------------------

def diameter_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(n_points, diameter, diameter_sampled, diameter_k_center)`` of the parsed lines."""
    points = cut_lineage(line_points(spark, data_dir))
    exact = diameter_of(points)
    sampled = sampled_diameter_of(points, k, seed)
    kc = k_center_diameter_of(points, k, seed)
    return exact.select(
        "n_points", "diameter",
        sampled.select("diameter_estimate").scalar().alias("diameter_sampled"),
        kc.select("diameter_estimate").scalar().alias("diameter_k_center"),
    )


def diversity_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n_buckets: int = DEFAULT_L,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """``(step, point_id, lat, lon, avg_distance)``: the diverse selection of the parsed lines."""
    points = cut_lineage(line_points(spark, data_dir))
    chosen = diversity.maximize_diversity(points, k, n_buckets, seed)
    rows = chosen.join(points, "id").select("step", "id", "vec").collect()  # at most k rows
    picked = spark.createDataFrame(
        [(r["step"], r["id"], list(r["vec"])) for r in rows], "step int, point_id long, vec array<double>"
    )
    distances = _distances([r["vec"] for r in sorted(rows, key=lambda r: r["id"])])
    avg = F.lit(sum(distances) / len(distances) if distances else None).cast("double")
    return picked.select(
        "step", "point_id", F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon"), avg.alias("avg_distance")
    )
