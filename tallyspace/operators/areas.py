"""Dense areas of plane points: crowded points linked through crowded points nearby.

Equal coordinates are merged into spots first, and spots fall into square cells a quarter of the
radius wide. Cells that lie wholly within the radius of each other need no distances; only cells on
the rim do, and only where the sums over whole cells leave a point's crowding open.
"""

from __future__ import annotations

from math import hypot

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspace.session import cut_lineage

_PARTS = 4  # cells per radius
_SLACK = 1e-9  # for rounding in a point's cell


def _steps() -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Steps to cells wholly within the radius, and to those that are partly within it."""
    reach = range(-_PARTS - 1, _PARTS + 2)
    inner, rim = [], []
    for step in ((i, j) for i in reach for j in reach):
        i, j = map(abs, step)
        if hypot(i + 1, j + 1) <= _PARTS * (1 - _SLACK):
            inner.append(step)
        elif hypot(max(i - 1, 0), max(j - 1, 0)) <= _PARTS * (1 + _SLACK):
            rim.append(step)
    return inner, rim


_INNER, _RIM = _steps()


def dense_areas(points: DataFrame, radius: float, share: float) -> DataFrame:
    """``(area_id, n_points, x, y)`` of ``points`` ``(id, vec)`` in the plane.

    A point is crowded if at least ``share`` of all points, itself included, lie within ``radius``.
    Crowded points at most ``radius`` apart are in the same area. ``area_id`` is the smallest id of an
    area, ``x`` and ``y`` are the means of its crowded points. No crowded points give no rows.

    Areas are joined up on the Spark driver from cells that hold crowded points. Each crowded point has
    a ``share`` of all points around it, so there are at most about 300 / ``share`` such cells,
    however many points there are.
    """
    if radius <= 0 or not 0 < share <= 1:
        raise ValueError("radius must be positive and share in (0, 1]")
    spark = points.sparkSession
    side = radius / _PARTS
    spots = points.groupBy((F.get("vec", F.lit(0)) + 0.0).alias("x"), (F.get("vec", F.lit(1)) + 0.0).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id")
    )
    cell = F.struct(F.floor(F.col("x") / side).alias("i"), F.floor(F.col("y") / side).alias("j"))
    spots = cut_lineage(spots.withColumn("cell", cell))
    total = spots.agg(F.sum("n")).first()[0]
    crowded = cut_lineage(_crowded(spots, total, radius, share))

    cells = [(r.cell.i, r.cell.j) for r in crowded.select("cell").distinct().collect()]
    areas = _Areas(cells)
    for i, j in cells:
        for di, dj in _INNER:
            if (i + di, j + dj) in areas.above:
                areas.join((i, j), (i + di, j + dj))
    # Only points of cells on each other's rim that aren't yet in one area can still link two areas.
    apart = [
        ((i, j), (i + di, j + dj), areas.top((i, j)), areas.top((i + di, j + dj)))
        for i, j in cells for di, dj in _RIM
        if (i, j) < (i + di, j + dj) and (i + di, j + dj) in areas.above and areas.top((i, j)) != areas.top((i + di, j + dj))
    ]
    place = "struct<i: long, j: long>"
    rims = spark.createDataFrame(apart, f"cell {place}, near {place}, area {place}, other {place}")
    l, r = crowded.join(rims, "cell").alias("l"), crowded.alias("r")
    touching = l.join(r, (F.col("l.near") == F.col("r.cell")) & _close(radius)).select("l.area", "l.other")
    for row in touching.distinct().collect():
        areas.join(tuple(row.area), tuple(row.other))
    schema = f"cell {place}, area {place}"
    placed = crowded.join(spark.createDataFrame([(c, areas.top(c)) for c in cells], schema), "cell")
    mean = {c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in "xy"}
    return placed.groupBy("area").agg(F.min("id").alias("area_id"), F.sum("n").alias("n_points"), mean["x"], mean["y"]).drop("area")


def _crowded(spots: DataFrame, total: int, radius: float, share: float) -> DataFrame:
    """The spots with at least ``share`` of all points within ``radius``."""
    cells = spots.groupBy("cell").agg(F.sum("n").alias("n"))
    sure = cells.select(_moved(_INNER), F.col("n").alias("sure"), F.lit(0).cast("long").alias("open"))
    maybe = cells.select(_moved(_RIM), F.lit(0).cast("long").alias("sure"), F.col("n").alias("open"))
    around = sure.union(maybe).groupBy(F.col("near").alias("cell")).agg(F.sum("sure").alias("sure"), F.sum("open").alias("open"))
    known = spots.join(around.where((F.col("sure") + F.col("open")) / F.lit(total) >= share), "cell")
    full = F.col("sure") / F.lit(total) >= share
    unsure = known.where(~full)
    counted = _within(unsure, spots, radius).groupBy("l.x", "l.y").agg(F.sum("r.n").alias("rim"))
    rest = unsure.join(counted, ["x", "y"], "left").where((F.col("sure") + F.coalesce("rim", F.lit(0))) / F.lit(total) >= share)
    return known.where(full).select(spots.columns).union(rest.select(spots.columns))


def _moved(steps: list[tuple[int, int]]):
    """One row per step, with the cell that many cells away as ``near``."""
    return F.explode(F.array(*[
        F.struct((F.col("cell.i") + i).alias("i"), (F.col("cell.j") + j).alias("j")) for i, j in steps
    ])).alias("near")


def _within(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Pairs ``l``, ``r`` at most ``radius`` apart whose cells lie on each other's rim."""
    l, r = left.select("*", _moved(_RIM)).alias("l"), right.alias("r")
    return l.join(r, (F.col("l.near") == F.col("r.cell")) & _close(radius))


def _close(radius: float) -> Column:
    """Whether the points of ``l`` and ``r`` are at most ``radius`` apart."""
    dx, dy = F.col("l.x") - F.col("r.x"), F.col("l.y") - F.col("r.y")
    return F.sqrt(dx * dx + dy * dy) <= radius


class _Areas:
    """Disjoint sets of cells; the smallest cell of a set names it."""

    def __init__(self, cells: list[tuple[int, int]]):
        self.above = {c: c for c in cells}

    def top(self, cell: tuple[int, int]) -> tuple[int, int]:
        while self.above[cell] != cell:
            self.above[cell] = cell = self.above[self.above[cell]]
        return cell

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        a, b = sorted((self.top(a), self.top(b)))
        self.above[b] = a
