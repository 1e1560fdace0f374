"""The sum of all distances between points of the plane, without going through all pairs.

The plane is cut into cells, and these into four cells each, level by level. From a cell that isn't next to
it, a crowded cell looks like a few weighted stand-ins: the distance is so smooth there that interpolation
between them is as exact as the sum itself. Only points in nearby cells meet one by one, so the work grows
with the number of points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.session import ship_package, store

SIDE = 16  # stand-ins along each side of a cell
CROWD = SIDE * SIDE
_DEEPEST = 24
_PART_ROWS = 200_000
_ANGLES = (2 * np.arange(SIDE) + 1) * np.pi / (2 * SIDE)
_ORDERS = np.arange(SIDE)
_WEIGHTS = np.where(_ORDERS == 0, 1, 2)[:, None] / SIDE * np.cos(np.outer(_ORDERS, _ANGLES))


def plane_distance_sum(points: DataFrame) -> float:
    """The sum over all unordered pairs of rows; ``vec`` must have two finite coordinates."""
    ship_package(points.sparkSession)
    x, y = F.col("vec")[0], F.col("vec")[1]
    left, right, low, high = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    if left is None or (left == right and low == high):
        return 0.0
    extent = max(right - left, high - low) * (1 + 1e-9)
    scaled = points.groupBy(((x - left) / extent).alias("x"), ((y - low) / extent).alias("y"))
    places = store(scaled.agg(F.count("*").cast("double").alias("w")), "places")
    level = max(1, math.ceil(math.log(max(1, places.count() / CROWD), 4)))
    while level < _DEEPEST and places.groupBy(*_cell(level)).count().agg(F.max("count")).first()[0] >= CROWD:
        level += 1
    last, sums = level, []
    for level in range(last, 0, -1):
        tasks = max(2, places.count() // _PART_ROWS)
        rows = places.select("x", "y", "w").repartition(tasks, *_cell(level - 1))
        places = store(rows.mapInArrow(_stand_ins(level, level == last), "x double, y double, w double, crowded boolean, open boolean"), "places")
        sums.append(_sums(places, level, level == last))
    total = sums[0]
    for more in sums[1:]:
        total = total.union(more)
    return (total.agg(F.sum("total")).first()[0] or 0.0) * extent


def _cell(level: int) -> list:
    return [F.floor(F.col(c) * 2.0**level) for c in ("x", "y")]


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray] | None:
    table = [b for b in batches if len(b)]
    return [c.to_numpy() for c in pa.Table.from_batches(table).columns] if table else None


def _stand_ins(level: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put stand-ins in place of the points of crowded cells; ``open`` tells whether the cell around is crowded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (held := _columns(batches)) is None:
            return
        size = 2.0**level
        cells = np.floor(held[0] * size).astype(np.int64) << 32 | np.floor(held[1] * size).astype(np.int64)
        order = np.argsort(cells, kind="stable")
        x, y, w = (c[order] for c in held)
        starts = np.append(np.flatnonzero(np.diff(cells[order], prepend=-1)), len(order))
        crowded = np.repeat(np.diff(starts) >= CROWD, np.diff(starts))
        parts = [(x, y, w, crowded)] if last else [(x[~crowded], y[~crowded], w[~crowded], crowded[~crowded])]
        for a, b in zip(starts[:-1], starts[1:]) if not last else ():
            if b - a >= CROWD:
                corner = np.floor(x[a] * size), np.floor(y[a] * size)
                along = [_shares((c[a:b] * size - k) * 2 - 1) for c, k in zip((x, y), corner)]
                nodes = [(k + (np.cos(_ANGLES) + 1) / 2) / size for k in corner]
                weights = along[0].T @ (w[a:b, None] * along[1])
                parts.append((np.repeat(nodes[0], SIDE), np.tile(nodes[1], SIDE), weights.ravel(), np.ones(CROWD, bool)))
        x, y, w, crowded = (np.concatenate(c) for c in zip(*parts))
        around = np.floor(x * size / 2).astype(np.int64) << 32 | np.floor(y * size / 2).astype(np.int64)
        _, number, count = np.unique(around, return_inverse=True, return_counts=True)
        columns = [x, y, w, crowded, (count >= CROWD)[number] | (level == 1)]
        yield from pa.table(columns, ["x", "y", "w", "crowded", "open"]).to_batches(10_000)

    return run


def _shares(t: np.ndarray) -> np.ndarray:
    """How much of a point at ``t`` in [-1, 1] each stand-in along a side gets."""
    return np.cos(np.arccos(np.clip(t, -1, 1))[:, None] * _ORDERS) @ _WEIGHTS


def _sums(places: DataFrame, level: int, last: bool) -> DataFrame:
    """Sums between places whose outer cells touch and of which one is crowded, unless a finer level has them."""
    across, up = _cell(level - 1)
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 0), (1, 0), (1, 1), (0, 1), (-1, 1))))
    copies = places.withColumn("_s", F.explode(steps)).select(
        (across + F.col("_s.i")).alias("across"), (up + F.col("_s.j")).alias("up"),
        ((F.col("_s.i") != 0) | (F.col("_s.j") != 0)).alias("visits"), "x", "y", "w", "crowded", "open",
    )
    tasks = max(2, 5 * places.count() // _PART_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (held := _columns(batches)) is None:
            return
        target = (held[0] + 1) << 32 | held[1]
        order = np.lexsort((held[2], target))
        visits, x, y, w, crowded, opened = (c[order] for c in held[2:])
        starts = np.flatnonzero(np.diff(target[order], prepend=-1))
        needed, own = np.logical_or.reduceat(opened, starts), np.add.reduceat((~visits).astype(int), starts)
        cells, total = [np.floor(c * 2.0**level) for c in (x, y)], 0.0
        for a, b, n in zip(starts[needed & (own > 0)], np.append(starts[1:], len(order))[needed & (own > 0)], own[needed & (own > 0)]):
            others = np.arange(a, b) if opened[a] else a + n + np.flatnonzero(opened[a + n : b])
            for start in range(a, a + n, 256):
                mine = np.arange(start, min(start + 256, a + n))[:, None]
                far = np.sqrt((x[mine] - x[others]) ** 2 + (y[mine] - y[others]) ** 2)
                if not last:
                    apart = (np.abs(cells[0][mine] - cells[0][others]) > 1) | (np.abs(cells[1][mine] - cells[1][others]) > 1)
                    far *= apart | ~(crowded[mine] | crowded[others])
                # Pairs within the cell are met in both orders.
                total += float(w[mine[:, 0]] @ far @ (w[others] * np.where(others < a + n, 0.5, 1.0)))
        yield pa.record_batch([pa.array([total])], ["total"])

    return copies.repartition(tasks, "across", "up").mapInArrow(run, "total double")
