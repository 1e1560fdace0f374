"""The outer layers of points in the plane.

Both ends of a longest distance are corners of the convex hull. After m points are taken away, the
corners of the rest lie in the first m + 1 layers that are left when hulls are peeled off one by one. A
point is never in a deeper layer of a part of the points than of all of them, so every task can first
drop what lies deeper among its own points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.operators.pairs import vector_matrix
from tallyspace.session import ship_package

HELD_ROWS = 100_000
_TURNS = np.arange(16) * (np.pi / 8)


def outer_layers(points: DataFrame, keys: Sequence[str] = (), depth: int = 1, copies: int = 2) -> DataFrame:
    """``(keys..., id, vec)``: the points in each group's first ``depth`` layers, and a few more.

    Of equal points those with the smallest ids stay, ``copies`` of them. ``vec`` must have two
    coordinates. Every task reduces its own points first; one task per group then joins the outlines.
    """
    ship_package(points.sparkSession)
    rows = points.select(*keys, "id", "vec")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= HELD_ROWS:
                outer = _reduce(pa.Table.from_batches(held), keys, depth, copies)
                held, count = outer.to_batches(), len(outer)
                if count > HELD_ROWS // 2:
                    yield from held
                    held, count = [], 0
        if count:
            yield from _reduce(pa.Table.from_batches(held), keys, depth, copies).to_batches()

    outlines = rows.mapInArrow(run, rows.schema)
    return (outlines.repartition(*keys) if keys else outlines.repartition(1)).mapInArrow(run, rows.schema)


def _reduce(rows: pa.Table, keys: Sequence[str], depth: int, copies: int) -> pa.Table:
    rows = rows.combine_chunks()
    ids, places = np.asarray(rows.column("id")), vector_matrix(rows.column("vec").combine_chunks())
    group = np.zeros(len(ids), np.int64)
    for key in keys:
        codes = pc.dictionary_encode(rows.column(key).combine_chunks(), null_encoding="encode").indices
        group = np.unique(group * (len(ids) + 1) + np.asarray(codes), return_inverse=True)[1]
    order = np.argsort(group, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
    return rows.take(pa.array(np.concatenate([part[layer_rows(ids[part], places[part], depth, copies)] for part in parts])))


def layer_rows(ids: np.ndarray, points: np.ndarray, depth: int = 1, copies: int = 2) -> np.ndarray:
    """Rows of the points in the first layers; rounding may keep some more but never drops one."""
    order = np.lexsort((ids, points[:, 1], points[:, 0]))
    new = np.append(True, np.any(np.diff(points[order], axis=0) != 0, axis=1))[: len(order)]
    place = np.cumsum(new) - 1  # number of each row's place among the different ones
    nth = np.arange(len(order)) - np.flatnonzero(new)[place]
    places, left, outer = points[order[new]], np.arange(place[-1] + 1), np.zeros(place[-1] + 1, bool)
    for _ in range(depth):
        if not len(left):
            break
        corners = _corners(places[left])
        outer[left[corners]] = True
        left = np.delete(left, corners)
    return order[outer[place] & (nth < copies)]


def _corners(places: np.ndarray) -> np.ndarray:
    """Corners of the hull of different places that are sorted by their coordinates."""
    rim = np.flatnonzero(~_surely_inside(places))
    sorted_places = places[rim].tolist()
    there, back = _chain(sorted_places, range(len(rim))), _chain(sorted_places, range(len(rim) - 1, -1, -1))
    return rim[np.unique(there + back)]


def _surely_inside(places: np.ndarray) -> np.ndarray:
    """Whether a place is well inside the polygon of the places farthest out in 16 directions."""
    ends = [int((places[:, 0] * x + places[:, 1] * y).argmax()) for x, y in zip(np.cos(_TURNS), np.sin(_TURNS))]
    ends = [a for a, b in zip(ends, [*ends[1:], ends[0]]) if a != b]
    inside = np.full(len(places), len(set(ends)) > 2)
    extent, size = np.ptp(places, axis=0).max(), np.abs(places).max()
    margin = 1e-12 * extent * (extent + size)
    for a, b in zip(ends, [*ends[1:], *ends[:1]]):
        (ax, ay), (bx, by) = places[a], places[b]
        inside &= (bx - ax) * (places[:, 1] - ay) - (by - ay) * (places[:, 0] - ax) > margin
    return inside


def _chain(places: list[list[float]], walk: range) -> list[int]:
    """The corners met when the hull is followed from one end of the walk to the other."""
    chain: list[int] = []
    for c in walk:
        cx, cy = places[c]
        while len(chain) > 1:
            (ax, ay), (bx, by) = places[chain[-2]], places[chain[-1]]
            left, right = (bx - ax) * (cy - ay), (by - ay) * (cx - ax)
            if left - right >= -1e-12 * (abs(left) + abs(right)):
                break
            chain.pop()
        chain.append(c)
    return chain
