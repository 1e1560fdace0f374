"""Vector expressions: validity, Euclidean distances and seeded ranks.

Squared distances add the squared coordinate differences left to right in double precision, the
same order the NumPy pair kernels use, so an arg-max over distances picks the same point
whichever path computes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def valid_vector(vec: Column, dim: Column | int) -> Column:
    """True when ``vec`` is not null, has ``dim`` entries and every entry is finite."""
    dim_col = dim if isinstance(dim, Column) else F.lit(dim)
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF)))
    return vec.isNotNull() & (F.size(vec) == dim_col) & F.coalesce(finite, F.lit(False))


def sq_distance(a: Column, b: Column, dim: int | None = None) -> Column:
    """Squared Euclidean distance between two array columns of equal length.

    With a known ``dim`` the sum is unrolled into plain arithmetic, which whole-stage code
    generation compiles; otherwise a higher-order fold is used.
    """
    if dim is not None:
        total = None
        for i in range(dim):
            d = F.get(a, i) - F.get(b, i)
            total = d * d if total is None else total + d * d
        return total if total is not None else F.lit(0.0)
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, t: acc + t,
    )


def sq_distance_to(vec: Column, point: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a fixed point given as literals."""
    total = None
    for i, c in enumerate(point):
        d = F.get(vec, i) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total if total is not None else F.lit(0.0)


def distance(a: Column, b: Column, dim: int | None = None) -> Column:
    """Euclidean distance between two array columns."""
    return F.sqrt(sq_distance(a, b, dim))


def seeded_rank(seed: int, id_col: Column) -> Column:
    """A reproducible pseudo-random rank of a row: the MD5 of ``"<seed>:<id>"`` in hex.

    Sorting by this rank (then by id) orders the rows uniformly at random for each seed, so the
    first k rows are a uniform k-subset; it is the same on every run and after task retries.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
