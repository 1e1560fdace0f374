"""Connected components of a link table, by alternating star contractions.

Every round points each node at the smallest node next to it and re-hangs its neighbours there
(large-star, then small-star). The number of links never grows, and the rounds needed grow with the
logarithm of a component's size. A hub's links are only ever aggregated, or joined in a way that lets
Spark split them over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.llm.storage import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; ``component`` is its smallest node.

    ``links`` holds one undirected link of two 64-bit ids per row; repeated links,
    both directions and links of a node with itself are allowed. Nodes whose only link is with
    themselves, like nodes without links, get no row.
    """
    stars = materialize(_links(F.greatest(a, b), F.least(a, b), links), "components")
    state = None
    while (now := _digest(stars)) != state:
        state = now
        stars = materialize(_small_star(_large_star(stars)), "components")
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def with_smallest(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the column ``name``: the smallest ``value`` among the rows of the same ``group``."""
    return rows.join(_dealt(rows.groupBy(group).agg(F.min(value).alias(name)), group), group)


def _dealt(groups: DataFrame, key: str) -> DataFrame:
    """``groups``, one row per ``key``, dealt so that a join on ``key`` has to shuffle them again.

    Spark splits a very large group in a join only if both sides come straight from a shuffle, and would
    otherwise join an aggregate where it is.
    """
    return groups.repartition(F.xxhash64(key))


def _links(hi, lo, df: DataFrame) -> DataFrame:
    return df.select(hi.alias("hi"), lo.alias("lo")).where("hi > lo").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    below = links.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("root"))
    joined = links.join(_dealt(below, "lo"), "lo", "left")
    return _links(F.col("hi"), F.coalesce("root", "lo"), joined)


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    moved = with_smallest(links, "hi", "lo", "root").select(F.explode(F.array("lo", "hi")).alias("node"), "root")
    return _links(F.col("node"), F.col("root"), moved)


def _digest(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes: equal only for equal sets of links."""
    row = links.agg(
        F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    ).first()
    return tuple(row)
