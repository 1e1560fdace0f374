"""Global positions in a sort order without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column giving each row's place in ``order``.

    The rows are range-partitioned and sorted once, then checkpointed so that the partition
    boundaries stay fixed. A row's position is the number of rows in earlier partitions (a table
    with one row per partition) plus its index within its own partition. No window without a
    partition key is used, so no single task receives all rows. ``order`` must be a total order
    for the positions to be reproducible.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
        .drop("_pid", "_mid", "_local", "_offset")
    )
