"""Layout operators: spreading rows over partitions and deterministic id buckets."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.session import store

_MAX_PARTITIONS = 10_000


def rebalance(df: DataFrame, n: int | None = None, cache: bool = False) -> DataFrame:
    """Spread rows evenly (round robin) over exactly ``n`` partitions, optionally persisted.

    Without ``n`` Spark measures the rows on their way and makes partitions of about the size set in
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, joining small ones and splitting large ones.
    """
    if n is not None and n < 1:
        raise ValueError("n must be at least 1")
    out = df.hint("rebalance") if n is None else df.repartition(n)
    return out.persist(StorageLevel.MEMORY_AND_DISK) if cache else out


def even_shares(df: DataFrame, key: str, id_col: str, k: int) -> DataFrame:
    """``df`` spread so that each ``key`` lies in at most ``k`` partitions, with even numbers of rows.

    Rows of a key are cut at the quantiles of a hash of ``id_col``, which must be unique. The cuts
    are estimated in one pass over ids, to 1 row in 100,000. The same rows always get the same cuts.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cuts = F.percentile_approx(F.xxhash64(id_col), [i / k for i in range(1, k)] or [1.0], 100_000)
    number = F.row_number().over(Window.orderBy(key)) - 1  # one row per key
    keys = store(df.groupBy(key).agg(cuts.alias("_cuts")).select(F.col(key).alias("_key"), "_cuts", number.alias("_no")), "cuts")
    parts = k * max(1, min(keys.count(), _MAX_PARTITIONS // k))
    share = F.when(F.lit(k) > 1, F.size(F.filter("_cuts", lambda c: c < F.xxhash64(id_col)))).otherwise(0)
    placed = df.join(keys, F.equal_null(key, "_key")).withColumn("_part", F.pmod(F.col("_no") * k + share, F.lit(parts)).cast("int"))
    return placed.repartitionById(parts, "_part").select(*df.columns)


def share_of(id_col: str, k: int):
    """Which of ``k`` equal shares a row belongs to, by a hash of its id.

    Counting per share needs no shuffle into ``k`` partitions, so ``k`` never limits the tasks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return F.pmod(F.xxhash64(id_col), F.lit(k)).cast("int")


def with_bucket(df: DataFrame, id_col: str, k: int, name: str = "bucket") -> DataFrame:
    """Add ``name`` = ``id_col`` mod k, taken non-negative (id -7 with k 4 is bucket 1)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return df.withColumn(name, F.pmod(F.col(id_col), F.lit(k).cast("long")).cast("int"))


def place_by_bucket(df: DataFrame, k: int, bucket_col: str = "bucket") -> DataFrame:
    """Put bucket b physically in partition b of k, so partition sizes equal bucket sizes.

    Hash partitioning on the bucket value would mix buckets; placing by id keeps them apart.
    """
    return df.repartitionById(k, F.col(bucket_col))


def count_rows(df: DataFrame) -> DataFrame:
    """``(n)``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))
