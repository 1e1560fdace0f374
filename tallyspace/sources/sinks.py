"""Versioned table folders: idempotent writes that never delete.

A table is a folder of snapshots ``v=<version>``; Spark's committer marks a finished snapshot
with ``_SUCCESS``, and readers take the newest finished one. Writing again adds a new snapshot
and leaves older ones in place, so a rerun can never leave a half-deleted table behind and no
file that a caller points at is ever removed. Append-only logs use the same folder layout with
one entry per key (a batch, a day), written once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished (``_SUCCESS``-marked) sub-folders of ``path``, in one listing."""
    fs, jpath, jvm = _fs(spark, path)
    pattern = jvm.org.apache.hadoop.fs.Path(jpath, "*/_SUCCESS")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(status.getPath().getParent().getName() for status in found)


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds data: a finished write of no rows leaves only its marker."""
    fs, jpath, _ = _fs(spark, path)
    return any(not status.getPath().getName().startswith(("_", ".")) for status in fs.listStatus(jpath))


def new_version() -> str:
    """A sortable, unique snapshot name."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_snapshot(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a new snapshot of the table and return its folder."""
    path = f"{table_path.rstrip('/')}/v={new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest finished snapshot, or None when the table has none."""
    versions = [n for n in list_children(spark, table_path) if n.startswith("v=")]
    return f"{table_path.rstrip('/')}/{versions[-1]}" if versions else None


def read_snapshot(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame | None:
    """The newest snapshot of the table; an empty frame of ``schema`` (or None) when absent."""
    path = latest_snapshot(spark, table_path)
    if path is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(path)


def log_entries(spark: SparkSession, log_path: str) -> dict[str, str]:
    """Finished entries of an append-only log: key -> folder (first finished write wins)."""
    entries: dict[str, str] = {}
    for name in list_children(spark, log_path):
        if name.startswith("key="):
            key = name[4:].rsplit("-", 1)[0]
            entries.setdefault(key, f"{log_path.rstrip('/')}/{name}")
    return entries


def append_entry(df: DataFrame, log_path: str, key: str, partition_by: str | None = None) -> str:
    """Write one log entry for ``key`` unless a finished one exists; returns its folder."""
    existing = log_entries(df.sparkSession, log_path)
    if key in existing:
        return existing[key]
    path = f"{log_path.rstrip('/')}/key={key}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return path


def read_entries(spark: SparkSession, log_path: str, folders: list[str], schema: str) -> DataFrame:
    """Rows of log entries whose files may be partitioned by a column of ``schema``."""
    return spark.read.schema(schema).option("basePath", log_path).parquet(*folders)
