"""Parquet readers for the four landed tables.

Each reader returns the table lazily; callers select the columns they need so that Catalyst
prunes the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed text line: doc_id, file_name, line_no, body, written_at, landed_at."""
    return read_table(spark, data_dir, "doc_lines")


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled-record line: line_id, file_name, line_no, line, arrived_at."""
    return read_table(spark, data_dir, "record_lines")


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per coordinate line: line_id, file_name, line_no, line, arrived_at."""
    return read_table(spark, data_dir, "point_lines")


def point_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored vector: vec_id, set_name, dim, vec, captured_at."""
    return read_table(spark, data_dir, "point_sets")
