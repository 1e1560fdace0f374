"""Load jobs: landed lines into clean typed tables, with malformed lines quarantined.

Each load writes one snapshot folder partitioned by ``status`` (``ok`` rows and ``quarantine``
rows) in a single pass, so the clean table and its quarantine always come from the same run.
Running a load again writes an identical new snapshot; readers take the newest finished one,
so the table stays the same and never holds a duplicate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.operators.classes import parse_records
from tallyspace.operators.documents import distinct_documents
from tallyspace.operators.partitioning import rebalance
from tallyspace.operators.points import parse_points
from tallyspace.plans.settings import output_dir
from tallyspace.sources import sinks
from tallyspace.sources.tables import doc_lines, point_lines, read_table, record_lines

OK = "ok"
QUARANTINE = "quarantine"


def _write(df: DataFrame, table_path: str) -> DataFrame:
    """Write a new snapshot, in files of even size, and return its valid rows."""
    path = f"{table_path.rstrip('/')}/v={sinks.new_version()}"
    df.write.mode("errorifexists").partitionBy("status").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).where(F.col("status") == OK)


def read_loaded(spark: SparkSession, table_path: str, status: str = OK) -> DataFrame:
    """Rows of the newest snapshot of a loaded table with the given status."""
    path = sinks.latest_snapshot(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no finished snapshot under {table_path}")
    return spark.read.parquet(path).filter(F.col("status") == F.lit(status)).drop("status")


def load_documents_to(lines: DataFrame, table_path: str) -> DataFrame:
    """Write distinct documents (null bodies quarantined) as a new snapshot; returns its valid rows."""
    docs = distinct_documents(lines, ("doc_id", "body", "file_name", "line_no", "written_at"))
    rows = docs.select(
        "doc_id", F.col("body").alias("text"), "file_name", "line_no", "written_at",
        F.when(F.col("body").isNull(), F.lit(QUARANTINE)).otherwise(F.lit(OK)).alias("status"),
    )
    return _write(rows, table_path)


def load_documents(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """``(doc_id, text, file_name, line_no, written_at)``: the clean documents table."""
    table_path = table_path or f"{output_dir(spark)}/documents"
    return load_documents_to(doc_lines(spark, data_dir), table_path).select("doc_id", "text", "file_name", "line_no", "written_at")


def load_labeled_records(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """``(line_id, record_id, label, file_name, arrived_at)``: the typed records table.

    Invalid lines are written to the quarantine partition with ``line_id``, ``line`` and the
    reason they were rejected.
    """
    table_path = table_path or f"{output_dir(spark)}/records"
    parsed = parse_records(record_lines(spark, data_dir), keep=("line_id", "file_name", "arrived_at"))
    rows = parsed.select(
        "line_id", "record_id", "label", "file_name", "arrived_at", "line", "reason",
        F.when(F.col("reason").isNull(), F.lit(OK)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )
    return _write(rebalance(rows), table_path).select("line_id", "record_id", "label", "file_name", "arrived_at")


def load_points(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """``(line_id, vec, file_name, arrived_at)``: the typed points table.

    Invalid lines are written to the quarantine partition with ``line_id``, ``line`` and the
    reason they were rejected.
    """
    table_path = table_path or f"{output_dir(spark)}/points"
    parsed = parse_points(point_lines(spark, data_dir), keep=("line_id", "file_name", "arrived_at"))
    rows = parsed.select(
        "line_id", "vec", "file_name", "arrived_at", "line", "reason",
        F.when(F.col("reason").isNull(), F.lit(OK)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )
    return _write(rebalance(rows), table_path).select("line_id", "vec", "file_name", "arrived_at")


def _landing(spark: SparkSession, data_dir: str, name: str) -> str:
    """A pattern that matches just the table's path, be it one file or a folder of files.

    A stream over a pattern that matches nothing reads no rows, so a missing table is an error here.
    """
    read_table(spark, data_dir, name)
    return f"{data_dir.rstrip('/')}/{name}.{{parquet}}"


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    from tallyspace.session import checkpoint_dir

    run = sinks.new_version()
    return (f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{run}", f"{output_dir(spark)}/streams/{name}-{run}")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)``: stream ``doc_lines`` files from the folder, replays ignored."""
    from tallyspace.streaming import word_counts

    ckpt, out = _stream_folders(spark, "word_counts")
    return word_counts(spark, _landing(spark, data_dir, "doc_lines"), ckpt, out)


def streaming_class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n)``: stream ``record_lines`` files from the folder."""
    from tallyspace.streaming import class_counts

    ckpt, out = _stream_folders(spark, "class_counts")
    return class_counts(spark, _landing(spark, data_dir, "record_lines"), ckpt, out)


def streaming_point_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, vec, arrived_at)``: stream ``point_lines`` files from the folder."""
    from tallyspace.streaming import point_load

    ckpt, out = _stream_folders(spark, "point_load")
    return point_load(spark, _landing(spark, data_dir, "point_lines"), ckpt, out)
