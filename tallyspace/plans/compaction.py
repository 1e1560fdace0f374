"""Compaction: landed lines rewritten into day folders with a few files of even size.

Lines land in many small files and a few huge ones. Each run writes a new snapshot with a folder per
kind of line and day of arrival; earlier snapshots stay, and readers take the newest finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.operators.documents import single_lines
from tallyspace.operators.partitioning import even_shares
from tallyspace.plans.settings import output_dir
from tallyspace.plans.words import utc_day
from tallyspace.sources import sinks
from tallyspace.sources.tables import doc_lines, point_lines, record_lines


def compact_lines(lines: DataFrame, arrived: str, id_col: str, folder: str, k: int = 4) -> DataFrame:
    """``(day, n_lines, n_files, max_file_lines)`` of the files that ``lines`` were written to.

    All columns are written, into folders ``day=<UTC date of arrived>`` of at most ``k`` files each. The
    numbers are read back from the files. No lines give no rows.
    """
    spark, dated = lines.sparkSession, lines.withColumn("day", utc_day(F.col(arrived)))
    even_shares(dated, "day", id_col, k).write.partitionBy("day").parquet(folder)
    written = spark.read.schema(dated.schema).parquet(folder).select("day", F.col("_metadata.file_path").alias("file"))
    files = written.groupBy("day", "file").agg(F.count("*").alias("n"))
    return files.groupBy("day").agg(
        F.sum("n").alias("n_lines"), F.count("*").cast("int").alias("n_files"), F.max("n").alias("max_file_lines")
    )


def compact_landed_lines(spark: SparkSession, data_dir: str, k: int = 4, table_path: str | None = None) -> DataFrame:
    """``(kind, day, n_lines, n_files, max_file_lines)``: all landed lines, rewritten by kind and day of arrival."""
    snapshot = f"{table_path or output_dir(spark) + '/compacted_lines'}/v={sinks.new_version()}"
    landed = {
        "documents": (single_lines(doc_lines(spark, data_dir)), "landed_at", "doc_id"),
        "records": (record_lines(spark, data_dir), "arrived_at", "line_id"),
        "points": (point_lines(spark, data_dir), "arrived_at", "line_id"),
    }
    reports = [
        compact_lines(lines, arrived, id_col, f"{snapshot}/kind={kind}", k).select(F.lit(kind).alias("kind"), "*")
        for kind, (lines, arrived, id_col) in landed.items()
    ]
    return reports[0].union(reports[1]).union(reports[2])
