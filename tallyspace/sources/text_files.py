"""Raw text exports: one record per line, numbered within each file.

Line numbers are computed without a global window: the rows of each input split are numbered by
their position in the split, and each split is offset by the number of lines in the earlier
splits of the same file (a table with one row per split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspace.functions.coords import parse_coordinates
from tallyspace.functions.records import parse_record_lines


def read_lines(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files under ``path``.

    Blank lines are records. ``line_no`` is 1-based within its file. ``folders`` names the columns held in
    folder names, with their types (``day date, kind string``); they come first.
    """
    keep = [field.split()[0] for field in folders.split(",") if field]
    reader = spark.read.schema(f"value string, {folders}") if folders else spark.read
    raw = reader.text(path).select(
        *keep,
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_blk", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file_name", "_blk"]).select(
        *keep,
        "file_name",
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_labeled(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line, record_id, label, reason)`` for ``<id> <class>`` lines."""
    return parse_record_lines(read_lines(spark, path), "line", keep=("file_name", "line_no"))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line, vec, reason)`` for ``<first>,<second>`` coordinate lines."""
    return parse_coordinates(read_lines(spark, path), "line", keep=("file_name", "line_no"))
