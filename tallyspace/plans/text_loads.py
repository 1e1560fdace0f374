"""Loads and reports over folders of landed text files, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.functions.coords import parse_vectors
from tallyspace.operators.classes import parse_records
from tallyspace.operators.farthest_first import farthest_first
from tallyspace.operators.points import parse_points
from tallyspace.plans.settings import output_dir
from tallyspace.session import store
from tallyspace.sources import sinks
from tallyspace.sources.text_files import read_lines


def load_point_files(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """``(set_name, dim, vec)``: the points table loaded from text files of any dimension.

    Files lie in folders ``set_name=<name>/dim=<n>``, one point per line. Invalid lines are set aside
    in the snapshot's ``quarantine`` part with ``set_name`` and ``line``; loading again writes an
    equal snapshot, and readers take the newest.
    """
    lines = _lines_of(spark, folder, "set_name string, dim int")
    status = F.when(F.col("vec").isNull(), "quarantine").otherwise("ok").alias("status")
    rows = parse_vectors(lines, keep=("set_name",)).select("set_name", "dim", "vec", "line", status)
    path = f"{table_path or output_dir(spark) + '/point_files'}/v={sinks.new_version()}"
    rows.write.partitionBy("status").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where("status = 'ok'").select("set_name", "dim", "vec")


def point_file_centers(spark: SparkSession, folder: str, k: int = 8, seed: int = 42) -> DataFrame:
    """``(set_name, dim, step, line_no, pick_distance)``: k centers that cover the points of each file.

    Files lie in folders ``set_name=<name>/dim=<n>``, one file each. Centers are picked farthest first among
    the valid lines, and named by their position in the file, which also decides ties.
    """
    lines = _lines_of(spark, folder, "set_name string, dim int", numbered=True)
    points = parse_vectors(lines, keep=("set_name", "line_no")).where("vec is not null")
    files = store(points.select("set_name", "dim").distinct().withColumn("file", F.monotonically_increasing_id()), "point-files")
    same = F.equal_null(points["set_name"], files["set_name"]) & (points["dim"] == files["dim"])
    rows = store(points.join(files, same).select("file", F.col("line_no").alias("id"), "vec"), "numbered-points")
    centers, _ = farthest_first(rows, k, seed, group_col="file")
    return centers.join(files, "file").select("set_name", "dim", "step", F.col("id").alias("line_no"), "pick_distance")


def _lines_of(spark: SparkSession, folder: str, folders: str, numbered: bool = False) -> DataFrame:
    """Lines with the columns held in folder names; a folder without files has no lines."""
    if not sinks.holds_files(spark, folder):
        return spark.createDataFrame([], f"{folders}, file_name string, line_no long, line string" if numbered else f"line string, {folders}")
    return read_lines(spark, folder, folders) if numbered else spark.read.schema(f"line string, {folders}").text(folder)


def text_file_report(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """``(kind, file_name, n_lines, n_valid, n_invalid)``: how many lines of each file arrived and parse.

    Files lie in folders ``kind=<kind>/file_name=<name>``; kinds are ``documents``, whose lines are all
    valid, ``records`` and ``points``. Invalid lines are written to a table of their own.
    """
    lines = _lines_of(spark, folder, "kind string, file_name string")
    keep = ("kind", "file_name")
    rejected = [
        parse(lines.where(F.col("kind") == kind), keep=keep).where("reason is not null").select(*keep, "line", "reason")
        for kind, parse in (("records", parse_records), ("points", parse_points))
    ]
    written = sinks.commit_snapshot(rejected[0].union(rejected[1]), table_path or f"{output_dir(spark)}/invalid_text_lines")
    # Lines are parsed once: the second time they are only counted, beside the invalid ones written above.
    invalid = spark.read.schema(rejected[0].schema).parquet(written).select(*keep, F.lit(0).alias("arrived"), F.lit(1).alias("bad"))
    both = lines.select(*keep, F.lit(1).alias("arrived"), F.lit(0).alias("bad")).union(invalid)
    counts = both.groupBy(*keep).agg(F.sum("arrived").alias("n_lines"), F.sum("bad").alias("n_invalid"))
    return counts.select(*keep, "n_lines", (F.col("n_lines") - F.col("n_invalid")).alias("n_valid"), "n_invalid")
