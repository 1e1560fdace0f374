"""Class-statistics jobs over ``record_lines``.

A line is valid when it has at least two space-separated tokens and the first is a signed
64-bit decimal integer; the second token is the class. Each line is a record, so a record id on
several lines counts on each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.operators import classes
from tallyspace.operators.partitioning import share_of
from tallyspace.plans.words import utc_day
from tallyspace.plans.settings import output_dir
from tallyspace.session import cut_lineage
from tallyspace.sources import sinks
from tallyspace.sources.tables import record_lines

DEFAULT_K = 4


def records(spark: SparkSession, data_dir: str, keep=("line_id",)) -> DataFrame:
    """Valid record lines: ``keep`` columns, ``record_id`` and ``label``."""
    return classes.valid_records(record_lines(spark, data_dir), keep=keep)


def parse_labeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, record_id, label)`` for every valid line."""
    return records(spark, data_dir)


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n)``: valid lines per class."""
    return classes.class_count(records(spark, data_dir, keep=()))


def class_count_bucketed(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(label, n)`` in two rounds: per (record_id mod k, class), then per class."""
    return classes.class_count(records(spark, data_dir, keep=()), strategy="bucket", k=k)


def class_count_partitioned(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(label, n)`` in two rounds: per (one of k partitions, class), then per class."""
    lines = record_lines(spark, data_dir).select(share_of("line_id", k).alias("part"), "line")
    return classes.class_count(classes.valid_records(lines, keep=("part",)), strategy="partition", k=k)


def bucket_sizes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(bucket, n)``: valid lines per bucket record_id mod k, empty buckets included."""
    return classes.bucket_sizes(records(spark, data_dir, keep=()), k)


def max_partition_size(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(n_lines, n_partitions, max_partition_size)`` with all lines in k shares by their id."""
    sizes = record_lines(spark, data_dir).groupBy(share_of("line_id", k)).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_lines"),
        F.lit(k).cast("long").alias("n_partitions"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_partition_size"),
    )


def class_summary(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(label, n, max_partition_size)``: top class and largest of k partitions, in one pass."""
    lines = record_lines(spark, data_dir).select(share_of("line_id", k).alias("part"), "line")
    return classes.class_summary(lines)


def record_class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(record_id, version, label, valid_from, valid_to, is_current, n_lines)``: each record's classes over time."""
    return classes.class_history(records(spark, data_dir, keep=("line_id", "arrived_at")))


def class_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, label, n)``: class counts in ascending byte order of the class."""
    return classes.sorted_counts(class_count(spark, data_dir))


def most_frequent_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n)``: the class with the most valid lines."""
    return classes.most_frequent(class_count(spark, data_dir))


def class_count_excluding(spark: SparkSession, data_dir: str, exclude: str = "") -> DataFrame:
    """``(label, n)`` without the class equal to ``exclude`` (default: the empty class)."""
    return classes.filter_label(class_count(spark, data_dir), exclude, keep=False)


def class_count_per_bucket(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(bucket, label, n)``: valid lines per bucket record_id mod k and class."""
    return classes.class_count_per_bucket(records(spark, data_dir, keep=()), k)


def class_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, label, n)``: class counts within each export file."""
    recs = records(spark, data_dir, keep=("file_name",))
    return recs.groupBy("file_name", "label").agg(F.count(F.lit(1)).alias("n"))


def class_count_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, label, n)``: class counts per UTC arrival day."""
    recs = records(spark, data_dir, keep=("arrived_at",))
    return recs.groupBy(utc_day(F.col("arrived_at")).alias("day"), "label").agg(F.count(F.lit(1)).alias("n"))


def class_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label_key, variants, n)``: classes spelled in several ways (case, accents)."""
    return classes.label_variants(class_count(spark, data_dir))


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n, share)``: class counts and their share of all valid lines."""
    return classes.class_share(class_count(spark, data_dir))


def record_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(record_id, n_lines, labels)``: record ids whose valid lines disagree on the class."""
    return classes.record_id_conflicts(records(spark, data_dir, keep=()))


def invalid_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(reason, n, example_line_id)``: rejected lines by reason."""
    return classes.invalid_lines(classes.parse_records(record_lines(spark, data_dir)))


def class_count_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The whole class-count job: ``(label, n, position, is_most_frequent)`` per class.

    One pass over the lines counts classes in ``record_id mod k`` buckets, the lines of each of k
    shares and the invalid lines. What isn't in the result is written beside it, see
    :func:`class_count_totals`.
    """
    lines = record_lines(spark, data_dir).select("line", share_of("line_id", k).alias("part"))
    parsed = classes.parse_records(lines, keep=("part",)).select(
        "part", "label", F.col("reason").isNull().alias("valid"), classes.bucket_of("record_id", k).alias("bucket")
    )
    counts = cut_lineage(
        parsed.groupingSets([["valid", "bucket", "label"], ["part"]], "valid", "bucket", "label", "part").agg(
            F.grouping("part").alias("by_class"), F.count(F.lit(1)).alias("n")
        )
    )
    classed = counts.where("by_class = 1 and valid").groupBy("label").agg(F.sum("n").cast("long").alias("n"))
    total = lambda value: F.coalesce(value, F.lit(0)).cast("long")
    sinks.commit_snapshot(
        counts.agg(
            total(F.sum(F.when(F.expr("by_class = 1 and not valid"), F.col("n")))).alias("n_invalid"),
            total(F.max(F.when(F.col("by_class") == 0, F.col("n")))).alias("max_partition_size"),
        ),
        f"{output_dir(spark)}/class_count_totals",
    )
    top = classed.agg(F.min_by("label", F.struct(-F.col("n"), "label"))).scalar()
    return classes.sorted_counts(classed).select("label", "n", "position", (F.col("label") == top).alias("is_most_frequent"))


def class_count_totals(spark: SparkSession) -> DataFrame:
    """``(n_invalid, max_partition_size)`` of the latest class-count report."""
    return sinks.read_snapshot(spark, f"{output_dir(spark)}/class_count_totals", "n_invalid long, max_partition_size long")
