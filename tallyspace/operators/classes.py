"""Class statistics over labelled-record lines.

``parse_records`` turns raw lines into ``(line_id, record_id, label, reason, ...)``; the counting
operators take the valid rows ``(record_id, label)``. Classes are compared case-sensitively in
binary (UTF-8 byte) order, the default string order of Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.functions import rows_where
from tallyspace.functions.records import parse_record_lines
from tallyspace.operators.ranking import with_position

CLASS_COUNT_STRATEGIES = ("hash", "bucket", "partition")


def parse_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """All lines with ``record_id``, ``label`` and ``reason`` (null when the line is valid)."""
    return parse_record_lines(lines, line_col, keep)


def valid_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Only the valid lines: ``keep`` columns plus ``record_id`` and ``label``."""
    parsed = parse_records(lines, line_col, keep)
    return rows_where(parsed, F.col("reason").isNull(), [*keep, "record_id", "label"])


def bucket_of(id_col: str, k: int):
    """The bucket ``id mod k`` taken non-negative, as an INT (see ``partitioning.with_bucket``)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return F.pmod(F.col(id_col), F.lit(k).cast("long")).cast("int")


def class_count(records: DataFrame, strategy: str = "hash", k: int = 4) -> DataFrame:
    """``(label, n)``: valid lines per class, by one of three routes with the same result.

    * ``hash``: one aggregation by label.
    * ``bucket``: counts per (``record_id mod k``, label), then per label.
    * ``partition``: counts per (share of the rows, label), then per label. The share is the
      column ``part`` if there is one, else the Spark partition.
    """
    if strategy not in CLASS_COUNT_STRATEGIES:
        raise ValueError(f"strategy must be one of {CLASS_COUNT_STRATEGIES}")
    one = F.count(F.lit(1)).alias("n")
    if strategy == "hash":
        return records.groupBy("label").agg(one)
    if strategy == "bucket":
        partial = records.select(bucket_of("record_id", k).alias("bucket"), "label")
        partial = partial.groupBy("bucket", "label").agg(one)
    else:
        part = F.col("part") if "part" in records.columns else F.spark_partition_id()
        partial = records.select(part.alias("part"), "label")
        partial = partial.groupBy("part", "label").agg(one)
    return partial.groupBy("label").agg(F.sum("n").cast("long").alias("n"))


def class_count_per_bucket(records: DataFrame, k: int = 4) -> DataFrame:
    """``(bucket, label, n)``: valid lines per bucket ``record_id mod k`` and class."""
    return (
        records.select(bucket_of("record_id", k).alias("bucket"), "label")
        .groupBy("bucket", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def bucket_sizes(records: DataFrame, k: int = 4) -> DataFrame:
    """``(bucket, n)`` for every bucket 0..k-1, including empty ones."""
    counts = (
        records.select(bucket_of("record_id", k).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = records.sparkSession
    every = spark.range(k).select(F.col("id").cast("int").alias("bucket"))
    return every.join(counts, "bucket", "left").select(
        "bucket", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def filter_label(counts: DataFrame, value: str, keep: bool = False) -> DataFrame:
    """Keep (``keep=True``) or drop the rows of a count table whose label equals ``value``."""
    cond = F.col("label") == F.lit(value)
    return counts.filter(cond if keep else ~cond)


def most_frequent(counts: DataFrame) -> DataFrame:
    """``(label, n)``: the class with the largest count, ties to the first label in byte order.

    A single min-by aggregation: no sort of the count table. No row when it is empty.
    """
    best = counts.agg(
        F.min_by(F.struct("label", "n"), F.struct(-F.col("n"), F.col("label"))).alias("_b")
    )
    return best.filter(F.col("_b").isNotNull()).select("_b.label", F.col("_b.n").cast("long").alias("n"))


def sorted_counts(counts: DataFrame) -> DataFrame:
    """``(position, label, n)``: the count table with its 1-based place in byte order of label."""
    return with_position(counts.select("label", "n"), [F.col("label").asc()], "position").select(
        "position", "label", "n"
    )


def class_share(counts: DataFrame) -> DataFrame:
    """``(label, n, share)``: each class's count and its share of all valid lines."""
    total = counts.agg(F.sum("n").cast("double")).scalar()
    return counts.select("label", "n", (F.col("n") / total).alias("share"))


def max_partition_size(lines: DataFrame) -> DataFrame:
    """``(max_partition_size)`` of ``lines`` as it is laid out now; 0 when all are empty."""
    sizes = lines.select(F.spark_partition_id().alias("part")).groupBy("part").agg(
        F.count(F.lit(1)).alias("n")
    )
    return sizes.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_partition_size"))


def class_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(label, n, max_partition_size)`` from one pass over ``lines``.

    The partition of a line is its column ``part`` if there is one, else the Spark partition.

    One grouping-sets aggregation computes both the class totals (valid lines) and the partition
    sizes (all lines), so no class name is reserved for the sizes. No row when no line is valid.
    """
    part = F.col("part") if "part" in lines.columns else F.spark_partition_id()
    parts = lines.select(part.alias("part"), line_col)
    parsed = parse_record_lines(parts, line_col, keep=("part",)).select("part", "label")
    grouped = parsed.groupingSets([["label"], ["part"]], "label", "part").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")
    )
    # grouping id 1: grouped by label (part aggregated away); 2: grouped by part.
    summary = grouped.agg(
        F.min_by(
            F.struct("label", "n"),
            F.when((F.col("_g") == 1) & F.col("label").isNotNull(), F.struct(-F.col("n"), F.col("label"))),
        ).alias("_b"),
        F.max(F.when(F.col("_g") == 2, F.col("n"))).alias("_max_part"),
    )
    return summary.filter(F.col("_b").isNotNull()).select(
        F.col("_b.label").alias("label"),
        F.col("_b.n").cast("long").alias("n"),
        F.coalesce(F.col("_max_part"), F.lit(0)).cast("long").alias("max_partition_size"),
    )


def record_id_conflicts(records: DataFrame) -> DataFrame:
    """``(record_id, n_lines, labels)`` for ids whose valid lines carry two or more classes.

    Counts per (record id, class) first, so a hot id costs one row per class, not per line.
    """
    per_label = records.groupBy("record_id", "label").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_label.groupBy("record_id")
        .agg(F.sum("n").cast("long").alias("n_lines"), F.array_sort(F.collect_list("label")).alias("labels"))
        .filter(F.size("labels") >= 2)
    )


def invalid_lines(parsed: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``(reason, n, example_line_id)`` for every rejection reason that occurs."""
    return (
        rows_where(parsed, F.col("reason").isNotNull(), [id_col, "reason"])
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("example_line_id"))
    )


def label_variants(counts: DataFrame) -> DataFrame:
    """``(label_key, variants, n)`` for classes written in several ways.

    Labels are grouped under a case- and accent-insensitive Unicode collation (``Kaijū``,
    ``KAIJU`` and ``kaiju`` are one group); groups with two or more spellings are reported with
    ``label_key`` = the first spelling in byte order, all spellings in byte order and their total
    count. Counting itself stays case-sensitive; this is a data-quality report.
    """
    return (
        counts.groupBy(F.collate(F.col("label"), "UNICODE_CI_AI").alias("_k"))
        .agg(
            F.min("label").alias("label_key"),
            F.array_sort(F.collect_list("label")).alias("variants"),
            F.sum("n").cast("long").alias("n"),
        )
        .filter(F.size("variants") >= 2)
        .select("label_key", "variants", "n")
    )


def class_history(records: DataFrame, at: str = "arrived_at", line_id: str = "line_id") -> DataFrame:
    """``(record_id, version, label, valid_from, valid_to, is_current, n_lines)``.

    A record's lines are taken in order of ``at``, then ``line_id``. A line with another class than
    the line before opens a version; a line that repeats the class only confirms it. Everything is
    grouped by record, so the rows are shuffled and sorted once.
    """
    lines = Window.partitionBy("record_id").orderBy(at, line_id)
    opens = F.when(F.col("label") == F.lag("label").over(lines), 0).otherwise(1)
    numbered = records.withColumn("_opens", opens).withColumn("version", F.sum("_opens").over(lines).cast("int"))
    versions = numbered.groupBy("record_id", "version").agg(
        F.min("label").alias("label"), F.min(at).alias("valid_from"), F.count(F.lit(1)).alias("n_lines")
    )
    following = F.lead("valid_from").over(Window.partitionBy("record_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "record_id", "version", "label", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "n_lines"
    )
