"""Record parsing and class statistics on lines built here, including malformed ones.

All record lines and class names in this module are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspace.operators import classes


def lines_of(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


@pytest.mark.parametrize(
    "line, parsed",
    [
        ("3 Science Fiction", (3, "Science", None)),
        ("0007 Drama", (7, "Drama", None)),
        ("-7 War", (-7, "War", None)),
        ("+5 War", (5, "War", None)),
        ("7  Drama", (7, "", None)),
        ("7 Drama ", (7, "Drama", None)),
        ("7", (None, None, "no_class")),
        ("7  ", (None, None, "no_class")),
        ("", (None, None, "no_class")),
        ("   ", (None, None, "no_class")),
        ("7\tDrama", (None, None, "no_class")),
        (" 7 Drama", (None, None, "bad_id")),
        ("id class", (None, None, "bad_id")),
        ("#12? Drama", (None, None, "bad_id")),
        ("9223372036854775808 Drama", (None, None, "bad_id")),
        ("7\t Drama", (None, None, "bad_id")),
        (None, (None, None, "null")),
    ],
)
def test_parse_record_line(spark, line, parsed):
    row = classes.parse_records(lines_of(spark, [line])).first()
    assert (row["record_id"], row["label"], row["reason"]) == parsed


def test_most_frequent_ties_go_to_the_first_label(spark):
    recs = classes.valid_records(lines_of(spark, ["1 b", "2 a", "3 b", "4 a"]), keep=())
    row = classes.most_frequent(classes.class_count(recs)).first()
    assert (row["label"], row["n"]) == ("a", 2)


def test_most_frequent_of_nothing_is_no_row(spark):
    recs = classes.valid_records(lines_of(spark, ["bad", None]), keep=())
    assert classes.most_frequent(classes.class_count(recs)).count() == 0


def test_sorted_counts_use_byte_order(spark):
    recs = classes.valid_records(lines_of(spark, ["1 a", "2 B", "3 Kaijū", "4 KAIJŪ"]), keep=())
    rows = [(r["position"], r["label"]) for r in classes.sorted_counts(classes.class_count(recs)).collect()]
    assert sorted(rows) == [(1, "B"), (2, "KAIJŪ"), (3, "Kaijū"), (4, "a")]


def test_reserved_looking_names_are_ordinary_classes(spark):
    lines = lines_of(spark, ["1 partitionSize", "2 partitionSize", "3 maxPartitionSize"])
    summary = classes.class_summary(lines.repartition(2)).first()
    assert (summary["label"], summary["n"]) == ("partitionSize", 2)
    assert 2 <= summary["max_partition_size"] <= 3


def test_strategies_agree_for_many_k(spark):
    raw = [f"{i} {c}" for i, c in zip(range(-50, 50), "abcdeAB" * 20)] + ["x y", None, "5"]
    recs = classes.valid_records(lines_of(spark, raw), keep=())
    expected = sorted(classes.class_count(recs).collect())
    for k in (1, 3, 7):
        assert sorted(classes.class_count(recs, "bucket", k).collect()) == expected
        assert sorted(classes.class_count(recs.repartition(k), "partition").collect()) == expected


def test_negative_ids_fall_in_non_negative_buckets(spark):
    recs = classes.valid_records(lines_of(spark, ["-7 a"]), keep=())
    sizes = {r["bucket"]: r["n"] for r in classes.bucket_sizes(recs, 4).collect()}
    assert sizes == {0: 0, 1: 1, 2: 0, 3: 0}


def test_conflicting_ids_list_their_classes(spark):
    recs = classes.valid_records(lines_of(spark, ["7 Drama", "0007 drama", "8 War", "8 War"]), keep=())
    rows = [(r["record_id"], r["n_lines"], r["labels"]) for r in classes.record_id_conflicts(recs).collect()]
    assert rows == [(7, 2, ["Drama", "drama"])]


def test_invalid_lines_by_reason(spark):
    parsed = classes.parse_records(lines_of(spark, [None, "7", "x y", "1 a", None]))
    rows = {r["reason"]: (r["n"], r["example_line_id"]) for r in classes.invalid_lines(parsed).collect()}
    assert rows == {"null": (2, 0), "no_class": (1, 1), "bad_id": (1, 2)}


def test_max_partition_size_reports_layout(spark):
    df = spark.range(10).repartition(4)
    assert classes.max_partition_size(df).first()[0] >= 3
    empty = spark.range(0).repartition(2)
    assert classes.max_partition_size(empty).first()[0] == 0


def test_class_share_adds_up_to_one(spark):
    recs = classes.valid_records(lines_of(spark, ["1 a", "2 a", "3 b"]), keep=())
    shares = classes.class_share(classes.class_count(recs)).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-12


def test_place_by_bucket_gives_bucket_sized_partitions(spark):
    from tallyspace.operators.partitioning import place_by_bucket, with_bucket

    df = with_bucket(spark.range(-20, 20).withColumnRenamed("id", "rid"), "rid", 4)
    placed = place_by_bucket(df, 4)
    sizes = sorted(r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect())
    assert sizes == [10, 10, 10, 10]
    assert classes.max_partition_size(placed).first()["max_partition_size"] == 10
    parts = placed.select(F.spark_partition_id().alias("p"), "bucket").distinct().collect()
    assert all(r["p"] == r["bucket"] for r in parts)


def test_label_variants_group_case_and_accents(spark):
    raw = ["1 Kaijū", "2 KAIJŪ", "3 kaiju", "4 Drama", "5 drama", "6 drama", "7 War"]
    counts = classes.class_count(classes.valid_records(lines_of(spark, raw), keep=()))
    rows = sorted((r["label_key"], r["variants"], r["n"]) for r in classes.label_variants(counts).collect())
    assert rows == [("Drama", ["Drama", "drama"], 3), ("KAIJŪ", ["KAIJŪ", "Kaijū", "kaiju"], 3)]


def test_report_with_no_valid_line_has_no_rows(spark):
    import datetime as dt
    import tempfile

    from tallyspace.plans import classes as jobs

    folder = tempfile.mkdtemp(prefix="tallyspace-records-")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "f", 1, "id class", t0), (2, "f", 2, None, t0), (3, "f", 3, "7", t0)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string, arrived_at timestamp") \
        .write.parquet(folder + "/record_lines.parquet")
    assert jobs.class_count_report(spark, folder).count() == 0
    assert jobs.class_summary(spark, folder).count() == 0
    assert jobs.most_frequent_class(spark, folder).count() == 0
    sizes = {r["bucket"]: r["n"] for r in jobs.bucket_sizes(spark, folder).collect()}
    assert sizes == {0: 0, 1: 0, 2: 0, 3: 0}
