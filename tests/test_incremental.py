"""Incremental jobs on tables stored as folders, in any order, and with empty days."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tallyspace.plans import classes, loads, merges, words
from tallyspace.streaming import jobs

LINES = "doc_id long, file_name string, line_no long, body string, written_at timestamp, landed_at timestamp"
RECORDS = "line_id long, file_name string, line_no long, line string, arrived_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n, 12)


def doc(i: int, body: str | None, landed: int) -> tuple:
    return (i, "f", i, body, day(1), day(landed))


def record(i: int, line: str | None, landed: int) -> tuple:
    return (i, "f", i, line, day(landed))


def folder(spark, name: str, schema: str, rows: list[tuple], parts: int = 3) -> str:
    root = tempfile.mkdtemp(prefix="tallyspace-folder-")
    spark.createDataFrame(rows, schema).repartition(parts).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_streams_read_tables_stored_as_folders(spark):
    root = folder(spark, "doc_lines", LINES, [doc(i, f"a w{i % 3}", 1 + i % 5) for i in range(12)])
    assert rows(loads.streaming_word_count(spark, root)) == rows(words.word_count(spark, root))
    root = folder(spark, "record_lines", RECORDS, [record(i, f"{i} c{i % 2}", 1) for i in range(9)])
    assert rows(loads.streaming_class_count(spark, root)) == rows(classes.class_count(spark, root)) != []
    lines = [record(i, f"{i}.5,2" if i else "x", 1) for i in range(9)]
    root = folder(spark, "point_lines", RECORDS, lines)
    assert loads.streaming_point_load(spark, root).count() == 8
    with pytest.raises(AnalysisException):
        loads.streaming_word_count(spark, root)


def test_streamed_documents_count_once_in_any_order(spark):
    source, work = tempfile.mkdtemp(prefix="tallyspace-src-"), tempfile.mkdtemp(prefix="tallyspace-stream-")
    deliveries = [[doc(1, "late a", 28), doc(2, "b", 27)], [doc(3, "a old", 2), doc(1, "late a", 28)], [doc(3, "a old", 2), doc(4, None, 1)]]
    for n, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, LINES).coalesce(1).write.parquet(f"{source}/d{n}")
        found = jobs.word_counts(spark, source, f"{work}/checkpoint", f"{work}/out", files_per_batch=1)
    assert rows(found) == [("a", 2), ("b", 1), ("late", 1), ("old", 1)]


def test_merges_keep_inputs_apart_and_accept_empty_days(spark):
    one = folder(spark, "record_lines", RECORDS, [record(1, "bad", 1), record(2, "2 x", 2), record(3, "3 x", 3)])
    two = folder(spark, "record_lines", RECORDS, [record(1, "1 y", 1)])
    for _ in range(2):
        assert rows(merges.class_count_merge(spark, one)) == [("x", 2)]
        assert rows(merges.class_count_merge(spark, two)) == [("y", 1)]
    one = folder(spark, "doc_lines", LINES, [doc(1, None, 1), doc(2, "x", 2), doc(2, "x", 2)])
    two = folder(spark, "doc_lines", LINES, [doc(1, "y", 1)])
    assert rows(merges.word_count_merge(spark, one)) == [("x", 1)]
    assert rows(merges.word_count_merge(spark, two)) == [("y", 1)]


def test_days_out_of_order_are_refused(spark):
    state = tempfile.mkdtemp(prefix="tallyspace-merge-")
    lines = spark.createDataFrame([record(1, "1 x", 2)], RECORDS)
    assert merges.apply_class_batch(spark, lines, state, "2026-03-02") is True
    assert merges.apply_class_batch(spark, lines, state, "2026-03-02") is False
    with pytest.raises(ValueError):
        merges.apply_class_batch(spark, lines, state, "2026-03-01")
    assert rows(merges.current_counts(spark, state, "label")) == [("x", 1)]
