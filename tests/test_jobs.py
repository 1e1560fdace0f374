"""Loads, daily merges and streaming jobs: reruns and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyspace.plans import classes, loads, merges, words
from tallyspace.streaming import jobs


def test_load_rerun_leaves_the_same_table(spark, sf0001):
    table = tempfile.mkdtemp(prefix="tallyspace-load-") + "/docs"
    first = loads.load_documents(spark, sf0001, table).collect()
    second = loads.load_documents(spark, sf0001, table)
    assert sorted(first) == sorted(second.collect())
    assert second.groupBy("doc_id").count().filter("count > 1").count() == 0
    quarantined = loads.read_loaded(spark, table, loads.QUARANTINE)
    assert quarantined.filter(F.col("text").isNotNull()).count() == 0


def test_record_and_point_quarantine_partition_the_lines(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tallyspace-load-")
    good = loads.load_labeled_records(spark, sf0001, root + "/records").count()
    bad = loads.read_loaded(spark, root + "/records", loads.QUARANTINE).count()
    total = spark.read.parquet(os.path.join(sf0001, "record_lines.parquet")).count()
    assert good + bad == total
    good = loads.load_points(spark, sf0001, root + "/points").count()
    bad = loads.read_loaded(spark, root + "/points", loads.QUARANTINE).count()
    assert good + bad == spark.read.parquet(os.path.join(sf0001, "point_lines.parquet")).count()


def test_merge_reapplying_a_day_changes_nothing(spark, sf0001):
    state = tempfile.mkdtemp(prefix="tallyspace-merge-")
    merged = sorted(merges.word_count_merge(spark, sf0001, state).collect())
    assert merged == sorted(words.word_count(spark, sf0001).collect())
    lines = spark.read.parquet(os.path.join(sf0001, "doc_lines.parquet"))
    day = lines.select(F.min("landed_at")).first()[0].astimezone(dt.timezone.utc).date().isoformat()
    assert merges.apply_word_batch(spark, lines.filter(F.col("landed_at").isNotNull()), state, day) is False
    assert sorted(merges.current_counts(spark, state, "word").collect()) == merged


def test_class_merge_equals_class_count(spark, sf0001):
    state = tempfile.mkdtemp(prefix="tallyspace-merge-")
    merged = sorted(merges.class_count_merge(spark, sf0001, state).collect())
    assert merged == sorted(classes.class_count(spark, sf0001).collect())
    again = sorted(merges.class_count_merge(spark, sf0001, state).collect())
    assert again == merged


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_streaming_word_count_survives_restart_and_replays(spark):
    src = tempfile.mkdtemp(prefix="tallyspace-src-")
    work = tempfile.mkdtemp(prefix="tallyspace-stream-")
    schema = jobs.DOC_LINES_SCHEMA
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # made-up landed lines; doc 2 is delivered again in a later file
    _land(spark, [(1, "f", 1, "a b", t0, t0), (2, "f", 2, "b c", t0, t0)], schema, src, "day1")
    ckpt, out = work + "/ckpt", work + "/out"
    first = dict(jobs.word_counts(spark, src, ckpt, out, files_per_batch=1).collect())
    assert first == {"a": 1, "b": 2, "c": 1}
    t1 = t0 + dt.timedelta(days=1)
    _land(spark, [(2, "f", 2, "b c", t0, t0), (3, "g", 1, "c  ", t1, t1), (4, "g", 2, None, t1, t1)], schema, src, "day2")
    second = dict(jobs.word_counts(spark, src, ckpt, out, files_per_batch=1).collect())
    assert second == {"a": 1, "b": 2, "c": 2}
    third = dict(jobs.word_counts(spark, src, ckpt, out, files_per_batch=1).collect())
    assert third == second


def test_streaming_class_count_and_point_load_restart(spark):
    src = tempfile.mkdtemp(prefix="tallyspace-src-")
    work = tempfile.mkdtemp(prefix="tallyspace-stream-")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    _land(spark, [(1, "f", 1, "1 a", t0), (2, "f", 2, "x", t0)], jobs.RECORD_LINES_SCHEMA, src, "r1")
    counts = dict(jobs.class_counts(spark, src, work + "/c1", work + "/o1").collect())
    _land(spark, [(3, "f", 3, "2 a", t0), (4, "f", 4, "3 B", t0)], jobs.RECORD_LINES_SCHEMA, src, "r2")
    counts = dict(jobs.class_counts(spark, src, work + "/c1", work + "/o1").collect())
    assert counts == {"a": 2, "B": 1}

    psrc = tempfile.mkdtemp(prefix="tallyspace-src-")
    _land(spark, [(1, "p", 1, "1,2", t0), (2, "p", 2, "NaN,1", t0)], jobs.POINT_LINES_SCHEMA, psrc, "p1")
    jobs.point_load(spark, psrc, work + "/c2", work + "/o2")
    _land(spark, [(3, "p", 3, " 3 , 4 ", t0)], jobs.POINT_LINES_SCHEMA, psrc, "p2")
    loaded = jobs.point_load(spark, psrc, work + "/c2", work + "/o2")
    jobs.point_load(spark, psrc, work + "/c2", work + "/o2")
    assert sorted((r["line_id"], r["vec"]) for r in jobs.read_point_load(spark, work + "/o2").collect()) == [
        (1, [1.0, 2.0]), (3, [3.0, 4.0])]
    assert [r["line_id"] for r in jobs.read_point_load(spark, work + "/o2", "quarantine").collect()] == [2]
    assert loaded.count() == 2


def test_diameter_of_all_days_so_far(spark, tmp_path):
    """The first day has no valid line, and the farthest points arrive on different days."""
    days = {1: ["lat,lon", None], 2: ["1,1"], 3: ["1,1", "4,5"], 5: ["2,2"], 6: ["4,5.5", "x", "1,0"]}
    rows = [(10 * d + i, line, dt.datetime(2026, 3, d, 12)) for d, lines in days.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, line string, arrived_at timestamp").write.parquet(str(tmp_path / "in/point_lines.parquet"))
    expected = [(1, 0, 0.0), (2, 1, 0.0), (3, 3, 5.0), (5, 4, 5.0), (6, 6, (9 + 5.5**2) ** 0.5)]
    for _ in range(2):  # applying all days again changes nothing
        found = merges.diameter_merge(spark, str(tmp_path / "in"), str(tmp_path / "state")).orderBy("day").collect()
        assert [(r.day.day, r.n_points, r.diameter) for r in found] == expected
