"""Physical plans: counting stays in the JVM, filters reach the scan, top-k avoids a full sort."""

from __future__ import annotations

import re

import pytest

from tallyspace.operators import documents
from tallyspace.plans import classes, points, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_runs_without_python(spark, sf0001):
    for job in (words.word_count, words.word_count_salted, words.term_frequencies, classes.class_count,
                classes.class_count_bucketed, points.point_counts, points.duplicate_points):
        text = plan(job(spark, sf0001))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_set_filter_is_pushed_to_the_scan(spark, sf0001):
    text = plan(points.set_points(spark, sf0001))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(set_name,pickups)" in pushed
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "captured_at" not in read_schema


def test_sampling_and_top_words_take_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(points.sample_points(spark, sf0001))
    assert "TakeOrderedAndProject" in plan(words.top_words(spark, sf0001))


def test_dedup_shuffle_is_reused_by_per_document_counts(spark, sf0001):
    text = plan(words.term_frequencies(spark, sf0001))
    assert text.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [words.document_keywords, words.term_frequencies, words.document_frequency])
def test_more_text_makes_more_tasks(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(documents, "_PART_BYTES", 1000)
    lines = spark.createDataFrame([(i, "word " * 20) for i in range(400)], "doc_id long, body string")
    lines.write.parquet(f"{tmp_path}/doc_lines.parquet")
    assert set(re.findall(r"hashpartitioning\(doc_id#\d+L?, (\d+)\), REP", plan(job(spark, str(tmp_path))))) == {"40"}


def test_counts_per_file_go_to_as_many_tasks_as_the_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "_PART_BYTES", 1000)
    lines = spark.createDataFrame([(i, "word " * 20, f"f{i % 3}") for i in range(400)], "doc_id long, body string, file_name string")
    lines.union(lines.limit(7)).write.parquet(f"{tmp_path}/doc_lines.parquet")
    counts = words.word_count_per_file(spark, str(tmp_path))
    assert {r.file_name: r.n for r in counts.collect()} == {"f0": 2680, "f1": 2660, "f2": 2660}
    assert re.search(r"hashpartitioning\(file_name#\d+, word#\d+, 4\d\)", plan(counts))
