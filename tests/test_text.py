"""Tokenizer and word statistics on small documents built here, including odd rows.

All document texts in this module are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspace.functions.text import space_tokens
from tallyspace.operators import text
from tallyspace.operators.documents import distinct_documents, with_copies
from tallyspace.plans import words


def docs_of(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")


@pytest.mark.parametrize(
    "body, tokens",
    [
        ("a  b ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("Word word", ["Word", "word"]),
        ("a😀 b", ["a😀", "b"]),
        ("x​y z", ["x​y", "z"]),
        ("\ta \t", ["\ta", "\t"]),
    ],
)
def test_space_tokens_follow_split_rules(spark, body, tokens):
    row = spark.createDataFrame([(body,)], "t string").select(space_tokens(F.col("t")).alias("k")).first()
    assert row["k"] == tokens


def test_null_body_has_no_tokens(spark):
    df = docs_of(spark, [None, "a"])
    assert text.tokenize(df).count() == 1
    counts = {r["doc_id"]: (r["n_tokens"], r["n_distinct"]) for r in text.document_token_counts(df).collect()}
    assert counts == {0: (0, 0), 1: (1, 1)}


def test_word_count_strategies_agree(spark):
    bodies = ["a a a bbbb", "a  b", "", "   ", None, "Zeta zeta zeta", "b " * 50]
    df = docs_of(spark, bodies).repartition(3)
    expected = sorted(text.word_count(df).collect())
    assert expected == sorted(text.word_count(df, "salted", k=3).collect())
    assert expected == sorted(text.word_count(df, "partition").collect())
    assert dict(expected)["a"] == 4 and dict(expected)[""] == 2 and dict(expected)["b"] == 51


def test_average_word_length_is_over_distinct_words(spark):
    df = docs_of(spark, ["a a a bbbb"])
    row = text.average_word_length(text.word_count(df)).first()
    assert row["avg_len"] == 2 and row["avg_len_exact"] == 2.5


def test_average_word_length_counts_code_points(spark):
    row = text.average_word_length(text.word_count(docs_of(spark, ["a😀"]))).first()
    assert row["avg_len"] == 2


def test_average_word_length_empty_is_null(spark):
    row = text.average_word_length(text.word_count(docs_of(spark, ["   ", None]))).first()
    assert row["avg_len"] is None and row["avg_len_exact"] is None


def test_top_words_breaks_ties_by_byte_order(spark):
    df = docs_of(spark, ["b a B c c"])
    rows = [(r["rank"], r["word"], r["n"]) for r in text.top_words(text.word_count(df), 3).collect()]
    assert sorted(rows) == [(1, "c", 2), (2, "B", 1), (3, "a", 1)]


def test_tokenize_positions_rebuild_the_body(spark):
    bodies = ["a  b c  ", " x", "", "solo"]
    toks = text.tokenize(docs_of(spark, bodies)).collect()
    by_doc = {}
    for r in sorted(toks, key=lambda r: (r["doc_id"], r["position"])):
        by_doc.setdefault(r["doc_id"], []).append(r["word"])
    for i, b in enumerate(bodies):
        assert " ".join(by_doc[i]) == b.rstrip(" ")


def test_copies_of_a_line_are_one_document(spark):
    # the same doc_id delivered twice, identical in every column
    lines = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a")], "doc_id long, body string")
    docs = distinct_documents(lines)
    assert dict(text.word_count(docs).collect()) == {"a": 2, "b": 1}
    assert text.document_count(docs).first()[0] == 2


def test_document_frequency_counts_each_document_once(spark):
    df = docs_of(spark, ["a a b", "a"])
    rows = {r["word"]: (r["n_documents"], r["n"]) for r in text.document_frequency(df).collect()}
    assert rows == {"a": (2, 3), "b": (1, 1)}


def test_word_length_histogram(spark):
    df = docs_of(spark, ["a a bb ccc ccc", "dd"])
    rows = sorted(tuple(r) for r in text.word_length_histogram(text.word_count(df)).collect())
    assert rows == [(1, 1, 2), (2, 2, 2), (3, 1, 2)]


def test_results_do_not_depend_on_layout(spark, sf0001):
    import os

    from tallyspace.operators import classes

    lines = spark.read.parquet(os.path.join(sf0001, "doc_lines.parquet"))
    base = sorted(text.word_count(distinct_documents(lines)).collect())
    assert sorted(text.word_count(distinct_documents(lines.repartition(5))).collect()) == base
    assert sorted(text.word_count(distinct_documents(lines, n_partitions=3), "partition").collect()) == base
    records = spark.read.parquet(os.path.join(sf0001, "record_lines.parquet"))
    one = sorted(classes.class_count(classes.valid_records(records, keep=())).collect())
    spread = classes.valid_records(records.repartition(6), keep=())
    assert sorted(classes.class_count(spread, "partition").collect()) == one


@pytest.mark.parametrize("strategy", ["hash", "salted", "partition"])
def test_lines_of_a_document_count_once_together(spark, strategy):
    rows = [(i, f"a b{i % 3} a") for i in range(9) for _ in range(i % 4 + 1)] + [(99, None)] * 2
    lines = spark.createDataFrame(rows, "doc_id long, body string").repartition(3)
    counted = text.word_count(with_copies(lines, ["body"]), strategy, copies_col="copies")
    assert sorted(counted.collect()) == sorted(text.word_count(distinct_documents(lines)).collect())


def test_counting_words_shuffles_no_texts(spark, sf0001):
    plan = words.word_count(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("word#" in line for line in exchanges)


def test_a_word_of_every_document_is_split_over_tasks(spark):
    small = {
        "autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    docs = spark.range(0, 20_000, 1, 8).selectExpr("id as doc_id", "concat('the w', id % 50) as body")
    for key, value in small.items():
        spark.conf.set(f"spark.sql.{key}", value)
    try:
        found = text.document_keywords(docs, k=1)
        rows = found.collect()
    finally:
        for key in small:
            spark.conf.unset(f"spark.sql.{key}")
    assert len(rows) == 20_000 and all(r.word == f"w{r.doc_id % 50}" for r in rows)
    assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
