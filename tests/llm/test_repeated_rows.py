"""Rows that repeat an id or have none, and the whole pipeline; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline
from tallyspace.llm import decontamination, likelihood, metric_join, sharding, simhash, warc

PASSAGE = "seven grey herons stood along the frozen canal while nobody watched"


def texts(count: int) -> list[str]:
    rng = random.Random(8)
    return [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(count)]


def odd_rows(spark):
    a, b, c = texts(3)
    rows = [(4, a), (4, a), (4, b), (None, b), (None, a), (2, a), (None, c), (None, c), (None, None)]
    return spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, row_number int")


def test_every_row_gets_a_group_and_one_stays(spark):
    found = simhash.near_duplicates(odd_rows(spark)).collect()
    groups = sorted((r.doc_id or -1, r.component_id or -1) for r in found)
    assert groups == [(-1, -1)] * 3 + [(-1, 2), (-1, 4), (2, 2), (4, 2), (4, 2), (4, 4)]
    kept = simhash.drop_copies(odd_rows(spark))
    assert kept.columns == ["doc_id", "text", "row_number"]
    rows = {r.text: (r.doc_id, r.row_number) for r in kept.collect()}
    a, b, c = texts(3)
    assert rows[a] == (2, 5) and rows[b] == (4, 2) and rows[c][0] is None and len(rows) == kept.count() == 4
    assert simhash.drop_copies(odd_rows(spark).limit(0)).collect() == []


@pytest.mark.parametrize("table", [1 << 18, 6])
def test_every_row_gets_a_likelihood(spark, table):
    found = likelihood.score_texts(odd_rows(spark), ~likelihood.held_out(), rounds=1, own=3, table=table).collect()
    scores: dict = {}
    for r in found:
        scores.setdefault(r.n_tokens, set()).add((round(r.base_score, 6), round(r.score, 6)))
    assert len(found) == 9 and len(scores[61]) == 3 and len(scores[1]) == 1


def test_every_row_is_searched_for_passages(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    a, b, _ = texts(3)
    bench = spark.createDataFrame([(i, " ".join(a.split()[i : i + 12])) for i in range(0, 48, 12)] + [(None, None)], "item_id long, text string")
    found = decontamination.find_passages(odd_rows(spark), bench).collect()
    assert len(found) == 9 and len(decontamination.passage_blocks(bench)) > 1
    assert sorted(str(r.doc_id) for r in found if r["items"]) == ["2", "4", "4", "None"]


def test_every_row_gets_a_slot(spark):
    found = sharding.assign_shards(odd_rows(spark), shards=2).collect()
    assert len(found) == len({(r.shard, r.slot) for r in found}) == 9


def test_every_page_row_gets_a_record(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)  # captures with one key go on over several blocks
    monkeypatch.setattr(warc, "LOOKUP_ROWS", 3)
    rows = [(1, "http://a.org/", "x")] * 5 + [(None, "http://a.org/", "x")] * 3 + [(3, None, "x"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(pages, tempfile.mkdtemp(prefix="tallyspace-warc-"))
    found = warc.read_captures(archive, pages).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in found)
    assert kinds == [(0, "response", 0, 0)] + [(0, "response", 0, 1)] * 3 + [(1, "response", 0, 1)] * 5 + [(3, "revisit", 1, 1)]


def test_every_vector_row_counts(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0]), (None, [1.0, 0.1]), (None, [-1.0, 0.0]), (7, [-1.0, 0.1]), (None, None)]
    found = metric_join.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found)
    assert links == [(0, 0, 0), (0, 1, 7), (0, 2, 5), (5, 0, 5), (5, 2, 5), (5, 2, 5), (7, 1, 7)]


@pytest.fixture
def corpus(spark):
    """A folder with the tables the pipeline reads; every fifth text is rude."""
    own = texts(203)
    rows = [(i, own[i] + " you utter fool" * (i % 5 == 0), "en", "s", 0) for i in range(200)]
    rows += [(300, own[1], "en", "s", 0), (301, f"{own[201]} {PASSAGE} {own[202]}", None, None, None), (1, own[1], "en", "s", 0)]
    rows += [(None, own[2], "en", "s", 0), (302, None, "en", "s", 0), (303, "", "en", "s", 0)]
    folder = tempfile.mkdtemp(prefix="tallyspace-corpus-")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    bench = spark.createDataFrame([("p", PASSAGE), (None, None)], "item_id string, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", bench)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert sorted(r.doc_id for r in rows) == [i for i in range(200) if i % 5] + [301, 302]
    assert all(r.lossless for r in rows)


def test_stages_keep_the_columns_of_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").selectExpr("*", "1 as toxicity", "2 as component_id", "3 as row_number")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).columns == docs.columns
        assert stage(spark, docs.limit(0), corpus).collect() == []
    cut = corpus_pipeline.cut_benchmark_passages(spark, docs, corpus).where("doc_id = 301").first()
    assert PASSAGE not in cut.text and cut.n_chars == len(cut.text)
