"""Toxicity, likelihoods and decontamination; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tallyspace.llm import decontamination, latent_chain, likelihood, phrase_index, toxicity

DOCS = "doc_id long, text string, score string, lang string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "en") for i, t in enumerate(texts)], DOCS)


def test_toxic_texts_score_higher(spark):
    rng = random.Random(3)
    plain = ["river", "stone", "walk", "green", "table", "cloud", "seven", "lamp"]
    texts = [" ".join(rng.choices(plain, k=30) + ["you fool"] * (i % 4 == 0)) for i in range(400)] + [None, "", "a " * 300_000]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "t") for i in range(400)] + [(401, None, "t")], "doc_id long, toxic int, text string")
    table = docs(spark, texts)
    scored = toxicity.score_texts(table, toxicity.learn_toxicity(table, labels)).withColumn("held", toxicity.held_out())
    rows = scored.collect()
    assert len(rows) == 403 and scored.columns[:3] == ["doc_id", "text", "lang"]
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in rows if r.held and r.doc_id < 400)
    assert all(0 <= r.score < 0.7 for r in rows if r.doc_id >= 400)


def test_toxicity_without_labels(spark):
    table = docs(spark, ["a", None])
    model = toxicity.learn_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score_texts(table, model).collect()] == pytest.approx([0, 0])


def test_chain_likelihood_and_counts_equal_enumeration():
    rng = np.random.default_rng(2)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    chain = latent_chain.Chain(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((4, 3)), 0))
    sequences = [np.array(s) for s in ([1, 2, 0, 3], [0], [3, 3, 1])]
    starts, moves, emits, logs = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)), []
    for seen in sequences:
        total, paths = 0.0, []
        for path in itertools.product(range(3), repeat=len(seen)):
            p = chain.start[path[0]] * math.prod(chain.move[a, b] for a, b in itertools.pairwise(path))
            p *= math.prod(chain.emit[s, k] for s, k in zip(seen, path))
            total += p
            paths.append((path, p))
        logs.append(math.log(total))
        for path, p in paths:
            starts[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
            for s, k in zip(seen, path):
                emits[s, k] += p / total
    assert latent_chain.log_likelihoods(chain, sequences) == pytest.approx(logs)
    found = latent_chain.expected_counts(chain, sequences)
    assert np.allclose(found.start, starts) and np.allclose(found.move, moves) and np.allclose(found.emit, emits)


@pytest.mark.parametrize("own,table", [(1 << 15, 1 << 18), (3, 6)])
def test_scores_beat_single_word_counts(spark, own, table):
    rng = random.Random(4)
    words = {0: ["un", "deux", "trois", "quatre"], 1: ["one", "two", "three", "four"]}
    texts = [" ".join(rng.choices(words[i % 2], k=40)) for i in range(200)] + [None, "", "Never seen", "one " * 5000]
    found = likelihood.score_texts(docs(spark, texts), ~likelihood.held_out(), states=3, rounds=12, own=own, table=table)
    held = {r.doc_id for r in docs(spark, texts).where(likelihood.held_out()).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts: dict = {}
    for i, row in enumerate(tokens):
        for w in row if i not in held else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, row in enumerate(tokens):
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in row)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(row), sum(w in counts for w in row), total)
        assert rows[i].score < 0
    if own > 3:
        assert all(rows[i].score > rows[i].base_score for i in held if i < 200)


def test_likelihood_of_an_empty_table(spark):
    assert likelihood.score_texts(docs(spark, ["a"]).limit(0), ~likelihood.held_out()).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_phrase_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    text = np.concatenate([[0], rng.integers(0 if seed else 1, 4, 600), [0]])
    phrases = np.unique(rng.integers(1, 6, (80, 3)), axis=0)
    index = phrase_index.PhraseIndex(text)
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        expected = [i for i in range(len(text) - 2) if (text[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


ITEM = "one two three four five six seven eight nine ten eleven"


def test_passages_are_found_and_cut(spark):
    texts = [f"Intro: {ITEM.upper()}! end", "one two three", None, "", f"short ITEM here {ITEM}, {ITEM}", "x " * 50_000 + ITEM]
    bench = spark.createDataFrame([("b", ITEM), ("b", ITEM), ("a", "short item"), (None, "zero x"), ("e", ""), ("n", None)], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs(spark, texts), bench).collect()}
    spans = {i: [tuple(s) for s in r.spans] for i, r in found.items()}
    assert spans == {0: [(1, 12)], 1: [], 2: [], 3: [], 4: [(0, 2), (3, 25)], 5: [(50_000, 50_011)]}
    assert [found[i]["items"] for i in range(6)] == [["b"], [], [], [], ["a", "b"], ["b"]]
    assert found[2].n_words == 0 and found[0].n_words == 13
    cut = decontamination.cut_passages(docs(spark, texts), bench)
    assert cut.columns == ["doc_id", "text", "score", "lang"]
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert kept[0] == "Intro: \n! end" and kept[4] == "\n here \n" and kept[2] is None and kept[1] == texts[1]
    assert decontamination.find_passages(docs(spark, texts), bench.limit(0)).where("size(spans) > 0").count() == 0


def test_blocks_of_passages_give_the_same_rows(spark, monkeypatch):
    items = [f"w{i} w{i + 1} w{i + 2}" for i in range(0, 40, 2)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = docs(spark, [" ".join(f"w{i}" for i in range(k, 30)) for k in (0, 5, 29)])
    whole = sorted(decontamination.find_passages(table, bench).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    assert len(decontamination.passage_blocks(bench)) > 3
    assert sorted(decontamination.find_passages(table, bench).collect()) == whole


def test_words_that_a_cut_joins_are_cut_too(spark):
    head, tail = ITEM.split()[:5], ITEM.split()[5:]
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    text = " ".join(["keep", *head, *ITEM.split(), *tail, "this"])
    assert decontamination.cut_passages(docs(spark, [text]), bench).first().text.split() == ["keep", "this"]


def test_blocks_of_passages_cut_the_same_words(spark, monkeypatch):
    shared = [f"s{i}" for i in range(12)]
    items = [" ".join([*shared, *(f"q{k}x{i}" for i in range(6))]) for k in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    inside = [" ".join(["keep", *a.split()[:9], b, *a.split()[9:], "this"]) for a, b in zip(items, items[5:])]
    table = docs(spark, [f"keep {item} this" for item in items] + inside + [None, "", "keep this"])
    whole = sorted(decontamination.cut_passages(table, bench).collect(), key=lambda r: r.doc_id)
    assert all(r.text.split() == ["keep", "this"] for r in whole if r.text)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert len(decontamination.passage_blocks(bench)) > 2
    several = decontamination.cut_passages(table, bench)
    assert several.columns == table.columns
    assert sorted(several.collect(), key=lambda r: r.doc_id) == whole
    clean = table.where("text = 'keep this'")
    assert decontamination.cut_passages(clean, bench).collect() == clean.collect()


def test_learned_weights_are_where_the_loss_is_least():
    """The slope of the weighted, penalised loss, worked out row by row, is next to zero."""
    rng = np.random.default_rng(4)
    scale, labels = rng.normal(size=12), (rng.random(80) < 0.3).astype(float)
    rows = [np.flatnonzero(rng.random(12) < 0.2 + 0.3 * y) for y in labels]
    weights, bias = toxicity._logistic(rows, scale, labels, toxic_weight=8.0, steps=5000)
    slope, level = weights.copy(), 0.0
    for row, label in zip(rows, labels):
        error = (8 if label else 1) * (1 / (1 + np.exp(-(scale[row] @ weights[row] + bias))) - label)
        slope[row] += error * scale[row]
        level += error
    assert np.abs(slope).max() < 1e-3 and abs(level) < 1e-3


def test_repeated_rows_teach_once_and_the_row_limit_holds(spark, monkeypatch):
    """The texts are made up for the test."""
    rows = [(i, "vile insult here" if i % 2 else "a calm sentence", i % 2) for i in range(40)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    once, often = toxicity.fit(table(rows)), toxicity.fit(table(rows + rows[1:2] * 500))
    assert np.allclose(once.weights, often.weights) and np.isclose(once.bias, often.bias)
    sizes = []
    learn = toxicity._logistic
    monkeypatch.setattr(toxicity, "_logistic", lambda found, *rest: sizes.append(len(found)) or learn(found, *rest))
    toxicity.fit(table(rows), fit_rows=25)
    assert sizes == [25]
