"""The one-pass estimates keep their stated error bounds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyspace.operators import sketches, text
from tallyspace.plans import words


def test_vocabulary_estimate_within_two_percent(spark, sf001):
    exact = words.vocabulary_size(spark, sf001).first()["n_words"]
    estimate = words.approx_vocabulary_size(spark, sf001).first()["n_words_estimate"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_vocabulary_estimate_ignores_repeats(spark):
    bodies = [" ".join(f"w{i % 5000}" for i in range(j, j + 300)) for j in range(0, 20000, 97)]
    df = spark.createDataFrame([(b,) for b in bodies] * 3, "body string")
    estimate = sketches.approx_vocabulary_size(df).first()[0]
    exact = text.vocabulary_size(text.word_count(df)).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_heavy_hitters_guarantees(spark):
    rng = random.Random(3)
    # long-tailed made-up vocabulary: word i has weight 1/(i+1)
    vocab = [f"t{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    bodies = [" ".join(rng.choices(vocab, weights, k=200)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string").repartition(5)
    phi, eps = 0.01, 0.002
    exact = dict(text.word_count(docs).collect())
    total = sum(exact.values())
    got = dict(sketches.frequent_words(docs, phi, eps).collect())
    for w, n in exact.items():
        if n >= phi * total:
            assert w in got
        if n < (phi - eps) * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= eps * total


def test_heavy_hitters_on_landed_lines(spark, sf001):
    got = words.approx_frequent_words(spark, sf001).collect()
    counts = words.word_count(spark, sf001)
    total = counts.agg(F.sum("n")).first()[0]
    exact = dict(counts.filter(F.col("n") >= 0.0009 * total).collect())
    for r in got:
        assert abs(r["n_estimate"] - exact[r["word"]]) <= 0.0001 * total
    heavy = {w for w, n in exact.items() if n >= 0.001 * total}
    assert heavy <= {r["word"] for r in got}
