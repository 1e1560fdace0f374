"""Spelling variants against a comparison of all words with all their edits."""

from __future__ import annotations

import random

import pytest

from tallyspace.llm import spelling

WORDS = "word string, n long"


def edits(word: str, alphabet: str) -> set[str]:
    """Everything one deleted or replaced character away from ``word``."""
    return {word[:i] + x + word[i + 1 :] for i in range(len(word)) for x in ["", *alphabet]} - {word}


def expected_variants(counts: dict[str, int], ratio: int) -> dict:
    alphabet = "".join(sorted({c for w in counts for c in w}))
    near = {w: set() for w in counts}
    for word in counts:
        for other in edits(word, alphabet) & counts.keys():
            near[word].add(other)
            near[other].add(word)
    form = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_every_pair_one_edit_apart_is_found(spark, seed):
    rng = random.Random(seed)  # short words over few letters: long runs of a letter, many ties and chains
    counts = {"".join(rng.choice("abé\U00010400") for _ in range(rng.randint(1, 5))): rng.choice([1, 1, 5, 5, 30, 700]) for _ in range(150)}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected_variants(counts, 5)
    assert len(found) == len(counts)


def test_chain_of_forms_leads_to_its_end(spark):
    counts = {"a" * (i + 1): 5**i for i in range(9)}  # each word's form is the next longer one
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), WORDS))
    assert {r.root for r in found.collect()} == {"a" * 9}


def test_words_of_odd_texts(spark):
    texts = [(1, "Été ÉTÉ x2y Don't"), (1, "été"), (None, "Übung" * 3), (2, None), (3, ""), (4, "word " * 100_000)]
    docs = spark.createDataFrame([(*t, "kept out", 5) for t in texts], "doc_id long, text string, word string, n long")
    counts = {r.word: r.n for r in spelling.frequent_words(spelling.text_words(docs), 1, 1).collect()}
    assert counts == {"Été": 1, "ÉtÉ": 1, "été": 1, "x": 1, "y": 1, "don": 1, "t": 1, "ÜbungÜbungÜbung": 1, "word": 100_000}
    assert [r.word for r in spelling.frequent_words(spelling.text_words(docs), 4, 5).collect()] == ["word"]


def test_no_words(spark):
    found = spelling.group_variants(spark.createDataFrame([], WORDS))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.isEmpty()
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], WORDS), ratio=1)
