"""Fill-in-the-middle texts: cuts against a plain count, exact round trips, stable chunks."""

from __future__ import annotations

import random
import re

import pytest

from tallyspace.llm import fill_middle
from tallyspace.llm.fill_middle import ChunkCache, chunk_ends, cut_text

UNITS = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def long_text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(["word", "A", " ", "\n", "é", "7", "漢", "\U0001f600", "z" * 40]) for _ in range(words))


TEXTS = ["", " ", "a", "é", "one two", "x" * 30_000, " " * 30_000, "é" * 9000, long_text(random.Random(1), 20_000)]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_cuts_fall_where_a_plain_count_puts_them(text):
    ends = [0, *(m.end() for m in UNITS.finditer(text))]
    cache, rng = ChunkCache(room=20_000), random.Random(2)  # a small cache: chunks are forgotten and counted again
    for _ in range(20):
        draws = rng.randrange(1 << 32), rng.randrange(1 << 32)
        expected = sorted(ends[d % len(ends)] for d in draws)
        assert cut_text(text.encode(), draws, cache) == (len(ends) - 1, *expected)


def test_a_shared_passage_has_the_same_chunks():
    rng = random.Random(3)
    passage = long_text(rng, 20_000).encode()

    def chunks(text):
        ends = chunk_ends(text)
        assert ends[-1] == len(text) and max(b - a for a, b in zip([0, *ends], ends)) <= fill_middle.CHUNK_BYTES[2]
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    one, two = chunks(b"short start " + passage), chunks(long_text(rng, 900).encode() + passage + b" end")
    assert len(one & two) > 0.9 * len(one)


def test_texts_are_rebuilt(spark):
    rng = random.Random(4)
    texts = [long_text(rng, 60) for _ in range(300)] + ["", None, "a <P> b", "<M>", "x <", "<S", "P><S", "tail <P"] * 5 + TEXTS
    rows = [(i if i % 7 else None, t, "old", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Output string, cut int")
    moved = fill_middle.move_middles(docs).withColumn("again", fill_middle.restored_text()).collect()
    assert len(moved) == len(rows) and {r.form for r in moved} == {"plain", "psm", "spm"}
    for row in moved:
        text = row.text or ""
        assert row.again == text and row.n == len(UNITS.findall(text))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
            assert row.form == "plain"
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None and row.middle_chars is None
        else:
            a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            assert row.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")


def test_shares_and_repeated_rows(spark):
    docs = spark.createDataFrame([(i % 2000, "some words to cut") for i in range(4000)], "doc_id long, text string")
    rows = fill_middle.move_middles(docs).collect()
    assert len({(r.doc_id, r.output) for r in rows}) == 2000
    forms = [r.form for r in rows]
    assert 0.07 < forms.count("plain") / 4000 < 0.13 and 0.14 < forms.count("spm") / 4000 < 0.22
    assert all(r.form == "plain" for r in fill_middle.move_middles(docs, moved_percent=0).collect())
    assert fill_middle.move_middles(docs.limit(0)).isEmpty()
