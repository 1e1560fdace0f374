"""Pieces, token files, archives, shards and licences."""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
import zlib

import numpy as np
import pytest

from tallyspace.llm import license_templates, licenses, pieces, sharding, token_files, warc

# Made-up texts with odd white space, scripts and characters.
TEXTS = ["The cat's hat.\n\n  Two  spaces\t", None, "", " ", "日本語 🙂 naïve ▁x", "a" * 5000, "b c " * 40_000, "<|endoftext|> x_y a²3", "q\r\n"]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids string, shard int")


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_have_the_best_score():
    names = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "▁", "a", "b", "ab", "▁a", "▁ab", "ba", "é"]
    scores = [0.0] * 257 + [-2.0, -3.0, -3.1, -4.5, -4.0, -5.5, -4.2, -6.0]
    model = pieces.PieceModel(names, scores, {b: b + 1 for b in range(256)}, list(range(257, len(names))))
    texts = {n.replace("▁", " "): s for n, s in zip(names[257:], scores[257:])}

    def best(text: str) -> float:
        top = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            top[end] = top[end - 1] - 16.0  # a character without a piece
            for start in range(end):
                top[end] = max(top[end], top[start] + texts.get(text[start:end], -1e9))
        return top[-1]

    for text in ["ab", "aba b ab", "bbaab", "aéb", "x", "▁a"]:
        ids = model.encode([text])[0]
        unknown = sum(c not in texts for c in text)
        assert sum(scores[i] for i in ids if i > 256) - 16.0 * unknown == pytest.approx(best(" " + text))
        assert model.decode(ids) == text


def test_pieces_restore_every_text(spark):
    path = tokenizer("piece_bpe_32k.model")
    coded = pieces.encode_texts(docs(spark), path)
    assert all(r.lossless for r in coded.collect())
    back = {r.doc_id: r.text for r in pieces.decode_ids(coded, path).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}
    assert pieces.encode_texts(docs(spark).limit(0), path).collect() == []


def test_added_tokens_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["plain words", "one<|endoftext|>two\n <|endoftext|>", "<|endoftext|>", "<|endoftext", "", "more words"]
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in token_files.Encoder(path).encode(texts)] == expected
    assert len(expected[2]) == 1


def test_token_files_hold_the_tokenizer_ids(spark):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs(spark).repartition(3), tempfile.mkdtemp(prefix="tallyspace-tokens-"), path, length=64)
    found, start = {r.doc_id: r for r in token_files.document_spans(files).collect()}, 0
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    first = token_files.read_sequence(files.orderBy("first_doc_id").first().path, 0)
    assert len(first["ids"]) == len(first["mask"]) == 64 and first["mask"][0]
    empty = token_files.write_token_files(docs(spark).limit(0), tempfile.mkdtemp(prefix="tallyspace-tokens-"), path)
    assert token_files.document_spans(empty).collect() == []


def test_archive_gives_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 4)
    urls = ["http://www.example.org/a?b=1#c", "https://example.org:8080/a", None, "no url", "http://x.example.org/\n a"]
    pages = [(i, urls[i % 5], ["same", None, "", f"<p>{i} é</p>"][i % 4]) for i in range(40)]
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string")
    archive = warc.write_archive(df.repartition(3), tempfile.mkdtemp(prefix="tallyspace-warc-"))
    rows = {r.page_id: r for r in warc.read_captures(archive, df).collect()}
    first: dict = {}
    assert len(rows) == 40
    for page, _, html in pages:
        body = (html or "").encode()
        original = first.setdefault(body, page)
        row = rows[page]
        assert (row.record_type, row.refers_to) == (("response", None) if original == page else ("revisit", original))
        assert row.payload_bytes == len(body)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.payload == (body if original == page else None)
    missing = spark.createDataFrame([(99, "http://example.org/none")], "page_id long, url string")
    assert warc.read_captures(archive, missing).collect() == []
    empty = warc.write_archive(df.limit(0), tempfile.mkdtemp(prefix="tallyspace-warc-"))
    assert warc.read_captures(empty, df).collect() == []


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i} " * (1 + i % 30) for i in range(900)] + ["copy"] * 500 + [None, ""] + ["pair", "pair"]
    rows = sharding.assign_shards(docs(spark, texts), shards=4).collect()
    shards: dict = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert set(shards) == {0, 1, 2, 3} and max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    where = {r.doc_id: r.shard for r in rows}
    assert where[1400] == where[1401] and where[1402] == where[1403]
    assert len({where[i] for i in range(900, 1400)}) == 2  # more than one shard's part of the rows
    assert sharding.assign_shards(docs(spark).limit(0)).collect() == []


def test_every_group_goes_where_it_fits_best():
    """Each choice, heaviest group first, against all dot products worked out one by one."""
    rng = np.random.default_rng(3)
    loads = rng.integers(1, 50, (80, 3)).astype(float)
    chosen, left = sharding.pack(loads, 5), [[1.0] * 3 for _ in range(5)]
    shares = [[5 * x / t for x, t in zip(row, loads.sum(axis=0))] for row in loads]
    for i in sorted(range(80), key=lambda i: -max(shares[i])):
        fits = [sum(a * b for a, b in zip(free, shares[i])) for free in left]
        room = [s for s in range(5) if left[s][0] >= shares[i][0]]
        if room:
            assert chosen[i] in room and fits[chosen[i]] >= max(fits[s] for s in room) - 1e-9
        else:
            assert left[chosen[i]][0] >= max(free[0] for free in left) - 1e-9
        left[chosen[i]] = [a - b for a, b in zip(left[chosen[i]], shares[i])]


def test_licences_are_found_and_inherited(spark):
    files = [
        ("lib/LICENSE", "Permission is hereby granted, free of charge, to any person\nReleased under the MIT License."),
        ("lib/a.py", "x = 1"), ("lib/deep/er/b.py", None), ("lib/deep/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        ("lib/c.py", "# Licensed under the Apache License, Version 2.0\ncode"), ("top.py", ""), ("other/d.py", "a license to walk"),
        ("other/e.py", "word " * 50_000 + "\nSPDX-License-Identifier: MIT"),
    ]
    df = spark.createDataFrame([(*f, "l") for f in files], "path string, text string, license string")
    rows = {r.path: (r.license, r.origin, r.license_path) for r in licenses.scan_licenses(df).collect()}
    assert rows == {
        "lib/LICENSE": ("MIT", "own", "lib/LICENSE"), "lib/a.py": ("MIT", "inherited", "lib/LICENSE"),
        "lib/deep/er/b.py": ("CC-BY-NC-4.0", "inherited", "lib/deep/LICENSE.txt"),
        "lib/deep/LICENSE.txt": ("CC-BY-NC-4.0", "own", "lib/deep/LICENSE.txt"),
        "lib/c.py": ("Apache-2.0", "own", "lib/c.py"), "top.py": (None, None, None), "other/d.py": (None, None, None),
        "other/e.py": ("MIT", "own", "other/e.py"),
    }
    assert licenses.scan_licenses(df.limit(0)).collect() == []


def licences_of(spark, texts):
    """The licence found in each text; the texts are made up for the tests."""
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")
    found = {r.path: r.license for r in licenses.find_notices(files).collect()}
    return [found.get(str(i)) for i in range(len(texts))]


def test_notices_are_found_among_other_words(spark):
    header = [
        "Frobnicator, a tool for made-up tests", "Copyright (C) 2020 Foo Bar", "",
        "This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.", "",
        "This program is distributed in the hope that it will be useful.",
    ]
    texts = [
        "Copyright 2020 Foo. Licensed under the MIT License.",
        "This file is part of Foo and is released under the MIT License, see the folder above for details and thanks",
        "/*\n" + "\n".join(f" * {line}" for line in header) + "\n */\nint x;", "\n".join(f"# {line}" for line in header) + "\nx = 1",
        "Copyright 2020 Foo. A license to walk with the general public, mit Hut.", "mit " * 9,
    ]
    assert licences_of(spark, texts) == ["MIT", "MIT", "GPL-3.0", "GPL-3.0", None, None]


def test_every_notice_is_found_alone(spark):
    names, texts = zip(*license_templates.templates())
    assert licences_of(spark, texts) == list(names)


def test_licence_files_without_a_heading(spark):
    owner = "Copyright (c) 2020, Foo Bar\nAll rights reserved.\n\n"
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n"
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
        "   and/or other materials provided with the distribution.\n\n"
    )
    third = "3. Neither the name of Foo Bar nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n"
    affero = "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\nEveryone is permitted to copy and distribute verbatim copies\nof this license document, but changing it is not allowed.\n"
    assert licences_of(spark, [owner + bsd, owner + bsd + third, owner + isc, affero]) == ["BSD-2-Clause", "BSD-3-Clause", "ISC", "AGPL-3.0"]
