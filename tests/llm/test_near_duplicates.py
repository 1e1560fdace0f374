"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from tallyspace.llm import components, metric_join, simhash

DOCS = "doc_id long, text string, bits string, component string"


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_hubs_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (2, 3), (200, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = smallest_reachable({x for link in links for x in link}, links)
    assert {r.node: r.component for r in found} | {0: 0, 100: 100, 200: 200} == expected


def test_links_of_a_hub_are_split_over_tasks(spark, monkeypatch):
    """A node in the middle of all others has as many smaller as larger neighbours."""
    small = {
        "autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    plans = []

    def watch(df, name, write=components.materialize):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df.repartition(8), name)

    monkeypatch.setattr(components, "materialize", watch)
    for key, value in small.items():
        spark.conf.set(f"spark.sql.{key}", value)
    try:
        links = spark.range(0, 20_001, 1, 8).selectExpr("10000L as a", "id as b")
        found = components.connected_components(links)
        assert found.count() == 20_000 and found.where("component != 0").isEmpty()
    finally:
        for key in small:
            spark.conf.unset(f"spark.sql.{key}")
    final = plans[1].split("Initial Plan")[0]
    assert final.count("SortMergeJoin(skew=true)") == 2


def test_fingerprint_is_a_majority_of_shingle_bits():
    text = "The  cat\tsat on THE mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % (1 << 64) == bits
    assert simhash.fingerprint(b"One two") % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_shingle_hash_equals_the_engine_function(spark):
    text = "a shingle of words that is longer than thirty-two bytes é"
    assert spark.sql(f"select xxhash64('{text}')").first()[0] % (1 << 64) == xxhash.xxh64_intdigest(text, 42)


@pytest.mark.parametrize(("crowded", "uneven"), [(2, False), (256, False), (2, True)])
def test_pairs_within_two_bits(spark, monkeypatch, crowded, uneven):
    monkeypatch.setattr(simhash, "CROWDED", crowded)  # 2: every shared block is divided again
    if uneven:  # blocks that fix the lowest bit can't be divided, the others can
        masks = simhash._masks
        monkeypatch.setattr(simhash, "_masks", lambda fixed, bits: [] if fixed & 1 else masks(fixed, bits))
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 1 << 62, 6)]
    prints = list(dict.fromkeys(b ^ sum(1 << int(i) for i in rng.integers(0, 63, rng.integers(0, 3))) for b in base for _ in range(25)))
    df = spark.createDataFrame([(b, i) for i, b in enumerate(prints)], "bits long, node long")
    found = {tuple(sorted(r)) for r in simhash.close_pairs(df).collect()}
    expected = {(i, j) for j, b in enumerate(prints) for i, a in enumerate(prints[:j]) if (a ^ b).bit_count() <= 2}
    assert found == expected


def test_odd_texts_have_a_group(spark):
    long = "word " * 70_000
    rows = [(5, None), (3, ""), (9, " \t"), (4, "a b c d e"), (2, "A b  c d e"), (8, long), (7, long)]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert len(found) == 7
    assert found[5] == found[3] == found[9] == ("0" * 16, 3)
    assert found[4] == found[2] and found[4][1] == 2 and found[8][1] == 7
    assert simhash.near_duplicates(df.limit(0)).collect() == []


def vectors(seed: int) -> list[list[float] | None]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + rng.normal(size=8) * 0.35).tolist() for i in range(180)]
    rows += [rows[0]] * 9 + [[2 * x for x in rows[1]], None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 0.0], [], [3.0, 0.0]]
    return rows


@pytest.mark.parametrize(("chunk_rows", "max_pivots", "stream_rows"), [(16, 4096, 1 << 20), (16, 3, 30), (8192, 4096, 1 << 20)])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, chunk_rows, max_pivots, stream_rows):
    monkeypatch.setattr(metric_join.range_join, "__defaults__", (chunk_rows, max_pivots))
    monkeypatch.setattr(metric_join, "STREAM_ROWS", stream_rows)
    rows = vectors(1)
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, n int")
    fine = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(rows)
            if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(i, j) for i in fine for j in fine if i < j and len(fine[i]) == len(fine[j]) and fine[i] @ fine[j] >= 0.9]
    root = smallest_reachable(range(len(rows)), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    found = metric_join.near_duplicates(df).collect()
    assert len(links) > 200
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, degree[i], root[i]) for i in range(len(rows))}


def test_vectors_without_any_usable_row(spark):
    df = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, metric_join.near_duplicates(df).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert metric_join.near_duplicates(df.limit(0)).collect() == []
