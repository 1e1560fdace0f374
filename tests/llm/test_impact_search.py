"""The impact-ordered search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspace.llm import impact_search
from tallyspace.llm.impact_search import ImpactIndex

ROWS = "vec_id long, vector array<long>, rank string, score string"


def best(rows, k):
    """``(query_id, rank, vec_id, score)`` by comparing every query with every other row."""
    found = []
    for i, (query_id, query) in enumerate(rows):
        if query and None not in query and query_id is not None and query_id % 5 == 0:
            others = [(-sum(a * b for a, b in zip(query, v)), x if x is not None else -1) for j, (x, v) in enumerate(rows)
                      if j != i and v and None not in v and len(v) == len(query)]
            found += [(query_id, r + 1, x if x >= 0 else None, -s) for r, (s, x) in enumerate(sorted(others)[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("cells,lane", [(1 << 19, 1 << 16), (700, 7)])
def test_equals_all_inner_products(spark, monkeypatch, cells, lane):
    monkeypatch.setattr(impact_search, "INDEX_CELLS", cells)  # the second case has many tasks
    monkeypatch.setattr(impact_search, "LANE_QUERIES", lane)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-90, 90, (300, 8)).tolist() + [[1] * 8] * 40 + [[0] * 8] * 3  # ties, copies, zeros
    rows = [(i % 320, v) for i, v in enumerate(vectors)]  # some ids repeat
    rows += [(1000, [3, 4]), (1005, [1, 1]), (1010, [7]), (None, [5] * 8), (1015, None), (1020, []), (1025, [1, None])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)
    found = impact_search.top_matches(table, "vec_id % 5 = 0", k=4)
    assert sorted(map(tuple, found.collect()), key=str) == best(rows, 4)


def test_empty_table(spark):
    found = impact_search.top_matches(spark.createDataFrame([], ROWS), "vec_id % 5 = 0")
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.isEmpty()


@pytest.mark.parametrize("scale", [3, 200, 10**6])
def test_search_stops_early_only_when_the_rest_is_ruled_out(scale):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((3000, 16)) ** 3 * scale).astype(np.int64)  # a few large impacts in each
    index, counts = ImpactIndex(vectors), []
    for i in range(40):
        rows, scores = index.search(vectors[i], 5, skip=i)
        exact = vectors @ vectors[i]
        assert np.array_equal(scores, exact[rows])
        exact[i] = np.iinfo(np.int64).min
        assert set(np.flatnonzero(exact >= np.sort(exact)[-5])) <= set(rows.tolist())
        counts.append(len(rows))
    assert scale == 3 or np.median(counts) < 100
