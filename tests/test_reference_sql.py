"""Every job with a reference statement returns exactly what the statement returns."""

from __future__ import annotations

import os

import pytest

from tallyspace.plans import classes, classes_sql, loads, merges, points, points_sql, words, words_sql
from tests.compare import assert_same

JOBS = {
    **{name: getattr(words, name, None) or getattr(loads, name, None) or getattr(merges, name)
       for name in words_sql.REFERENCE_SQL},
    **{name: getattr(classes, name, None) or getattr(loads, name, None) or getattr(merges, name)
       for name in classes_sql.REFERENCE_SQL},
    **{name: getattr(points, name, None) or getattr(loads, name) for name in points_sql.REFERENCE_SQL},
}
SQL = {**words_sql.REFERENCE_SQL, **classes_sql.REFERENCE_SQL, **points_sql.REFERENCE_SQL}
SLOW_ON_ODD = set(points_sql.REFERENCE_SQL) | {"word_count_merge", "class_count_merge"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_smallest_tables(spark, data_root, name):
    data = os.path.join(data_root, "sf0.001")
    assert_same(JOBS[name](spark, data), data, SQL[name])


@pytest.mark.parametrize("name", sorted(set(SQL) - SLOW_ON_ODD))
def test_odd_tables(spark, data_root, name):
    data = os.path.join(data_root, "odd")
    if not os.path.isdir(data):
        pytest.skip("no odd tables")
    assert_same(JOBS[name](spark, data), data, SQL[name])
