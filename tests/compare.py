"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("doc_lines", "record_lines", "point_lines", "point_sets")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(("" if x is None else repr(round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert ``df`` equals the statement's result as a multiset of rows; returns the row count."""
    cols, expected = duck(data_dir, sql)
    got_rows = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, expected {len(exp_rows)}"
    got_rows.sort(key=_key)
    exp_rows.sort(key=_key)
    for g, e in zip(got_rows, exp_rows):
        assert _close(g, e, rel), f"row {g} differs from {e}"
    return len(got_rows)
