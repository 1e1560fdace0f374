"""Day folders with files of even size, even loads, and positions in text files."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tallyspace.operators.partitioning import even_shares, rebalance
from tallyspace.plans import compaction, loads, text_loads
from tests.geometry_helpers import farthest_first

DAY = dt.datetime(2026, 3, 1, 23, 59, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("k", [1, 3, 4])
def test_files_of_a_day_are_even_and_hold_every_line(spark, tmp_path, k):
    """Most lines arrive on one day; some days have fewer lines than files."""
    days = [0] * 20_000 + [1] * 500 + [2, 2] + [9]
    rows = [(i, None if i % 50 == 0 else f"line {i}", DAY + dt.timedelta(days=d)) for i, d in enumerate(days)]
    lines = spark.createDataFrame(rows, "line_id long, line string, arrived_at timestamp").repartition(5)
    report = compaction.compact_lines(lines, "arrived_at", "line_id", str(tmp_path / "out"), k).collect()
    expected = {dt.date(2026, 3, 1 + d): days.count(d) for d in set(days)}
    assert {r.day: r.n_lines for r in report} == expected
    for row in report:
        assert row.n_files <= k and row.max_file_lines <= 1.01 * row.n_lines / k + 10
    written = spark.read.parquet(str(tmp_path / "out")).drop("day")
    assert written.exceptAll(lines).isEmpty() and written.count() == len(rows)


def test_compacting_again_leaves_the_same_lines(spark, sf0001, tmp_path):
    tables = [sorted(compaction.compact_landed_lines(spark, sf0001, table_path=str(tmp_path)).collect()) for _ in range(2)]
    assert tables[0] == tables[1]
    lines = spark.read.parquet(f"{sf0001}/doc_lines.parquet")
    total = sum(r.n_lines for r in tables[0] if r.kind == "documents")
    assert total == lines.select("doc_id").distinct().count()


def test_shares_without_rows(spark):
    assert even_shares(spark.createDataFrame([], "day date, id long"), "day", "id", 4).isEmpty()


def test_loaded_files_have_even_sizes(spark, sf001, tmp_path):
    """One huge input file becomes several files of about the size that the session asks for."""
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        loads.load_points(spark, sf001, str(tmp_path))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    sizes = [os.path.getsize(os.path.join(here, f)) for here, _, files in os.walk(tmp_path) if here.endswith("status=ok")
             for f in files if f.endswith(".parquet")]
    assert len(sizes) > 2 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert rebalance(spark.range(10), 3).rdd.getNumPartitions() == 3


def test_centers_of_point_files_are_named_by_their_lines(spark, tmp_path):
    """Files of several dimensions with invalid lines and ties; one is read in several splits."""
    rng = random.Random(3)
    expected = {}
    for name, dim, n in (("flat", 2, 3000), ("flat", 3, 40), ("line", 1, 5), ("bad", 2, 3)):
        lines = [",".join(str(rng.randint(0, 50)) for _ in range(dim)) if i % 7 and name != "bad" else "x" for i in range(n)]
        folder = tmp_path / f"set_name={name}" / f"dim={dim}"
        folder.mkdir(parents=True)
        (folder / "points.txt").write_text("\n".join(lines) + "\n")
        expected[name, dim] = {i + 1: [float(x) for x in line.split(",")] for i, line in enumerate(lines) if line != "x"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = text_loads.point_file_centers(spark, str(tmp_path), k=4).orderBy("set_name", "dim", "step").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for (name, dim), points in expected.items():
        picks = [r.line_no for r in found if (r.set_name, r.dim) == (name, dim)]
        assert picks == (farthest_first(points, 4, picks[0]) if points else [])
