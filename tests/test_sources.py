"""Raw text exports read back with their per-file line numbers.

The exported files are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from tallyspace.sources.text_files import read_labeled, read_lines, read_points


def write_files(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="tallyspace-text-")
    for name, content in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(content)
    return folder


def test_lines_are_numbered_within_each_file(spark):
    folder = write_files({"a.txt": "x\n\ny z\n", "b.txt": "only\n"})
    rows = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in read_lines(spark, folder).collect())
    assert rows == [("a.txt", 1, "x"), ("a.txt", 2, ""), ("a.txt", 3, "y z"), ("b.txt", 1, "only")]


def test_line_numbers_across_splits(spark):
    lines = [f"{i} c{i % 3}" for i in range(20000)]
    folder = write_files({"big.txt": "\n".join(lines) + "\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_labeled(spark, folder)
        assert df.rdd.getNumPartitions() > 1
        got = df.select("line_no", "record_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["record_id"]) for r in got) == [(i + 1, i) for i in range(20000)]


def test_points_from_text(spark):
    folder = write_files({"p.csv": "1.5,2\nlat,lon\n3,4,\n"})
    rows = sorted((r["line_no"], r["vec"], r["reason"]) for r in read_points(spark, folder).collect())
    assert rows == [(1, [1.5, 2.0], None), (2, None, "not_number"), (3, [3.0, 4.0], None)]
