"""Loads from text files of any dimension, and the per-file report."""

from __future__ import annotations

import os
import tempfile

from tallyspace.plans import text_loads


def write(root: str, folder: str, text: str) -> None:
    os.makedirs(f"{root}/{folder}")
    with open(f"{root}/{folder}/part.txt", "w", newline="") as file:
        file.write(text)


def test_points_of_any_dimension(spark):
    root, table = tempfile.mkdtemp(prefix="tallyspace-text-"), tempfile.mkdtemp(prefix="tallyspace-table-")
    write(root, "set_name=a/dim=1", "1\n\n2.5,,\nNaN\n1,2\n")
    write(root, "set_name=b/dim=4", "1, 2,3e1 ,-.5\r\n1,2,3\n1,2,3,x\n1,2,3,1e999\n1,2,30,-0.5\n")
    for _ in range(2):
        rows = sorted(map(tuple, text_loads.load_point_files(spark, root, table).collect()))
        assert rows == [("a", 1, [1.0]), ("a", 1, [2.5]), ("b", 4, [1.0, 2.0, 30.0, -0.5]), ("b", 4, [1.0, 2.0, 30.0, -0.5])]


def test_report_counts_lines_per_kind_and_file(spark):
    root, table = tempfile.mkdtemp(prefix="tallyspace-text-"), tempfile.mkdtemp(prefix="tallyspace-table-")
    write(root, "kind=documents/file_name=in%2Fx.txt", "a\n\nb\rc\n")
    write(root, "kind=records/file_name=in%2Fx.txt", "1 a\nbad\n\n2 b c\n")
    write(root, "kind=points/file_name=y", "1,2\r\n1,2,3\n")
    rows = sorted(map(tuple, text_loads.text_file_report(spark, root, table).collect()))
    assert rows == [("documents", "in/x.txt", 4, 4, 0), ("points", "y", 2, 1, 1), ("records", "in/x.txt", 4, 2, 2)]
