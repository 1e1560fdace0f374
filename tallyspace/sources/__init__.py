"""Readers for the landed tables and for raw text exports."""

from tallyspace.sources.tables import (
    doc_lines,
    point_lines,
    point_sets,
    read_table,
    record_lines,
)
from tallyspace.sources.text_files import read_labeled, read_lines, read_points

__all__ = [
    "doc_lines",
    "point_lines",
    "point_sets",
    "read_labeled",
    "read_lines",
    "read_points",
    "read_table",
    "record_lines",
]
