"""Incremental jobs over landing folders with Structured Streaming.

Every job reads Parquet files as they land in a folder, keeps its progress in a checkpoint
folder, and writes to an output folder whose contents a restart neither loses nor repeats:

* ``word_counts``: documents de-duplicated by doc_id in streaming state (bounded by a
  watermark on landing time), then per-batch word counts written once per batch id;
* ``class_counts``: per-batch class counts and quarantined lines, written once per batch id;
* ``point_load``: parsed points and quarantined lines appended to an exactly-once file sink.
"""

from tallyspace.streaming.jobs import (
    class_counts,
    point_load,
    read_class_counts,
    read_point_load,
    read_word_counts,
    start_class_counts,
    start_point_load,
    start_word_counts,
    word_counts,
)

__all__ = [
    "class_counts",
    "point_load",
    "read_class_counts",
    "read_point_load",
    "read_word_counts",
    "start_class_counts",
    "start_point_load",
    "start_word_counts",
    "word_counts",
]
