"""Intermediate tables and binary files in the folder that all executors share.

Tables that later steps read several times are written once under the session's checkpoint folder,
so losing an executor never loses them. Binary files (archives, token files) are written by tasks
under names no other attempt uses; a file counts only once the table that lists it is written, so a
repeated or speculative attempt leaves at most an unlisted file behind.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tallyspace.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return a frame that reads it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def new_file(folder: str, suffix: str) -> str:
    """A file name in ``folder`` that no other task attempt uses."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def open_for_write(path: str):
    """Open ``path`` (any URI that Arrow's file systems know) for writing; folders are made."""
    system, local = fs.FileSystem.from_uri(_uri(path))
    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(local, compression=None)


def open_for_read(path: str):
    """Open ``path`` for random access; a file of a mounted disk is mapped into memory."""
    system, local = fs.FileSystem.from_uri(_uri(path))
    return pa.memory_map(local) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(local)


def _uri(path: str) -> str:
    """Hadoop writes local URIs as ``file:/x``; Arrow wants ``file:///x``."""
    return "file:///" + path[5:].lstrip("/") if path.startswith("file:") else path
