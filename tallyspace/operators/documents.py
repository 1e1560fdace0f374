"""Documents: one per distinct doc_id of the landed lines.

Lines can be delivered several times. Jobs that need each document's row drop the extra lines; jobs that
only count leave the texts where they are and let the lines of a document count once together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.session import store

_PART_BYTES = 8 << 20
_SMALL_PART_BYTES = 1 << 18  # text for which another task isn't worth it


def distinct_documents(
    doc_lines: DataFrame,
    columns: Sequence[str] = ("doc_id", "body"),
    n_partitions: int | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per document, keeping ``columns`` of one of its copies.

    Lines delivered twice are identical in every column, so removing equal rows leaves one row
    per doc_id. The rows are hash-partitioned by ``id_col`` (over exactly ``n_partitions``
    partitions when given) and equal rows are dropped within each partition by a hash
    aggregation on the row itself: no sort of the texts, one shuffle, and the result stays
    partitioned by doc_id for later per-document grouping. Only the requested columns are read
    and shuffled.
    """
    cols = list(dict.fromkeys([id_col, *columns]))
    df = doc_lines.select(*cols)
    if n_partitions is not None:
        if n_partitions < 1:
            raise ValueError("n_partitions must be at least 1")
        df = df.repartition(n_partitions, id_col)
    else:
        df = df.repartition(id_col)
    return df.distinct()


def even_parts(doc_lines: DataFrame, text_col: str = "body") -> int:
    """The number of partitions that hold about 8 MB of text each, or less while there are idle cores; 2 at least.

    Counting words per document takes some twenty times the memory of the text. With partitions made by
    Spark's own measure, which sees compressed texts, a task's memory would grow with the input.
    """
    size = doc_lines.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    cores = doc_lines.sparkSession.sparkContext.defaultParallelism
    return max(2, math.ceil(size / _PART_BYTES), min(cores, size // _SMALL_PART_BYTES))


def with_copies(doc_lines: DataFrame, columns: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """``columns`` of every line, and ``copies``: how many lines have its doc_id.

    Only ids are shuffled. The few ids that occur more than once are written to a table, whose size tells
    Spark whether to send it to all tasks or to join it by a shuffle.
    """
    repeated = doc_lines.groupBy(id_col).agg(F.count("*").alias("_copies")).where(F.col("_copies") > 1)
    lines = doc_lines.select(*dict.fromkeys([id_col, *columns]))
    return lines.join(store(repeated, "repeated-documents"), id_col, "left").withColumn(
        "copies", F.coalesce("_copies", F.lit(1))
    ).drop("_copies")


def single_lines(doc_lines: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each document's line once, with all columns; only lines that were repeated are shuffled."""
    lines = with_copies(doc_lines, doc_lines.columns, id_col)
    repeated = lines.where("copies > 1").distinct()
    return lines.where("copies = 1").unionByName(repeated).select(*doc_lines.columns)
