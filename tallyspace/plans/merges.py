"""Daily merge jobs: fold each day's landed lines into a persisted table of counts, or of the diameter.

State lives in one append-only log, ``batches``, with one entry per applied day. An entry is
written by a single job and holds, partitioned by ``kind``, the whole count table after that
day (``kind=count``) and, for word counts, the doc_ids the day contributed (``kind=key``). The
finished entry is the commit point of the batch, and the entry of the latest day is the table.

Applying a day that is already in the log does nothing. A crash before a batch entry is
finished leaves no committed state for that day, so the retry starts from the previous day's
table and nothing is counted twice or lost.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.operators.classes import valid_records
from tallyspace.operators.diameter import plane_outline
from tallyspace.operators.documents import distinct_documents
from tallyspace.operators.points import valid_parsed_points
from tallyspace.operators.text import word_count
from tallyspace.plans.settings import output_dir
from tallyspace.plans.words import utc_day
from tallyspace.sources import sinks
from tallyspace.sources.tables import doc_lines, point_lines, record_lines

_OUTLINE = "id long, vec array<double>, n_points long, diameter double"


def _committed(spark: SparkSession, state: str) -> dict[str, str]:
    """Applied days -> folder of their log entry."""
    return sinks.log_entries(spark, f"{state}/batches")


def _rows(spark: SparkSession, state: str, entries: list[str], columns: str) -> DataFrame:
    """Rows of log entries with their ``kind``; an entry without rows of a kind has no folder for it."""
    return sinks.read_entries(spark, f"{state}/batches", entries, f"{columns}, kind string")


def current_counts(spark: SparkSession, state: str, key: str) -> DataFrame:
    """The count table as of the last committed day (empty before the first)."""
    entries = _committed(spark, state)
    if not entries:
        return spark.createDataFrame([], f"{key} string, n long")
    rows = _rows(spark, state, [entries[max(entries)]], f"{key} string, n long")
    return rows.where("kind = 'count'").select(key, "n")


def _upsert(spark: SparkSession, state: str, key: str, delta: DataFrame, day: str,
            doc_ids: DataFrame | None = None) -> str:
    """Merge ``delta`` into the current counts and commit the result (and doc ids) as the day's entry."""
    current = current_counts(spark, state, key)
    # Upsert as a union and one hash aggregation: new keys are inserted, existing ones summed.
    merged = (
        current.select(key, "n").unionByName(delta.select(key, F.col("n").cast("long").alias("n")))
        .groupBy(key)
        .agg(F.sum("n").cast("long").alias("n"))
        .select(F.lit("count").alias("kind"), key, "n", F.lit(None).cast("long").alias("doc_id"))
    )
    if doc_ids is not None:
        merged = merged.unionByName(doc_ids.select(
            F.lit("key").alias("kind"), F.lit(None).cast("string").alias(key),
            F.lit(None).cast("long").alias("n"), "doc_id",
        ))
    path = f"{state.rstrip('/')}/batches"
    existing = sinks.log_entries(spark, path)
    if day in existing:
        return existing[day]
    target = f"{path}/key={day}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").partitionBy("kind").parquet(target)
    return target


def _is_applied(committed: dict[str, str], day: str) -> bool:
    """Whether the day is in the log; days must come in order, as the latest entry is the table."""
    if committed and day not in committed and day < max(committed):
        raise ValueError(f"day {day} comes after {max(committed)} was applied")
    return day in committed


def _state_of(spark: SparkSession, job: str, data_dir: str) -> str:
    """The state folder of a job for one input, so that inputs never share a count table."""
    return f"{output_dir(spark)}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def apply_word_batch(spark: SparkSession, lines: DataFrame, state: str, day: str) -> bool:
    """Apply one day's document lines to the word counts; False when the day was applied."""
    committed = _committed(spark, state)
    if _is_applied(committed, day):
        return False
    docs = distinct_documents(lines)
    if committed:
        seen = _rows(spark, state, list(committed.values()), "doc_id long").where("kind = 'key'").select("doc_id")
        docs = docs.join(seen, "doc_id", "left_anti")
    docs = docs.persist()
    _upsert(spark, state, "word", word_count(docs), day, doc_ids=docs.select("doc_id"))
    docs.unpersist()
    return True


def apply_class_batch(spark: SparkSession, lines: DataFrame, state: str, day: str) -> bool:
    """Apply one day's record lines to the class counts; False when the day was applied."""
    if _is_applied(_committed(spark, state), day):
        return False
    delta = valid_records(lines, keep=()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    _upsert(spark, state, "label", delta, day)
    return True


def apply_point_batch(spark: SparkSession, lines: DataFrame, state: str, day: str) -> bool:
    """Extend the outline of all points so far by one day's lines; False when the day was applied.

    The day's entry holds the outline's corners, the number of points and the diameter (``kind=corner``), or
    one row without a point (``kind=none``) as long as there is none.
    """
    committed = _committed(spark, state)
    if _is_applied(committed, day):
        return False
    points = valid_parsed_points(lines).persist()
    n, known = points.count(), points
    if committed:
        before = _rows(spark, state, [committed[max(committed)]], _OUTLINE)
        n += before.first()["n_points"]
        known = points.union(before.where("kind = 'corner'").select("id", "vec"))
    if n:
        rows = plane_outline(known).select("id", "vec", F.lit(n).alias("n_points"), F.sqrt("sqdist").alias("diameter"), F.lit("corner").alias("kind"))
    else:
        rows = spark.createDataFrame([(None, None, 0, 0.0, "none")], f"{_OUTLINE}, kind string")
    sinks.append_entry(rows, f"{state}/batches", day, partition_by="kind")
    points.unpersist()
    return True


def _days(lines: DataFrame) -> list[str]:
    days = lines.select("_day").distinct().collect()
    return sorted(d["_day"].isoformat() for d in days if d["_day"] is not None)


def _on(day: str):
    return F.col("_day") == F.lit(dt.date.fromisoformat(day))


def word_count_merge(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """``(word, n)`` after applying every landing day of ``doc_lines`` in order."""
    state = state or _state_of(spark, "word_count_merge", data_dir)
    lines = doc_lines(spark, data_dir).select("doc_id", "body", utc_day(F.col("landed_at")).alias("_day"))
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    for day in _days(lines):
        apply_word_batch(spark, lines.filter(_on(day)), state, day)
    lines.unpersist()
    return current_counts(spark, state, "word")


def class_count_merge(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """``(label, n)`` after applying every arrival day of ``record_lines`` in order."""
    state = state or _state_of(spark, "class_count_merge", data_dir)
    lines = record_lines(spark, data_dir).select("line", utc_day(F.col("arrived_at")).alias("_day"))
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    for day in _days(lines):
        apply_class_batch(spark, lines.filter(_on(day)), state, day)
    lines.unpersist()
    return current_counts(spark, state, "label")


def diameter_merge(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """``(day, n_points, diameter)`` of all coordinates that arrived on a day or before it."""
    state = state or _state_of(spark, "diameter_merge", data_dir)
    lines = point_lines(spark, data_dir).select("line_id", "line", utc_day(F.col("arrived_at")).alias("_day"))
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    for day in _days(lines):
        apply_point_batch(spark, lines.filter(_on(day)), state, day)
    lines.unpersist()
    entries = _committed(spark, state)
    if not entries:
        return spark.createDataFrame([], "day date, n_points long, diameter double")
    rows = _rows(spark, state, list(entries.values()), _OUTLINE)
    day = F.regexp_extract("_metadata.file_path", r"/key=(\d{4}-\d{2}-\d{2})-", 1).cast("date")
    return rows.select(day.alias("day"), "n_points", "diameter").distinct()
