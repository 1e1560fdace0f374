"""Streaming word counts, class counts and point loading (see the package docstring)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspace.operators.classes import parse_records
from tallyspace.operators.documents import distinct_documents
from tallyspace.operators.points import parse_points
from tallyspace.operators.text import words
from tallyspace.sources import sinks

DOC_LINES_SCHEMA = (
    "doc_id long, file_name string, line_no long, body string, written_at timestamp, landed_at timestamp"
)
RECORD_LINES_SCHEMA = "line_id long, file_name string, line_no long, line string, arrived_at timestamp"
POINT_LINES_SCHEMA = "line_id long, file_name string, line_no long, line string, arrived_at timestamp"


def _source(spark: SparkSession, folder: str, schema: str, glob: str | None, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    # landing folders usually hold one sub-folder per delivery
    reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# ---- word counts ---------------------------------------------------------------------------

def start_word_counts(
    spark: SparkSession, source: str, checkpoint: str, output: str, glob: str | None = None,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming word count over landing files of ``doc_lines`` rows.

    A doc_id seen before adds nothing, however much later it comes again: each micro-batch leaves
    out the ids of earlier ones and writes its own ids and word counts once, in one entry under its
    batch id. A batch that runs again after a failure finds its entry and writes nothing.
    """
    lines = _source(spark, source, DOC_LINES_SCHEMA, glob, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        entries = sinks.log_entries(spark, f"{output}/deltas")
        if str(batch_id) in entries:
            return
        docs = distinct_documents(batch)
        if entries:
            docs = docs.join(_entry_rows(spark, f"{output}/deltas", entries).where("kind = 'key'").select("doc_id"), "doc_id", "left_anti")
        docs = docs.persist()
        counts = words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        rows = counts.selectExpr("'count' as kind", "word", "n", "cast(null as long) as doc_id").union(
            docs.selectExpr("'key' as kind", "cast(null as string) as word", "cast(null as long) as n", "doc_id")
        )
        sinks.append_entry(rows, f"{output}/deltas", str(batch_id), partition_by="kind")
        docs.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _entry_rows(spark: SparkSession, log: str, entries: dict[str, str]) -> DataFrame:
    """Rows of all entries: word counts (``count``) and the ids of counted documents (``key``)."""
    return sinks.read_entries(spark, log, list(entries.values()), "word string, n long, doc_id long, kind string")


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(word, n)``: the counts so far, summed over the committed batches."""
    entries = sinks.log_entries(spark, f"{output}/deltas")
    if not entries:
        return spark.createDataFrame([], "word string, n long")
    counts = _entry_rows(spark, f"{output}/deltas", entries).where("kind = 'count'")
    return counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def word_counts(spark: SparkSession, source: str, checkpoint: str, output: str, **options) -> DataFrame:
    """Process everything that has landed, then return ``(word, n)``."""
    start_word_counts(spark, source, checkpoint, output, available_now=True, **options).awaitTermination()
    return read_word_counts(spark, output)


# ---- class counts --------------------------------------------------------------------------

def start_class_counts(
    spark: SparkSession, source: str, checkpoint: str, output: str, glob: str | None = None,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming class count over landing files of ``record_lines`` rows.

    Each micro-batch writes its class counts and its invalid lines (with the reason) once under
    its batch id; a batch re-run after a failure finds its entries and writes nothing.
    """
    lines = _source(spark, source, RECORD_LINES_SCHEMA, glob, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, keep=("line_id", "arrived_at")).persist()
        bad = parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason", "arrived_at")
        sinks.append_entry(bad, f"{output}/quarantine", str(batch_id))
        counts = parsed.filter(F.col("reason").isNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        sinks.append_entry(counts, f"{output}/deltas", str(batch_id))
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_class_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(label, n)``: the counts so far, summed over the committed batches."""
    entries = sinks.log_entries(spark, f"{output}/deltas")
    if not entries:
        return spark.createDataFrame([], "label string, n long")
    return spark.read.parquet(*entries.values()).groupBy("label").agg(F.sum("n").cast("long").alias("n"))


def class_counts(spark: SparkSession, source: str, checkpoint: str, output: str, **options) -> DataFrame:
    """Process everything that has landed, then return ``(label, n)``."""
    start_class_counts(spark, source, checkpoint, output, available_now=True, **options).awaitTermination()
    return read_class_counts(spark, output)


# ---- point loading -------------------------------------------------------------------------

def start_point_load(
    spark: SparkSession, source: str, checkpoint: str, output: str, glob: str | None = None,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start parsing landing files of ``point_lines`` rows into a points table.

    Valid and quarantined lines go to one file sink partitioned by ``status``; the sink's commit
    log makes every line appear at most once however often the job is restarted.
    """
    lines = _source(spark, source, POINT_LINES_SCHEMA, glob, files_per_batch)
    parsed = parse_points(lines, keep=("line_id", "arrived_at")).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantine"))
    )
    writer = (
        parsed.writeStream.format("parquet").partitionBy("status")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_point_load(spark: SparkSession, output: str, status: str = "ok") -> DataFrame:
    """Rows of the streamed points table (``ok``) or of its quarantine."""
    columns = "line_id long, arrived_at timestamp, line string, vec array<double>, reason string, status string"
    rows = spark.read.schema(columns).parquet(output).filter(F.col("status") == F.lit(status))
    if status == "ok":
        return rows.select("line_id", "vec", "arrived_at")
    return rows.select("line_id", "line", "reason", "arrived_at")


def point_load(spark: SparkSession, source: str, checkpoint: str, output: str, **options) -> DataFrame:
    """Process everything that has landed, then return ``(line_id, vec, arrived_at)``."""
    start_point_load(spark, source, checkpoint, output, available_now=True, **options).awaitTermination()
    return read_point_load(spark, output)
