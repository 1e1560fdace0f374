"""Near-duplicate texts by SimHash fingerprints and pigeonhole blocks.

A text's fingerprint has 64 bits; each is the majority vote of that bit over the hashes of all word
shingles. Two fingerprints that differ in at most d bits agree on at least two of d + 2 pieces, so
links are found by joining on every pair of pieces and comparing bits within the blocks. Blocks
that many different fingerprints share are divided again by the same rule on their free bits,
until they are small or nearly all bits are fixed, so no block compares all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.components import connected_components, with_smallest
from tallyspace.llm.storage import free_name, materialize
from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

HASH_SEED = 42
CROWDED = 256
_CHUNK = 1 << 15


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text over its ``width``-word shingles.

    ASCII letters are lower-cased and words are split at ASCII white space. Repeated shingles count
    each time; a text of fewer words is one shingle; a text without words (or null) gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    ones, total = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(digests, _CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, bits)`` of every row of ``docs``; other columns are ignored."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = pa.array([fingerprint(t.as_py(), width) for t in texts], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), bits], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(a, b)``: nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``bits`` and its id ``node``. A pair can occur
    several times.
    """
    spark = prints.sparkSession
    blocks = _blocks(prints, spark.createDataFrame([(m,) for m in _masks(0, max_bits)], "mask long"))
    masks, links = _masks(0, max_bits), None
    while True:
        children = [(m, c) for m in masks for c in _masks(m, max_bits)]
        crowded = None
        if children:
            finer = spark.createDataFrame(children, "mask long, child long")
            # Masks without finer ones leave few bits free; their blocks are compared at any size.
            divisible = blocks.join(F.broadcast(finer), "mask", "left_semi")
            counts = divisible.groupBy("mask", "value").count().where(F.col("count") > CROWDED)
            crowded = materialize(counts.drop("count"), "crowded-blocks")
            if crowded.isEmpty():
                crowded = None
        calm = blocks.join(crowded, ["mask", "value"], "left_anti") if crowded else blocks
        found = _compare(calm, max_bits)
        links = found if links is None else links.union(found)
        if crowded is None:
            return links
        blocks = materialize(
            blocks.join(crowded, ["mask", "value"], "left_semi")
            .join(F.broadcast(finer), "mask")
            .select("bits", "node", F.col("child").alias("mask"), F.expr("bits & child").alias("value")),
            "finer-blocks",
        )
        masks = sorted({c for _, c in children})


def _masks(fixed: int, max_bits: int) -> list[int]:
    """Masks that fix two more of ``max_bits + 2`` pieces of the bits that ``fixed`` leaves free."""
    free = [i for i in range(64) if not fixed >> i & 1]
    count = max_bits + 2
    if len(free) < 2 * count:
        return []
    pieces = [sum(1 << i for i in free[k::count]) for k in range(count)]
    masks = ((fixed & (1 << 64) - 1) | a | b for a, b in combinations(pieces, 2))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _blocks(prints: DataFrame, masks: DataFrame) -> DataFrame:
    values = [row.mask for row in masks.collect()]
    exploded = prints.select("bits", "node", F.explode(F.array(*map(F.lit, values))).alias("mask"))
    return exploded.withColumn("value", F.expr("bits & mask"))


def _compare(blocks: DataFrame, max_bits: int) -> DataFrame:
    left, right = blocks.alias("l"), blocks.alias("r")
    near = F.expr(f"l.bits < r.bits AND bit_count(l.bits ^ r.bits) <= {max_bits}")
    same = (F.col("l.mask") == F.col("r.mask")) & (F.col("l.value") == F.col("r.value"))
    return left.join(right, same & near).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between fingerprints that
    differ in at most ``max_bits`` bits. Null and empty texts have fingerprint 0 and link like any
    other. ``docs`` needs ``doc_id`` and ``text``. Rows may repeat an id or have none; a group in
    which no row has an id has a null ``component_id``. An empty table gives an empty result.
    """
    prints = materialize(with_fingerprints(docs, width), "fingerprints")
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(close_pairs(nodes.select("bits", F.col("bits").alias("node")), max_bits))
    rooted = nodes.join(found.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("root")
    )
    groups = with_smallest(rooted, "root", "first", "component_id").drop("root", "first")
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_copies(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all its columns.

    The row with the smallest ``doc_id`` stays; rows without an id come last, and of rows that repeat
    an id any one can stay.
    """
    row = free_name(docs, "row_number")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), width, max_bits)
    groups = materialize(groups.select(F.col("doc_id").alias(row), "component_id"), "numbered-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.join(rows.select("doc_id", row), row).groupBy("component_id").agg(F.min_by(row, order).alias("kept"))
    copies = groups.join(kept.select(F.col("kept").alias(row)), row, "left_anti").select(row)
    return rows.join(copies, row, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
