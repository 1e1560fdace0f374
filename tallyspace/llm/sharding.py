"""Balanced shards by vector bin packing.

Every group of equal texts is a vector of its bytes, tokens and rows. Groups go, heaviest first, to
the shard whose residual capacity has the highest dot product with that vector. Only groups that
carry a noticeable part of the total are placed one by one; the many light ones are first summed
into hashed bundles, so the placing loop handles a bounded number of vectors at any corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspace.llm.storage import materialize
from tallyspace.sources.tables import read_table

LOADS_PER_SHARD = 512
SLOT_LOT_ROWS = 50_000
_KEY = ["text_hash", "text_crc32", "size"]
_LOADS = ["bytes", "tokens", "rows"]


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``loads`` (items by resources), balancing all resources jointly.

    Only shards with room left for the item's first resource compete while there are any, so that
    resource is even whatever the others are like.
    """
    total = loads.sum(axis=0)
    share = loads / np.where(total > 0, total, 1) * shards
    residual = np.ones((shards, loads.shape[1]))
    chosen = np.zeros(len(loads), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fit = residual @ share[i]
        room = residual[:, 0] >= share[i, 0]
        best = int(np.argmax(np.where(room, fit, -np.inf) if room.any() else residual[:, 0]))
        residual[best] -= share[i]
        chosen[i] = best
    return chosen


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8. Equal texts share a shard, unless they are more than
    one shard's part of the bytes, tokens or rows; then the fewest equal pieces that fit are placed.
    ``slot`` numbers a shard's rows from 0 without gaps. A null text counts as
    an empty one. ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        ),
        "document-sizes",
    )
    groups = materialize(
        rows.groupBy(_KEY).agg(
            F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")
        ),
        "equal-texts",
    )
    placed = _place(groups, shards)
    return _with_slots(placed(rows), shards)


def _place(groups: DataFrame, shards: int):
    """Place groups and bundles; returns a function that adds ``shard`` to the rows."""
    spark, bundles = groups.sparkSession, shards * LOADS_PER_SHARD
    total = groups.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _LOADS)).first()
    parts = [F.col(c) / max(total[c], 1) for c in _LOADS]
    heavy = F.greatest(*parts) * bundles > 1  # at most three groups for each of the bundles
    bundle = F.pmod("text_hash", F.lit(bundles)).cast("int")
    alone = groups.where(heavy).withColumn(
        "pieces", F.ceil(F.greatest(*parts) * shards - 1e-9).cast("int")
    ).orderBy(_KEY).collect()
    light = groups.where(~heavy).groupBy(bundle.alias("bundle")).agg(*(F.sum(c).alias(c) for c in _LOADS))
    light = light.orderBy("bundle").collect()

    pieces = [(g, p) for g in alone for p in range(g.pieces)]
    loads = [[g[c] / g.pieces for c in _LOADS] for g, _ in pieces] + [[b[c] for c in _LOADS] for b in light]
    chosen = pack(np.array(loads, float).reshape(-1, len(_LOADS)), shards).tolist()
    own = spark.createDataFrame(
        [(*(g[k] for k in _KEY), g.pieces, p, s) for (g, p), s in zip(pieces, chosen)],
        "text_hash long, text_crc32 long, size long, pieces int, piece int, own_shard int",
    ).groupBy(*_KEY, "pieces").agg(F.sort_array(F.collect_list(F.struct("piece", "own_shard"))).own_shard.alias("own"))
    shared = spark.createDataFrame(
        [(b.bundle, s) for b, s in zip(light, chosen[len(pieces):])], "bundle int, shared_shard int"
    )

    def add_shard(rows: DataFrame) -> DataFrame:
        piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")
        return (
            rows.join(F.broadcast(own), _KEY, "left")
            .withColumn("bundle", bundle)
            .join(F.broadcast(shared), "bundle", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce(F.get("own", piece), "shared_shard").alias("shard"))
        )

    return add_shard


def _with_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard: hashed lots follow each other, rows in ``doc_id`` order."""
    rows = materialize(rows, "shard-rows")
    lots = 1 + rows.count() // (shards * SLOT_LOT_ROWS)
    rows = rows.withColumn("lot", F.pmod(F.xxhash64("doc_id"), F.lit(lots)))
    sizes = rows.groupBy("shard", "lot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "lot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc_id")) - 1
    return rows.withColumn("within", within).join(first, ["shard", "lot"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes.

    ``law`` names what the shards keep equal; ``grown_shard`` is null, as adding a shard packs anew.
    """
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
