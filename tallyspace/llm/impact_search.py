"""Exact top-k search by inner product in an impact-ordered index.

Each task holds an index of some of the vectors: per dimension a posting list, sorted by the quantised
size of the component (its impact) and so divided into segments. A query takes the segments in
descending order of what they can add to a score, from all dimensions, and adds them to one accumulator
per vector. The largest error that the segments left out and the quantisation allow is known at any time;
the search stops once it proves that all but a few vectors are outside the top k, and those few are
scored exactly. Dense vectors without a dominant dimension need most segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspace.llm.storage import materialize
from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

INDEX_CELLS = 1 << 19  # components in one task's index
LANE_QUERIES = 1 << 16  # queries that one task answers
_LEVELS = 64
_RESCORED = 64  # one in so many vectors may be left for exact scores


class ImpactIndex:
    """Vectors of whole numbers (one per row) with their posting segments by descending impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors.T)
        self.step = int(size.max(initial=0)) // _LEVELS + 1
        level = (size // self.step).astype(np.uint8)
        self.postings = np.argsort(_LEVELS - level, axis=1, kind="stable").astype(np.int32)
        middle = np.sign(vectors.T) * (level.astype(np.int64) * self.step + self.step // 2)
        self.impact = np.take_along_axis(middle, self.postings, 1)
        # ends[j, l]: how many postings of dimension j have level l or above.
        counts = np.stack([np.bincount(row, minlength=_LEVELS) for row in level])
        self.ends = counts[:, ::-1].cumsum(axis=1)[:, ::-1]

    def search(self, query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the k with the highest inner product, and their exact products.

        All rows that are in the top k, ties included, are returned. ``skip`` is a row to leave out.
        """
        weight, others = np.abs(query), len(self.vectors) - (skip >= 0)
        used = np.flatnonzero(weight)
        score = np.zeros(len(self.vectors), np.int64)
        done, lowest = np.zeros(len(query), np.int64), np.full(len(query), _LEVELS)
        cut = int(weight.max(initial=0)) * _LEVELS * self.step
        possible = np.arange(len(score))
        while k < others and lowest[used].any():
            cut //= 2
            lowest[used] = np.minimum(lowest[used], -(-cut // (weight[used] * self.step)))
            for j in used:
                end = self.ends[j, lowest[j]] if lowest[j] < _LEVELS else 0
                if end > done[j]:
                    score[self.postings[j, done[j] : end]] += query[j] * self.impact[j, done[j] : end]
                    done[j] = end
            error = int((weight * np.maximum(lowest * self.step - 1, self.step // 2)).sum())
            if skip >= 0:
                score[skip] = np.iinfo(np.int64).min // 2
            possible = np.flatnonzero(score >= np.partition(score, -k)[-k] - 2 * error)
            if len(possible) <= max(len(score) // _RESCORED, 4 * k):
                break
        possible = possible[possible != skip]
        return possible, self.vectors[possible] @ query


def top_matches(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of every query.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers; rows for which the condition
    ``is_query`` holds are searched for among all rows but themselves. Ties go to the smaller ``vec_id``
    (none comes first). Vectors that are null, empty or hold a null take no part, and only vectors of equal
    length are compared. Every row is a vector of its own, also when rows repeat an id. Fewer than k
    others give as many rows. Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = vectors.where(whole).select(
        "vec_id", F.col("vector").cast("array<long>").alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")
    )
    rows = materialize(rows.withColumn("node", F.monotonically_increasing_id()), "search-vectors")
    cells, queries = rows.agg(F.sum(F.size("vector")), F.count_if("asks")).first()
    parts, lanes = (cells or 0) // INDEX_CELLS + 1, queries // LANE_QUERIES + 1
    part, lane = F.pmod(F.xxhash64("node"), F.lit(parts)), F.pmod(F.xxhash64("node", F.lit(1)), F.lit(lanes))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = rows.select("*", part.alias("part"), each(lanes).alias("lane")).withColumn("asks", F.lit(False))
    asking = rows.where("asks").select("*", lane.alias("lane"), each(parts).alias("part"))
    tasks = held.unionByName(asking).withColumn("task", (F.col("part") * lanes + F.col("lane")).cast("int"))
    tasks = tasks.repartitionById(parts * lanes, "task").sortWithinPartitions("asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, indexes = [], None
        for batch in filter(len, batches):
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            first = int(np.searchsorted(asks, True))
            held.append(batch.slice(0, first).select(["vec_id", "vector", "node"]))
            if first < len(batch):
                indexes = indexes or _indexes(held)
                yield from _answers(indexes, batch.slice(first), k)

    found = tasks.mapInArrow(run, "query long, query_id long, node long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "node")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of each vector length: the length, the rows' positions and their vectors."""
    vectors = batch.column("vector")
    lengths = np.asarray(pc.list_value_length(vectors))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        flat = pc.list_flatten(vectors.take(pa.array(at)))
        yield int(length), at, np.asarray(flat).reshape(-1, length)


def _indexes(held: list[pa.RecordBatch]) -> dict:
    """Per vector length an index, with the nodes, ids and ranks by id of its rows (sorted by node)."""
    table = pa.Table.from_batches(held).combine_chunks().sort_by("node")
    nodes, ids, found = np.asarray(table.column("node")), table.column("vec_id").combine_chunks(), {}
    for length, at, vectors in _rows(table):
        own = ids.take(pa.array(at))
        place = np.empty(len(at), np.int64)
        place[np.asarray(pc.array_sort_indices(own, null_placement="at_start"))] = np.arange(len(at))
        found[length] = ImpactIndex(vectors), nodes[at], own, place
    return found


def _answers(indexes: dict, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    names = ["query", "query_id", "node", "vec_id", "score"]
    for length, at, vectors in _rows(queries):
        if length not in indexes:
            continue
        index, nodes, ids, place = indexes[length]
        asked = np.asarray(queries.column("node"))[at]
        own = np.minimum(np.searchsorted(nodes, asked), len(nodes) - 1)
        own = np.where(nodes[own] == asked, own, -1)
        which, rows, scores = [], [], []
        for i, (query, skip) in enumerate(zip(vectors, own)):
            row, score = index.search(query, k, skip)
            best = np.lexsort((place[row], -score))[:k]
            which.append(np.full(len(best), at[i])), rows.append(row[best]), scores.append(score[best])
        which, rows, scores = map(np.concatenate, (which, rows, scores))
        asking = queries.take(pa.array(which))
        yield pa.record_batch([
            asking.column("node"), asking.column("vec_id"), pa.array(nodes[rows]),
            ids.take(pa.array(rows)), pa.array(scores),
        ], names)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best matches of every 50th vector among all embeddings, by inner product in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select("vec_id", F.when(finite, whole).alias("vector"))
    return top_matches(vectors, "vec_id % 50 = 0", k)
