"""Near-duplicate vectors by an exact range join in angular distance.

Sampled pivots split the vectors into cells. By the triangle inequality a vector can only have a
partner in a cell if its angle to that pivot is at most the cell's radius plus the linking angle
(and at most twice the linking angle more than to its own pivot); it is copied to those cells alone,
and each cell is then compared on its own. Large cells are cut into chunks that stay in memory while
the vectors to compare stream past, in several lanes where a cell has very many visitors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.components import connected_components, with_smallest
from tallyspace.llm.storage import materialize
from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

CHUNK_ROWS = 8192
MAX_PIVOTS = 4096
STREAM_ROWS = 1 << 20
_STRIP = 512
_FOUND = "node long, root long, others long"
_SLACK = 1e-4  # single precision finds candidates, double precision decides


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, one of them not zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def range_join(
    vectors: DataFrame, min_cosine: float, chunk_rows: int = CHUNK_ROWS, max_pivots: int = MAX_PIVOTS
) -> DataFrame:
    """``(node, root, others)``: what each compared block of vectors tells of a node with links.

    ``others`` sums the ``copies`` of the nodes it is linked with; ``root`` is the smallest node it
    reaches within the block. Over all blocks every link counts once for each of its ends, and the
    roots connect what the links connect, in a row per node and block instead of one per link.
    ``vectors`` holds usable vectors of one length: a unique ``node``, its ``copies`` and the array
    ``vector``. There is a pivot for every ``chunk_rows`` vectors, up to ``max_pivots``, which every task
    holds in memory; beyond that cells get more chunks.
    """
    spark, reach = vectors.sparkSession, float(np.arccos(min_cosine))
    ship_package(spark)
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("node")).limit(min(max_pivots, total // chunk_rows + 1)).collect()
    if not sample:
        return spark.createDataFrame([], _FOUND)
    pivots = spark.sparkContext.broadcast(_unit(pa.array([r.vector for r in sample], pa.list_(pa.float64()))))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            angles = _angles(_unit(batch.column("vector")), pivots.value)
            cells = pa.array(angles.argmin(axis=1).astype(np.int32))
            yield pa.record_batch([batch.column("node"), cells, pa.array(angles.min(axis=1))], ["node", "cell", "angle"])

    cells = vectors.mapInArrow(nearest, "node long, cell int, angle double")
    known = {r.cell: r for r in cells.groupBy("cell").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect()}
    count = len(sample)
    radius = np.array([known[c].radius if c in known else -np.inf for c in range(count)])
    chunks = np.array([-(-known[c].n // chunk_rows) if c in known else 0 for c in range(count)])

    def homes_and_visits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and which cells it can have links in (of two cells, the later one)."""
        angles = _angles(_unit(batch.column("vector")), pivots.value)
        home, each = angles.argmin(axis=1), np.arange(len(angles))
        own = angles[each, home]
        visits = (angles <= np.minimum(radius, own[:, None] + reach) + reach + 1e-9) & (np.arange(count) > home[:, None])
        visits[each, home] = True
        return home, visits

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visitors = np.zeros(count, np.int64)
        for batch in filter(len, batches):
            visitors += homes_and_visits(batch)[1].sum(axis=0)
        seen = np.flatnonzero(visitors)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(visitors[seen])], ["cell", "visitors"])

    lanes = np.ones(count, np.int64)
    visitors = vectors.select("vector").mapInArrow(count_visits, "cell int, visitors long").groupBy("cell").agg(F.sum("visitors").alias("n"))
    for cell, n in visitors.collect():
        lanes[cell] += n // STREAM_ROWS

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies of each vector: to its own chunk as a resident, and to all it may have links in."""
        for batch in filter(len, batches):
            home, visits = homes_and_visits(batch)
            nodes = batch.column("node").to_numpy()
            mixed = (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            chunk = mixed % chunks[home]
            rows, cells = np.nonzero(visits)
            for part in range(int(chunks.max())):
                # A vector visits the chunks of other cells, and those from its own chunk on at home.
                go = (part < chunks[cells]) & ((cells != home[rows]) | (part >= chunk[rows]))
                yield _copies(batch, rows[go], cells[go], part, mixed[rows[go]] // 97 % lanes[cells[go]], True)
            for lane in range(int(lanes[home].max())):
                stay = np.flatnonzero(lane < lanes[home])
                yield _copies(batch, stay, home[stay], chunk[stay], lane, False)

    schema = "cell int, chunk int, lane int, visits boolean, node long, copies long, vector array<double>"
    routed = vectors.select("node", "copies", F.col("vector").cast("array<double>")).mapInArrow(route, schema)
    tiles = routed.repartition("cell", "chunk", "lane").sortWithinPartitions("cell", "chunk", "lane", "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, resident, settled = None, [], None
        for batch in filter(len, batches):
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "chunk", "lane", "visits")])
            starts = np.flatnonzero(np.any(np.diff(keys, axis=0), axis=1)) + 1
            for start, end in zip([0, *starts], [*starts, len(keys)]):
                part, key = batch.slice(start, end - start), tuple(keys[start, :3])
                rows = _unit(part.column("vector")), part.column("node").to_numpy(), part.column("copies").to_numpy()
                if key != tile:
                    tile, resident, settled = key, [], None
                if not keys[start, 3]:
                    resident.append(rows)
                elif resident:
                    settled = settled or tuple(map(np.concatenate, zip(*resident)))
                    yield from _matches(settled, rows, min_cosine)

    return tiles.mapInArrow(compare, _FOUND)


def _copies(batch, rows, cell, chunk, lane, visits: bool) -> pa.RecordBatch:
    full = lambda v, kind: pa.array(np.broadcast_to(v, len(rows)).astype(kind))
    taken = batch.take(pa.array(rows))
    columns = [full(cell, np.int32), full(chunk, np.int32), full(lane, np.int32), full(visits, bool)]
    names = ["node", "copies", "vector"]
    return pa.record_batch([*columns, *(taken.column(n) for n in names)], ["cell", "chunk", "lane", "visits", *names])


def _matches(resident: tuple, visiting: tuple, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between a chunk's vectors and some that visit it, summed up per node.

    A chunk's own vectors visit it too; of each such pair only one order counts.
    """
    (whole, ids, copies), (units, nodes, weights) = resident, visiting
    single = whole.astype(np.float32)
    order = np.argsort(ids)
    own = order[np.minimum(np.searchsorted(ids, nodes, sorter=order), len(ids) - 1)]
    own = np.where(ids[own] == nodes, own, -1)
    for start in range(0, len(nodes), _STRIP):
        strip = slice(start, start + _STRIP)
        cosine = units[strip].astype(np.float32) @ single.T
        i, j = np.nonzero(cosine >= min_cosine - _SLACK)
        sure = cosine[i, j] >= min_cosine + _SLACK
        i += start
        for part in np.array_split(np.flatnonzero(~sure), np.count_nonzero(~sure) // 50_000 + 1):
            sure[part] = np.einsum("ij,ij->i", units[i[part]], whole[j[part]]) >= min_cosine
        keep = sure & ((own[i] < 0) | (own[i] < j))
        i, j = i[keep], j[keep]
        if len(i):
            ends = np.concatenate([nodes[i], ids[j]])
            known, place = np.unique(ends, return_inverse=True)
            left, right = place[: len(i)], place[len(i) :]
            others = np.bincount(left, copies[j], len(known)) + np.bincount(right, weights[i], len(known))
            roots = known[_roots(left, right, len(known))]
            yield pa.record_batch([pa.array(known), pa.array(roots), pa.array(others.astype(np.int64))], ["node", "root", "others"])


def _roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The smallest index that each index reaches over the links ``left[k]`` to ``right[k]``."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, new[left])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine`` in double
    precision; ``component_id`` is the smallest ``vec_id`` reachable over links. Vectors that are
    null, empty or zero, or hold a null or non-finite component, and vectors of different lengths
    have no links. ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Equal
    vectors are joined as one, and count as many. Every row is a vector of its own, also when rows
    repeat an id or have none; a group in which no row has an id has a null ``component_id``.
    """
    fine = usable("embedding")
    keys = [F.when(fine, F.xxhash64("embedding")), F.when(fine, F.xxhash64(F.lit(1), "embedding"))]
    rows = vectors.select("vec_id", keys[0].alias("h1"), keys[1].alias("h2"), F.size("embedding").alias("length"), "embedding")
    groups = rows.where("h1 is not null").groupBy("h1", "h2", "length").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector")
    )
    groups = materialize(groups.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = None
    for (length,) in groups.select("length").distinct().orderBy("length").collect():
        found = range_join(groups.where(F.col("length") == length).select("node", "copies", "vector"), min_cosine)
        links = found if links is None else links.union(found)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = materialize(links, "vector-links")
    linked = links.groupBy("node").agg(F.sum("others").alias("others"))
    known = (
        groups.join(linked, "node", "left").join(connected_components(links, "node", "root"), "node", "left")
        .select(
            "h1", "h2", "first", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("root"),
        )
    )
    known = with_smallest(known, "root", "first", "component_id").drop("root", "first")
    return rows.join(known, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table; ``kept`` marks one vector of each."""
    found = near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
