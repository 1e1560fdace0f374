"""Find and cut benchmark passages in training documents.

A passage is a run of consecutive benchmark words. Each training shard (a bounded run of documents
within a task) is indexed once, and all passages are searched in the index. A word that no benchmark
item has can't be part of an occurrence, so a shard's text is indexed as runs of benchmark words,
leaving out runs shorter than the shortest passage; that changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.phrase_index import PhraseIndex
from tallyspace.llm.storage import free_name, materialize
from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_WORDS = 1 << 21

# Digits, letters in lower case and all characters beyond ASCII make words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, ASCII letters in lower case; null has none."""
    return (text or b"").translate(_FOLD).split()


@dataclass
class Passages:
    """Benchmark items as word ids: distinct windows by length, and the items that have each."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    windows: dict[int, np.ndarray] = field(default_factory=dict)
    items: dict[int, list[tuple[str, ...]]] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> Passages:
        out, found = cls(), {}
        for item, text in rows:
            ids = [out.vocabulary.setdefault(w, len(out.vocabulary) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                owners = found.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set())
                if item is not None:
                    owners.add(item)
        for size, owners in found.items():
            out.windows[size] = np.array(list(owners), np.int64)
            out.items[size] = [tuple(sorted(v)) for v in owners.values()]
        return out


class _Shard:
    """Documents gathered for one index."""

    def __init__(self, passages: Passages):
        self.passages, self.shortest = passages, min(passages.windows, default=0)
        self.lengths: list[int] = []
        self.parts: list[np.ndarray] = [np.zeros(1, np.int64)]
        self.runs: list[tuple[int, int, int]] = []  # position in the shard, document, first word
        self.size = 1

    def add(self, words: list[bytes]) -> None:
        document, lookup = len(self.lengths), self.passages.vocabulary.get
        self.lengths.append(len(words))
        if not self.shortest or len(words) < self.shortest:
            return
        ids = np.fromiter(map(lookup, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids > 0, [False]]).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                self.runs.append((self.size, document, start))
                self.parts += [ids[start:end], np.zeros(1, np.int64)]
                self.size += end - start + 1

    def hits(self) -> tuple[list[list[tuple[int, int]]], list[list[str]]]:
        """Per document: merged word spans ``[first, end)`` inside occurrences, and the items found."""
        spans: list[list[tuple[int, int]]] = [[] for _ in self.lengths]
        items: list[set[str]] = [set() for _ in self.lengths]
        if not self.runs:
            return spans, [[] for _ in items]
        index = PhraseIndex(np.concatenate(self.parts))
        at, document, first = np.array(self.runs, np.int64).T
        change = np.zeros(self.size + 1, np.int64)
        for length, windows in self.passages.windows.items():
            low, high = index.search(windows)
            count = high - low
            which = np.repeat(np.arange(len(windows)), count)
            rows = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
            starts = index.locate(rows)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            where = document[np.searchsorted(at, starts, "right") - 1]
            for doc, phrase in np.unique(np.column_stack([where, which]), axis=0).tolist():
                items[doc].update(self.passages.items[length][phrase])
        inside = np.concatenate([np.cumsum(change) > 0, [False]])
        edges = np.flatnonzero(np.diff(inside.astype(np.int8))) + 1
        for start, end in zip(edges[::2], edges[1::2]):
            run = np.searchsorted(at, start, "right") - 1
            offset = int(first[run] - at[run])
            spans[document[run]].append((int(start) + offset, int(end) + offset))
        return spans, [sorted(x) for x in items]


def _shards(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[tuple[pa.RecordBatch, _Shard]]:
    for batch in batches:
        texts, shard, start = batch.column("text").cast(pa.binary()), _Shard(passages), 0
        for i, text in enumerate(texts):
            shard.add(words_of(text.as_py()))
            if shard.size >= SHARD_WORDS or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), shard
                shard, start = _Shard(passages), i + 1


def passage_blocks(benchmark: DataFrame, window: int = WINDOW) -> list[Broadcast]:
    """The benchmark's windows in blocks of bounded text, each broadcast on its own.

    ``benchmark`` has ``item_id`` and ``text``. Repeated items count once; an item without an id is
    searched but not named.
    """
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    rows = rows.where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(Passages.of([(r.item_id, bytes(r.text)) for r in rows.where(block == i).collect()], window))
        for i in range(blocks)
    ]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` for every row of ``docs``.

    ``spans`` are the merged word ranges (``first``, ``end`` excluded) inside any occurrence of
    ``window`` consecutive words of an item, or of a whole shorter item; ``items`` are the sorted
    ids of the items found. Null and empty texts have no words. ``docs`` needs ``doc_id`` and
    ``text``; rows may repeat an id or have none.
    """
    ship_package(docs.sparkSession)
    blocks = passage_blocks(benchmark, window)
    if len(blocks) == 1:
        return _scan(docs, blocks[0])
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows, "numbered-texts")
    found = _merge_blocks([_scan(rows.select(F.col("row").alias("doc_id"), "text"), block) for block in blocks])
    return rows.select("doc_id", "row").join(found.withColumnRenamed("doc_id", "row"), "row").drop("row")


def _scan(texts: DataFrame, block: Broadcast) -> DataFrame:
    """What ``find_passages`` returns, for one block of passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for rows, shard in _shards(batches, block.value):
            spans, items = shard.hits()
            spans = [[{"first": a, "end": b} for a, b in s] for s in spans]
            columns = [rows.column("doc_id"), pa.array(shard.lengths, pa.int64()), pa.array(spans, kind)]
            columns.append(pa.array(items, pa.list_(pa.string())))
            yield pa.record_batch(columns, ["doc_id", "n_words", "spans", "items"])

    schema = "doc_id long, n_words long, spans array<struct<first:long,end:long>>, items array<string>"
    return texts.select("doc_id", "text").mapInArrow(run, schema)


def _merge_blocks(found: list[DataFrame]) -> DataFrame:
    """One row per document from one row per document and block of passages."""
    union = found[0]
    for more in found[1:]:
        union = union.union(more)
    merge = """aggregate(array_sort(flatten(collect_list(spans))),
        cast(array() as array<struct<first:bigint,end:bigint>>),
        (done, s) -> if(size(done) > 0 and s.first <= try_element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1), array(named_struct(
                'first', try_element_at(done, -1).first, 'end', greatest(try_element_at(done, -1).end, s.end)))),
            concat(done, array(s))))"""
    return union.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.expr(merge).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut from ``text``; all rows and columns stay.

    The characters from the first to the last word of a span give way to a line break. A text
    without a passage, null included, stays as it is.
    """
    ship_package(docs.sparkSession)
    blocks = passage_blocks(benchmark, window)
    if len(blocks) == 1:
        return docs.mapInArrow(_cutter(blocks[0]), docs.schema)
    row = free_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    texts, rounds = rows.select(F.col(row).alias("doc_id"), "text"), []
    while True:  # words that a cut brings together can complete another passage, of any block
        found = _merge_blocks([_scan(texts, block).where("size(spans) > 0") for block in blocks])
        cut = texts.join(found.select("doc_id", "spans"), "doc_id").mapInArrow(_remove_found, "doc_id long, text string")
        texts = materialize(cut, "cut-texts")
        if texts.isEmpty():
            break
        rounds.append(texts.withColumn("round", F.lit(len(rounds))))
    if not rounds:
        return rows.drop(row)
    last = reduce(DataFrame.union, rounds).groupBy(F.col("doc_id").alias(row)).agg(F.max_by("text", "round").alias("cut"))
    last = last.select(row, F.struct("cut").alias(kept := free_name(rows, "kept")))
    text = F.coalesce(F.col(kept)["cut"], "text").alias("text")
    return rows.join(last, row, "left").select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def _remove_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        pairs = zip(rows.column("text"), rows.column("spans"))
        texts = [remove_spans(t.as_py(), [(s["first"], s["end"]) for s in spans.as_py()]) for t, spans in pairs]
        yield pa.record_batch([rows.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def _cutter(block: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shard in _shards(batches, block.value):
            at, found = rows.schema.get_field_index("text"), {}
            spans = {i: s for i, s in enumerate(shard.hits()[0]) if s}
            while spans:  # words that a cut brings together can complete another passage
                found |= {i: remove_spans(found.get(i) or rows.column(at)[i].as_py(), s) for i, s in spans.items()}
                again, places = _Shard(block.value), list(spans)
                for i in places:
                    again.add(words_of(found[i].encode()))
                spans = {i: s for i, s in zip(places, again.hits()[0]) if s}
            columns = rows.columns
            if found:
                texts = [found[i] if i in found else text.as_py() for i, text in enumerate(columns[at])]
                columns[at] = pa.array(texts, columns[at].type)
            yield pa.record_batch(columns, schema=rows.schema)

    return run


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Replace word ranges of a text, given in ascending order, by line breaks."""
    raw = text.encode()
    bounds = [m.span() for m in _WORD.finditer(raw.translate(_FOLD))]
    kept, last = [], 0
    for first, end in spans:
        kept.append(raw[last : bounds[first][0]])
        last = bounds[end - 1][1]
    return b"\n".join([*kept, raw[last:]]).decode()


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark table, and from which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.first)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
