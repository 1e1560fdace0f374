"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ``doc_id`` order, each closed by an end id, and their ids are laid end to
end into sequences of fixed length. A file is an Arrow IPC file whose record batches hold, per
sequence, fixed-size lists: the ids, a mask of real positions and a mask of document ends. Being
uncompressed and of equal length, any sequence is one slice of a memory-mapped file.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspace.llm.storage import materialize, new_file, open_for_read, open_for_write
from tallyspace.session import scratch_path, ship_package
from tallyspace.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0
_BATCH_SEQUENCES = 256
_GROUP_CHARS = 1 << 22
_CACHE_CHARS = 1 << 23

# The characters that regular expressions of the tokenizers library call white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin letters up to the next character that is neither letter nor digit, else all up to white space.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_CHUNK = re.compile(rf"[{_SPACE}]*[{_LETTERS}]++(?!\w)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PLAIN = re.compile(rf" ?[^{_SPACE}]+")


class _Numbers(dict):
    """Numbers new keys in the order they come."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encode texts with a tokenizer file, remembering the ids of recurring chunks.

    A byte-level tokenizer never joins a character with white space after it, nor a letter with
    punctuation after it, so the ids of a text are those of its chunks in a row. New chunks are
    encoded as the lines of one text. Any other tokenizer gets whole texts, and so does every text that
    holds a token added to the vocabulary, such as an end-of-text mark: it becomes that token's id.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        spec = json.loads(self.tokenizer.to_str())
        splits = spec.get("pre_tokenizer") or {}
        self.chunked = (
            splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
            and not splits.get("add_prefix_space") and not spec.get("normalizer")
        )
        added = [token["content"] for token in spec.get("added_tokens", [])]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.chunked = self.chunked and not any("\n" in token for token in added)
        if self.chunked and spec["model"].pop("type") == "BPE":  # its own cache only costs time here
            merges = [tuple(pair) for pair in spec["model"].pop("merges")]
            options = {k: v for k, v in spec["model"].items() if v is not None}
            self.tokenizer.model = models.BPE(merges=merges, cache_capacity=0, **options)
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.held = _Numbers(), 0
        self.ids, self.ends = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.chunked:
            return self._whole(texts)
        marked = [i for i, text in enumerate(texts) if self.added and self.added.search(text)]
        if marked:
            found = dict(zip(marked, self._whole([texts[i] for i in marked])))
            rest = [text for i, text in enumerate(texts) if i not in found]
            plain = iter(self.encode(rest) if rest else [])
            return [found[i] if i in found else next(plain) for i in range(len(texts))]
        if self.held > _CACHE_CHARS:
            self._forget()
        known, split = len(self.numbers), []
        for text in texts:
            chunks = _CHUNK.findall(text)
            split.append(np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks)))
        self._learn(list(islice(self.numbers, known, None)))
        numbers = np.concatenate(split)
        first, sizes = self.ends[numbers], np.diff(self.ends)[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum([len(s) for s in split])[:-1]])

    def _learn(self, chunks: list[str]) -> None:
        """Append the ids of new chunks. A line break between two plain chunks is an id of its own."""
        plain = np.array([bool(_PLAIN.fullmatch(c)) for c in chunks], bool)
        found: list[np.ndarray] = [self.ids[:0]] * len(chunks)
        if plain.any():
            places = np.flatnonzero(plain).tolist()
            ids, line_break = self._whole(["\n".join(chunks[i] for i in places), "\n"])
            breaks = np.flatnonzero(ids == line_break[0]).tolist()
            for i, start, end in zip(places, [0, *(b + 1 for b in breaks)], [*breaks, len(ids)]):
                found[i] = ids[start:end]
        places = np.flatnonzero(~plain).tolist()
        for i, ids in zip(places, self._whole([chunks[i] for i in places])):
            found[i] = ids
        self.ids = np.concatenate([self.ids, *found])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(f) for f in found], dtype=np.int64))
        self.held += sum(map(len, chunks))

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(e.ids, self.dtype) for e in found]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder of a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Documents in order, a bounded number of characters at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc)
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= _GROUP_CHARS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, length: int, dtype):
        self.length, self.dtype = length, np.dtype(dtype)
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(dtype), length),
            "mask": pa.list_(pa.bool_(), length),
            "ends": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
        })
        self.sink = open_for_write(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.ids, self.ends, self.docs = bytearray(), [], []
        self.written = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.ids += ids
        self.ends.append(len(self.ids) // self.dtype.itemsize - 1)
        self.docs.append(doc_id)
        while len(self.ids) >= _BATCH_SEQUENCES * self.length * self.dtype.itemsize:
            self._write(_BATCH_SEQUENCES)

    def _write(self, sequences: int) -> None:
        room = sequences * self.length
        ids = np.zeros(room, self.dtype)
        real = min(room, len(self.ids) // self.dtype.itemsize)
        ids[:real] = np.frombuffer(bytes(self.ids[: real * self.dtype.itemsize]), self.dtype)
        ends = np.array(self.ends, np.int64)
        done = int(np.searchsorted(ends, room))
        flags = np.zeros(room, bool)
        flags[ends[:done]] = True
        counts = np.bincount(ends[:done] // self.length, minlength=sequences)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        fixed = [ids, np.arange(room) < real, flags]
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in fixed]
        columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.docs[:done], pa.int64())))
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        del self.ids[: real * self.dtype.itemsize]
        self.ends, self.docs = (ends[done:] - room).tolist(), self.docs[done:]

    def close(self) -> None:
        rest = len(self.ids) // self.dtype.itemsize
        if rest:
            self._write(-(-rest // self.length))
        self.file.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Write all documents' ids below ``folder``; returns ``(path, first_doc_id, n_docs, n_tokens)``.

    One file per range of ``doc_id``, and one row per file. ``docs`` needs ``doc_id`` (unique) and
    ``text``; a null text is an empty one and holds only the end id. ``tokenizer`` is a tokenizer
    file that every executor can read.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, first, count, tokens = None, None, 0, 0
        own = encoder(tokenizer)
        end = np.array([end_id], own.dtype).tobytes()
        for ids, texts in _groups(batches):
            if writer is None:
                path, first = new_file(folder, ".arrow"), ids[0]
                writer = _SequenceWriter(path, length, own.dtype)
            for doc, encoded in zip(ids, own.encode(texts)):
                writer.add(doc, encoded.tobytes() + end)
                tokens += len(encoded) + 1
            count += len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "first_doc_id": [first], "n_docs": [count], "n_tokens": [tokens]}
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "path string, first_doc_id long, n_docs long, n_tokens long")
    return materialize(files, "token-files")


def read_sequence(path: str, index: int) -> dict[str, np.ndarray]:
    """One sequence of a file, by its number: views of ``ids``, ``mask`` and ``ends``."""
    with pa.ipc.open_file(open_for_read(path)) as file:
        batch, row = file.get_batch(index // _BATCH_SEQUENCES), index % _BATCH_SEQUENCES
        return {k: batch.column(k)[row].values.to_numpy(zero_copy_only=False) for k in ("ids", "mask", "ends")}


def iter_documents(path: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(doc_id, parts)`` of every document of a file, in order; its ids are the parts in a row."""
    parts: list[np.ndarray] = []
    with pa.ipc.open_file(open_for_read(path)) as file:
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            ids = batch.column("ids").values.to_numpy()
            ends = np.flatnonzero(batch.column("ends").values.to_numpy(zero_copy_only=False))
            real = np.count_nonzero(batch.column("mask").values.to_numpy(zero_copy_only=False))
            start = 0
            for doc, end in zip(batch.column("doc_ids").values.to_pylist(), ends.tolist()):
                yield doc, [*parts, ids[start : end + 1]]
                parts, start = [], end + 1
            if start < real:
                parts.append(ids[start:real])


def document_spans(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned checksum of
    its ids as little-endian 32-bit integers.
    """
    spark, start, listed = files.sparkSession, 0, []
    for row in files.orderBy("first_doc_id").collect():  # one row per file
        listed.append((row.path, start))
        start += row.n_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc, parts in iter_documents(path):
                    crc = 0
                    for part in parts:
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                    n = sum(map(len, parts))
                    rows.append((doc, start, n, crc))
                    start += n
                    if len(rows) == 10_000:
                        yield _span_batch(rows)
                        rows = []
                if rows:
                    yield _span_batch(rows)

    table = spark.createDataFrame(listed, "path string, start long")
    spread = table.repartition(max(1, len(listed)), "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _span_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole documents table as token files and list every document's place in them.

    ``tokenizer`` defaults to the byte-level vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    return document_spans(write_token_files(docs, scratch_path(spark, "tokens"), tokenizer))
