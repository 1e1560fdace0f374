"""SentencePiece encoding and decoding with a unigram model.

A text is split into the pieces whose log scores have the highest sum (Viterbi), found through a
double-array trie. Characters without a piece fall back to the pieces of their bytes. Spaces are part
of pieces, shown there by a marker, so decoding joins the pieces and restores the text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.piece_trie import DoubleArrayTrie
from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_CELLS = 1 << 20
_GROUP_CHARS = 1 << 20
_CACHE_CHARS = 1 << 22


class PieceModel:
    """Pieces with log scores, byte pieces, and the trie that finds them.

    The marker stands for a space only inside pieces; in a text it is a character like any other and
    is encoded by its bytes, so that no text is changed by a round trip.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], normal: list[int]):
        texts = {i: pieces[i].replace(MARKER, " ") for i in normal}
        self.normal = np.array(normal, np.int32)
        self.trie = DoubleArrayTrie([texts[i].encode() for i in normal])
        self.scores = np.array([scores[i] for i in normal], np.float32)
        self.unknown = np.float32(self.scores.min() - _UNKNOWN_PENALTY)
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        self.bytes_of = [texts[i].encode() if i in texts else b"" for i in range(len(pieces))]
        for byte, i in byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        # Texts are cut where no piece can span: before a space, and around line breaks.
        spans = any(" " in t.lstrip(" ") for t in texts.values())
        breaks = any("\n" in t and len(t) > 1 for t in texts.values())
        self.chunk = re.compile(r"[\s\S]+" if spans else r" *[^ ]+| +" if breaks else r"\n| *[^ \n]+| +")
        self.known: dict[str, bytes] = {}
        self.held = 0

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file.

        A model trained by merging pairs has whole numbers for scores, the merges' order. They become
        log probabilities by Zipf's law, the r-th piece having a share of 1/r.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids if i not in special and not model.is_byte(i)]
        scores = [model.get_score(i) for i in ids]
        if all(scores[i] == int(scores[i]) for i in normal):
            shares = {i: 1 / (1 - min(scores[i], 0)) for i in normal}
            total = sum(shares.values())
            scores = [np.log(shares[i] / total) if i in shares else 0.0 for i in ids]
        return cls([model.id_to_piece(i) for i in ids], scores, byte_ids, normal)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text. An empty text has none; others get a space in front."""
        if self.held > _CACHE_CHARS:
            self.known, self.held = {}, 0
        split = [self.chunk.findall(" " + t) if t else [] for t in texts]
        fresh = list(set().union(*split).difference(self.known))
        self.known.update(self._best(fresh))
        self.held += sum(map(len, fresh))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)), np.int32) for c in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode()

    def _best(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        """Best segmentation of each chunk, in groups of similar length."""
        coded = sorted(((c.encode(), c) for c in chunks), key=lambda x: -len(x[0]))
        start = 0
        while start < len(coded):
            end = start + max(1, _CELLS // (len(coded[start][0]) + 1))
            group = coded[start:end]
            ids, counts = self._viterbi([raw for raw, _ in group])
            data, at = ids.tobytes(), 0
            for (_, chunk), count in zip(group, counts.tolist()):
                yield chunk, data[4 * at : 4 * (at + count)]
                at += count
            start = end

    def _viterbi(self, rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in a row, and how many each has; ``rows`` come longest first."""
        lengths = np.array([len(r) for r in rows])
        width = int(lengths[0])
        codes = np.zeros((width + 4, len(rows)), np.int32)  # one line per position; 0 is past the end
        filled = np.arange(width)[:, None] < lengths
        flat = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(-1, width).T
        codes[:width] = np.where(filled, flat.astype(np.int32) + 1, 0)
        first = codes - 1
        char_bytes = np.select([first < 0x80, first < 0xE0, first < 0xF0], [1, 2, 3], 4)
        best = np.full((width + 1, len(rows)), -np.inf, np.float32)
        best[0] = 0
        piece, size = np.full(best.shape, -1, np.int32), np.zeros(best.shape, np.int32)
        for i in range(width):
            live = int(np.searchsorted(-lengths, -i))  # rows longer than i
            at = np.flatnonzero(np.isfinite(best[i, :live]))
            if not len(at):
                continue
            so_far, own = best[i], char_bytes[i]
            alone = np.ones(len(rows), bool)
            state, here, j = np.zeros(len(at), np.int32), at, i
            while len(here):
                state = self.trie.step(state, codes[j, here])
                here, state = here[state >= 0], state[state >= 0]
                j += 1
                value = self.trie.value[state]
                ends = here[value >= 0]
                value = value[value >= 0]
                alone[ends[own[ends] == j - i]] = False
                self._reach(best, piece, size, j, ends, so_far[ends] + self.scores[value], value, j - i)
            alone = at[alone[at]]
            for n in range(1, 5):
                ends = alone[own[alone] == n]
                self._reach(best, piece, size, i + n, ends, so_far[ends] + self.unknown, -1, n)
        return self._trace(codes, lengths, piece, size)

    @staticmethod
    def _reach(best, piece, size, at: int, rows, score, value, length: int) -> None:
        if len(rows):
            better = score > best[at, rows]
            rows = rows[better]
            best[at, rows] = score[better]
            piece[at, rows] = value if np.isscalar(value) else value[better]
            size[at, rows] = length

    def _trace(self, codes, lengths, piece, size) -> tuple[np.ndarray, np.ndarray]:
        row, at, found = np.arange(len(lengths)), lengths.copy(), []
        while len(row):
            value, length = piece[at, row], size[at, row]
            at = at - length
            known = value >= 0
            found.append((row[known], at[known], self.normal[value[known]]))
            for k in range(int(length[~known].max(initial=0))):  # a character without a piece: its bytes
                more = ~known & (length > k)
                found.append((row[more], at[more] + k, self.byte_ids[codes[at[more] + k, row[more]] - 1]))
            row, at = row[at > 0], at[at > 0]
        rows, places, ids = map(np.concatenate, zip(*found))
        order = np.lexsort((places, rows))
        return ids[order], np.bincount(rows, minlength=len(lengths))


_MODELS: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The process's model of a file."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel.load(path)
    return _MODELS[path]


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``lossless``: whether decoding gives the text back.

    Null and empty texts have no ids. ``model`` is a SentencePiece model file that every executor
    can read. Columns named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("token_ids", "lossless")
    schema = docs.selectExpr("*", "cast(array() as array<int>) as token_ids", "true as lossless").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for batch in batches:
            start, held, texts = 0, 0, []
            for i, text in enumerate(batch.column("text")):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= _GROUP_CHARS or i == len(batch) - 1:
                    ids = own.encode(texts)
                    same = pa.array([own.decode(x) == t for x, t in zip(ids, texts)])
                    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    part = batch.slice(start, i + 1 - start)
                    yield pa.record_batch([*part.columns, lists, same], [*batch.schema.names, "token_ids", "lossless"])
                    start, held, texts = i + 1, 0, []

    return docs.mapInArrow(run, schema)


def decode_ids(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with ``text`` decoded from ``token_ids``; null ids give an empty text."""
    ship_package(rows.sparkSession)
    rows = rows.drop("text")
    schema = rows.withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for batch in batches:
            texts = [own.decode(np.array(x.as_py() or [], np.int32)) for x in batch.column("token_ids")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(run, schema)


def default_model() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, each checked by decoding it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, model or default_model()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "lossless"
    )
