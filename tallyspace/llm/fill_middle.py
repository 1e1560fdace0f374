"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

Cuts fall between words, so each document's words have to be counted before its cuts are known. A
rolling hash divides texts into chunks whose ends depend on their content alone; passages that many
documents share give the same chunks, and each is counted once. What is kept of a chunk is its
number of units and characters and whether a word may run on at either end, which is enough to add up
a text's chunks and to find the chunk that a cut falls in. Only that chunk is looked at again.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW = 32  # bytes that decide whether a chunk ends
CHUNK_BYTES = (256, 1024, 8192)  # least, average beyond it, most
CACHE_BYTES = 1 << 25
_SLAB = 1 << 20
_FACTOR = 0x2C1B3C6D
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KINDS = bytes(ord("a" if b in _LETTERS else ".") for b in range(256))
_CONTINUES = bytes(range(0x80, 0xC0))  # later bytes of a character


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; a change in a text only moves the ends near it."""
    least, average, most = CHUNK_BYTES
    ends, last = [], 0
    for start in range(0, max(len(text) - least, 0), _SLAB):
        hashes = np.frombuffer(text, np.uint8, min(_SLAB + WINDOW - 1, len(text) - start), start).astype(np.uint32) + 1
        factor, width = _FACTOR, 1
        while width < WINDOW:  # the hash of a window is that of its halves
            hashes = hashes[:-width] * np.uint32(factor) + hashes[width:]
            factor, width = factor * factor % (1 << 32), 2 * width
        for end in (np.flatnonzero(hashes >> np.uint32(16) < (1 << 16) // average) + start + WINDOW).tolist():
            while end - last > most:
                last += most
                ends.append(last)
            if end - last >= least:
                last = end
                ends.append(last)
    while len(text) - last > most:
        last += most
        ends.append(last)
    return ends if last == len(text) else [*ends, len(text)]


class ChunkCache:
    """Counts of the chunks met so far; the oldest go when the chunks exceed a number of bytes."""

    def __init__(self, room: int = CACHE_BYTES):
        self.room, self.held, self.new, self.old = room, 0, {}, {}

    def summary(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """Units and characters of a chunk, and whether it begins and ends with a letter.

        Looking a chunk up compares all its bytes, so chunks with equal hashes are never mixed up.
        """
        found = self.new.get(chunk) or self.old.get(chunk) or _count(chunk)
        if chunk not in self.new:
            if self.held > self.room // 2:
                self.old, self.new, self.held = self.new, {}, 0
            self.new[chunk] = found
            self.held += len(chunk)
        return found


def _count(chunk: bytes) -> tuple[int, int, bool, bool]:
    kinds = chunk.translate(_KINDS, _CONTINUES)
    opens = kinds.startswith(b"a")
    return kinds.count(b".") + kinds.count(b".a") + opens, len(kinds), opens, chunk[-1:].isalpha()


def cut_text(text: bytes, draws: tuple[int, int], cache: ChunkCache) -> tuple[int, int, int]:
    """A text's number n of units, and the characters before its first and second cut.

    Units are words of the letters A to Z in either case, and every other character. The cuts fall after
    ``draw % (n + 1)`` units.
    """
    chunks, units, chars, joined, open_end = [], [0], [0], [], False
    start = 0
    for end in chunk_ends(text):
        chunks.append(text[start:end])
        count, length, opens, closes = cache.summary(chunks[-1])
        joined.append(open_end and opens)  # a word that began in the chunk before
        units.append(units[-1] + count - joined[-1])
        chars.append(chars[-1] + length)
        start, open_end = end, closes
    cuts = []
    for cut in sorted(draw % (units[-1] + 1) for draw in draws):
        if cut == units[-1]:
            cuts.append(chars[-1])
            continue
        at = bisect_right(units, cut) - 1  # the chunk in which the unit after the cut begins
        letters = np.frombuffer(chunks[at].translate(_KINDS, _CONTINUES), np.uint8) == ord("a")
        begins = np.flatnonzero(~(letters & np.append(joined[at], letters[:-1])))
        cuts.append(chars[at] + int(begins[cut - units[at]]))
    return units[-1], *cuts


_CACHE = ChunkCache()


def _cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()), first.to_pylist(), second.to_pylist())
    found = [cut_text(text.as_py() or b"", draws, _CACHE) for text, *draws in rows]
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "first", "second"])


def move_middles(docs: DataFrame, epoch: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, where
    ``output`` is the text itself: for empty and null texts, texts that hold a marker, and the share that isn't
    moved. ``n`` counts a text's units (see :func:`cut_text`); the lengths are in characters, null for
    ``plain``. ``doc_id`` and ``epoch`` decide a document's cuts and form, so rows that repeat an id are
    cut alike if their texts are equal. Columns named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n", "form", "prefix_chars", "middle_chars", "output")
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    places = F.arrow_udf(_cut_texts, "n long, first long, second long")(text, draw(0), draw(1))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (draw(2) % 100 >= moved_percent), "plain").when(
        draw(3) % 100 < suffix_first_percent, "spm"
    ).otherwise("psm")
    taken = {c.lower() for c in docs.columns}
    cut = "cut"
    while cut in taken:
        cut += "_"
    first, second = F.col(f"{cut}.first").cast("int"), F.col(f"{cut}.second").cast("int")
    prefix, middle = text.substr(F.lit(1), first), text.substr(first + 1, second - first)
    suffix = text.substr(second + 1, F.length(text))
    moved = F.col("form") != "plain"
    return docs.withColumns({cut: places, "form": form}).withColumns({
        "n": F.col(f"{cut}.n"),
        "prefix_chars": F.when(moved, F.col(f"{cut}.first")),
        "middle_chars": F.when(moved, F.col(f"{cut}.second") - F.col(f"{cut}.first")),
        "output": F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text),
    }).drop(cut)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that an output of :func:`move_middles` was made from (an empty one for null)."""
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    front = F.split_part(output, F.lit(MIDDLE), F.lit(1))
    psm = F.concat(F.split_part(F.substr(front, F.lit(len(PREFIX) + 1)), F.lit(SUFFIX), F.lit(1)), middle, F.split_part(front, F.lit(SUFFIX), F.lit(2)))
    spm = F.concat(F.split_part(front, F.lit(PREFIX), F.lit(2)), middle, F.split_part(F.substr(front, F.lit(len(SUFFIX) + 1)), F.lit(PREFIX), F.lit(1)))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form and cuts of every document, with digests of its output and of the text rebuilt from it."""
    moved = move_middles(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
