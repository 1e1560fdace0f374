"""Web archives with a two-level capture index.

Tasks write pages as compressed WARC records and list every capture under its sort key: the URL with
its host reversed, so a domain's pages are neighbours. The sorted keys go into compressed blocks;
a sparse directory keeps the first key of every block. A lookup finds its index file and block by
binary search, unpacks that block alone and reads the record's byte range from the archive.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.storage import materialize, new_file, open_for_read, open_for_write
from tallyspace.session import scratch_path, ship_package
from tallyspace.sources.tables import read_table

BLOCK_LINES = 3000
LOOKUP_ROWS = 1000
TASK_CAPTURES = 5000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: str, page_id: str) -> Column:
    """Sort key of a capture: ``com,example,www)/path`` and the zero-padded page id.

    Scheme, port, user and fragment are left out; white space is escaped. A null URL sorts first. A
    null id shows as a dash.
    """
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"\s", "%20")
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(clean, parts, 1)), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(clean, parts, 2), F.lit(" "), F.lpad(F.coalesce(F.col(page_id).cast("string"), F.lit("-")), 20, "0"))


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str) -> int | None:
    return int(urn[10:-1]) if urn[10:-1] else None


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_page_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {'%20'.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_page_urn(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one unpacked record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Archive:
    """A written archive: ``index`` holds one row per index file, in key order."""

    index: list[tuple[str, str, str]]  # first key, index file, directory file


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> Archive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and index them.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest
    ``page_id`` becomes the response and the others revisit it. A null ``html`` is an empty payload.
    Rows that repeat a ``page_id`` each get a record; pages without an id are always responses.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    firsts = shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = materialize(firsts, "repeated-payloads")
    marked = pages.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"),
        capture_key("url", "page_id").alias("key"),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sink, offset = new_file(folder, ".warc.gz"), None, 0
        for batch in filter(len, batches):
            sink = sink or open_for_write(path)
            offsets, lengths = [], []
            for page, url, body, digest, refers, _ in zip(*(batch.column(c) for c in batch.schema.names)):
                digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                raw = _record(page.as_py(), url.as_py(), body.as_py(), digest, refers.as_py(), date)
                packed = _gzip(raw)
                sink.write(packed)
                offsets.append(offset)
                lengths.append(len(packed))
                offset += len(packed)
            yield pa.record_batch(
                [batch.column("key"), pa.array([path] * len(batch)), pa.array(offsets), pa.array(lengths)],
                ["key", "path", "offset", "length"],
            )
        if sink:
            sink.close()

    captures = materialize(marked.mapInArrow(write, "key string, path string, offset long, length long"), "captures")
    return Archive(_write_index(captures, folder))


def _gzip(raw: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def _write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Sorted keys in compressed blocks, and the first key of each block in a directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, lines, directory, sink, offset = new_file(folder, ".cdx.gz"), [], [], None, 0

        def flush() -> int:
            packed = _gzip("\n".join(lines).encode())
            sink.write(packed)
            directory.append(f"{lines[0].split(chr(9))[0]}\t{offset}\t{len(packed)}")
            lines.clear()
            return len(packed)

        for batch in filter(len, batches):
            sink = sink or open_for_write(path)
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "path", "offset", "length"))):
                lines.append("\t".join(map(str, row)))
                if len(lines) == BLOCK_LINES:
                    offset += flush()
        if sink:
            if lines:
                flush()
            sink.close()
            blocks = new_file(folder, ".idx.gz")
            with open_for_write(blocks) as out:
                out.write(_gzip("\n".join(directory).encode()))
            yield pa.RecordBatch.from_pydict({"first": [directory[0].split("\t")[0]], "path": [path], "blocks": [blocks]})

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    files = materialize(ordered.mapInArrow(write, "first string, path string, blocks string"), "index-files")
    return sorted(map(tuple, files.collect()))


class _IndexFile:
    """Binary search in one index file; the block read last stays unpacked."""

    def __init__(self, path: str, blocks: str):
        with open_for_read(blocks) as file:
            rows = [line.split("\t") for line in zlib.decompress(file.read(), 31).decode().split("\n")]
        self.firsts, self.ranges = [r[0] for r in rows], [(int(r[1]), int(r[2])) for r in rows]
        self.file, self.open_block, self.lines, self.keys = open_for_read(path), None, [], []

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Places of all captures with a key; they can go on over several blocks."""
        for block in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            self._open(block)
            for _, path, offset, length in self.lines[bisect_left(self.keys, key) : bisect_right(self.keys, key)]:
                yield path, int(offset), int(length)

    def _open(self, block: int) -> None:
        if block != self.open_block:
            offset, length = self.ranges[block]
            self.file.seek(offset)
            text = zlib.decompress(self.file.read(length), 31).decode()
            self.lines = [line.split("\t") for line in text.split("\n")]
            self.keys, self.open_block = [line[0] for line in self.lines], block


def read_captures(archive: Archive, wanted: DataFrame, payloads: bool = True) -> DataFrame:
    """Look up captures by ``(url, page_id)`` and read their records.

    Returns ``(page_id, record_type, refers_to, payload_bytes, payload_digest, payload)`` for those
    that the archive has, one row per record. Length and digest of a response are taken from the payload read; those of
    a revisit from its record, and its payload is null. ``payloads=False`` leaves the payload null.
    """
    index = archive.index
    firsts = [row[0] for row in index]
    tasks = wanted.count() // TASK_CAPTURES + 1
    ship_package(wanted.sparkSession)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
        part, file = None, None
        for batch in batches:
            for key in batch.column("key").to_pylist():
                number = max(0, bisect_right(firsts, key) - 1)
                if number != part:
                    part, file = number, _IndexFile(*index[number][1:])
                yield from file.find(key)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = places(batches)
        while some := list(islice(found, LOOKUP_ROWS)):
            yield _read_ranges(some, payloads)

    keys = wanted.select(capture_key("url", "page_id").alias("key")).distinct()
    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    if not index:
        return wanted.sparkSession.createDataFrame([], schema)
    return keys.repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInArrow(read, schema)


def _read_ranges(found: list[tuple[str, int, int]], payloads: bool) -> pa.RecordBatch:
    rows, path, file = [], None, None
    for name, offset, length in sorted(found):
        if name != path:
            path, file = name, open_for_read(name)
        file.seek(offset)
        fields, http, payload = parse_record(zlib.decompress(file.read(length), 31))
        page, kind = _page_of(fields["WARC-Record-ID"]), fields["WARC-Type"]
        if kind == "response":
            rows.append((page, kind, None, len(payload), base32_digest(payload), payload if payloads else None))
        else:
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            rows.append((page, kind, _page_of(fields["WARC-Refers-To"]), int(http["Content-Length"]), digest, None))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole pages table, then read every capture back through the index."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, scratch_path(spark, "archive"))
    found = read_captures(archive, pages, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
