"""Web archives with a two-level capture index.

Pages are written as WARC records into compressed archive files.  The index lists
every capture by its URL key, the host reversed so that a site's pages stand
together.  Its sorted lines are cut into compressed blocks, and a short directory
holds the first key of each block.  A lookup searches the directory, then one
block, and reads just the bytes of the record from its archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.reuse import written
from starmart.session import scratch_path
from starmart.sources.erp import read_table

SMALLEST_REVISIT = 100      # bytes; shorter payloads are stored each time
BLOCK_LINES = 3_000
# The directory keeps at most about this many entries, however many captures
# there are: blocks grow instead.
DIRECTORY_ENTRIES = 100_000
# The tables carry no time of capture; a record must state one.
DATE = "1970-01-01T00:00:00Z"


def url_key(url: str = "url") -> Column:
    """``https://blog.example.com/a?b#c`` as ``com,example,blog)/a?b``; null as an empty key."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.lower(F.regexp_extract(text, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_extract(text, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), rest)


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(raw: bytes) -> dict:
    """Page id, type, payload size and digest, referred page and payload of one
    compressed record.  Both figures are of the full payload: a revisit repeats them
    in its headers; those of a response are taken from its payload."""
    head, _, block = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "payload_bytes": int(_fields(http)["Content-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
        else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
    }


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` and ``refers_to``: the smallest page id with an equal
    payload of 100 bytes or more, for all other pages that have it."""
    sized = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    first = (sized.where(F.octet_length("html") >= SMALLEST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return sized.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
        .alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to WARC files in ``folder`` (shared storage) and return their captures:
    ``key``, ``page_id``, ``file``, ``start`` and ``length``.

    Each task writes a file of its own under a new name, so a repeated task leaves an
    unused file, never a damaged one."""
    marked = mark_revisits(pages).withColumn("key", url_key())

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        system.create_dir(root, recursive=True)
        captures: dict[str, list] = {c: [] for c in ("key", "page_id", "file", "start", "length")}
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist()
                                 for c in ("key", "page_id", "url", "html", "digest", "refers_to")), strict=True):
                    raw = _record(*row[1:])
                    out.write(raw)
                    for column, value in zip(captures.values(), (row[0], row[1], name, at, len(raw)), strict=True):
                        column.append(value)
                    at += len(raw)
        yield pa.RecordBatch.from_pydict(captures, schema=pa.schema(
            [("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()),
             ("length", pa.int64())]))

    return written(marked.mapInArrow(store, "key string, page_id long, file string, start long, length long"),
                   "captures")


@dataclass
class CaptureIndex:
    """Where archives and index blocks lie, and the first key of every block."""
    folder: str
    first: list[tuple[str, int]]
    blocks: list[tuple[str, int, int]]


def _line_key(key: str, page_id: int | None) -> tuple[str, int]:
    return key, -1 if page_id is None else page_id


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort the captures by key, write them as compressed blocks and return the directory."""
    lines = max(BLOCK_LINES, captures.count() // DIRECTORY_ENTRIES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        name, at, waiting, made = f"index-{uuid.uuid4().hex}.cdx.gz", 0, [], []
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            def flush() -> None:
                nonlocal at
                raw = zlib.compress(json.dumps(waiting).encode(), 4)
                out.write(raw)
                made.append({"key": waiting[0][0], "page_id": waiting[0][1], "file": name, "start": at,
                             "length": len(raw)})
                at += len(raw)
                waiting.clear()

            for batch in batches:
                for key, page_id, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    waiting.append([*_line_key(key, page_id), *place])
                    if len(waiting) >= lines:
                        flush()
            if waiting:
                flush()
        yield pa.RecordBatch.from_pylist(made, schema=pa.schema(
            [("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()),
             ("length", pa.int64())]))

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    # At most about DIRECTORY_ENTRIES rows, and one more for each partition.
    rows = sorted(ordered.mapInArrow(pack, captures.schema).collect())
    return CaptureIndex(folder, [(r[0], r[1]) for r in rows], [tuple(r[2:]) for r in rows])


def read_captures(wanted: DataFrame, index: CaptureIndex) -> DataFrame:
    """The records of the pages ``wanted`` (``url``, ``page_id``), read through the index.

    Lookups are sorted by key first, so that a task reads each index block once."""
    shared = wanted.sparkSession.sparkContext.broadcast(index)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        system, root = _opened(found.folder)

        @lru_cache(maxsize=2)
        def block(number: int) -> list[list]:
            name, start, length = found.blocks[number]
            with system.open_input_file(f"{root}/{name}") as stored:
                return json.loads(zlib.decompress(stored.read_at(length, start)))

        @lru_cache(maxsize=64)
        def archive(name: str) -> pa.NativeFile:
            return system.open_input_file(f"{root}/{name}")

        def captures(key: tuple[str, int]) -> Iterator[list]:
            number = max(0, bisect_left(found.first, key) - 1)
            while number < len(found.first) and found.first[number] <= key:
                lines = block(number)
                low = bisect_left(lines, key, key=lambda line: (line[0], line[1]))
                yield from lines[low:bisect_right(lines, key, key=lambda line: (line[0], line[1]))]
                number += 1

        for batch in batches:
            records = [parse_record(archive(name).read_at(length, start))
                       for key in zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist(), strict=True)
                       for _, _, name, start, length in captures(_line_key(*key))]
            yield pa.RecordBatch.from_pylist(
                [{k: v for k, v in r.items() if k != "payload"} for r in records],
                schema=pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                                  ("payload_digest", pa.string()), ("record_type", pa.string()),
                                  ("refers_to", pa.int64())]))

    keys = wanted.select(url_key().alias("key"), "page_id").distinct()
    return keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(
        fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive all pages in ``target`` (default: a new scratch folder), then look up and read every one of them."""
    pages = read_table(spark, folder, "pages")
    target = target or scratch_path(spark, "web-archive")
    index = build_index(write_archives(pages, target), target)
    return read_captures(pages.select("url", "page_id"), index)
