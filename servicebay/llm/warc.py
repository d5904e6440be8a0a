"""Web archives with a two-level capture index.

Pages are written as gzipped WARC records, one archive per task. Of pages with
equal payloads one is stored in full and the others refer to it. The index
lists every capture under its reversed-host URL key, in sorted blocks that are
compressed one by one; a sparse directory beside each index part holds the first
key and the place of every block. A lookup finds the blocks by binary search in
the directory, the captures by binary search in a block, and then reads just
the bytes of the records.

Archives, index and directory are files in the folder the caller names, which
all workers must share. Every attempt of a task writes files of its own and only
finished attempts are indexed, so tasks can be repeated.

Defined results: a null page is an empty payload, a null URL has the empty key,
a null id stays null; repeated rows are stored one by one; an empty table gives
an empty archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.tables import read_corpus
from servicebay.workspace import new_output_dir

MIN_SHARED_BYTES = 1000
BLOCK_LINES = 1000
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, line string"
BLOCK = "part string, first_key string, last_key string"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """Host names reversed, then path and query: pages of one site sort together."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return quote(url, safe="/:?=&%#,)(")
    rest = parts.path or "/"
    return quote(",".join(reversed(host.split("."))) + ")" + rest + (f"?{parts.query}" if parts.query else ""),
                 safe="/:?=&%#,)(")


# ---------------------------------------------------------------------------
# Records.

def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def id_in(record: str) -> int | None:
    digits = record.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool, date: str) -> bytes:
    """One gzipped record. A revisit keeps the HTTP head and leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub('[\r\n]+', ' ', url)}")
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    else:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one gzipped record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    found = (id_in(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size)
    if fields["WARC-Type"] == "revisit":
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return *found, digest, "revisit", id_in(fields["WARC-Refers-To"]), None
    return *found, hashlib.sha1(payload).hexdigest(), "response", None, payload


# ---------------------------------------------------------------------------
# Writing.

def with_origins(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` and ``origin``, the page that holds an equal payload in full.

    ``origin`` is the largest id among equal payloads of at least
    ``MIN_SHARED_BYTES`` bytes, and null where a page stores its own.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                       (F.octet_length(html) >= MIN_SHARED_BYTES).alias("large"))
    shared = (own.where("large").groupBy("digest").agg(F.max("page_id").alias("origin"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "origin"))
    origin = F.when(~F.col("page_id").eqNullSafe(F.col("origin")), F.col("origin"))
    return own.join(shared, "digest", "left").select("page_id", "url", "html", "digest", origin.alias("origin"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``with_origins`` rows; returns (url_key, line) of every capture, not yet sorted."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        sink, name, at = None, "", 0
        for batch in batches:
            keys, lines = [], []
            for row in batch.to_pylist():
                if sink is None or at >= ARCHIVE_BYTES:
                    if sink:
                        sink.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                data = warc_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["origin"],
                                   row["origin"] is not None, date)
                sink.write(data)
                keys.append(url_key(row["url"]))
                lines.append(f"{keys[-1]} {name} {at} {len(data)}")
                at += len(data)
            yield pa.RecordBatch.from_pydict({"url_key": pa.array(keys, pa.string()), "line": pa.array(lines, pa.string())})
        if sink:
            sink.close()

    return pages.mapInArrow(write, CAPTURE)


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Write sorted index parts with their directories; returns (first key, last key, part) in key order."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        part, first, last, at, directory = uuid.uuid4().hex, None, "", 0, []
        store, base = open_store(folder)
        sink = None
        while block := list(islice(lines, BLOCK_LINES)):
            sink = sink or store.open_output_stream(f"{base}/{part}.cdx.gz", compression=None)
            data = zlib.compress("\n".join(block).encode())
            sink.write(data)
            key, last = block[0].split(" ", 1)[0], block[-1].split(" ", 1)[0]
            directory.append(f"{key} {at} {len(data)}")
            first, at = key if first is None else first, at + len(data)
        if sink:
            sink.close()
            with store.open_output_stream(f"{base}/{part}.dir", compression=None) as beside:
                beside.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_pydict({"part": [part], "first_key": [first], "last_key": [last]})

    # one row per index part
    parts = captures.orderBy("url_key", "line").select("line").mapInArrow(write, BLOCK).collect()
    return sorted((p.first_key, p.last_key, p.part) for p in parts)


def archive_pages(pages: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Write ``pages`` (page_id, url, html) as archives with their index under ``folder``; returns the index parts."""
    spark = pages.sparkSession
    write_archives(with_origins(pages), folder).write.parquet(f"{folder}/captures")
    return write_index(spark.read.parquet(f"{folder}/captures"), folder)


# ---------------------------------------------------------------------------
# Reading.

def blocks_of(key: str, directory: list[str]) -> range:
    """Numbers of the blocks that may hold ``key``, by the blocks' first keys."""
    return range(max(0, bisect_left(directory, key) - 1), bisect_right(directory, key))


def look_up(urls: DataFrame, parts: list[tuple[str, str, str]], folder: str) -> DataFrame:
    """Every capture of the URLs in column ``url``, read back from the archives (fields of ``RECORD``)."""
    firsts = [p[0] for p in parts]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        held: tuple[str, list[str], list[tuple[int, int]]] = ("", [], [])
        for batch in batches:
            found = []
            for url in batch["url"].to_pylist():
                key = url_key(url)
                for _, last, part in (parts[k] for k in blocks_of(key, firsts)):
                    if last < key:
                        continue
                    if held[0] != part:
                        with store.open_input_file(f"{base}/{part}.dir") as source:
                            rows = [x.split(" ") for x in source.read().decode().split("\n")]
                        held = part, [r[0] for r in rows], [(int(r[1]), int(r[2])) for r in rows]
                    found += [(key, part, *held[2][k]) for k in blocks_of(key, held[1])]
            yield pa.RecordBatch.from_pylist([dict(zip(("url_key", "part", "at", "size"), f)) for f in found], schema=pa.schema(
                [("url_key", pa.string()), ("part", pa.string()), ("at", pa.int64()), ("size", pa.int64())]))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        block, keys, lines, archive, source = None, [], [], "", None
        for batch in batches:
            for row in batch.to_pylist():
                if block != (row["part"], row["at"]):
                    block = row["part"], row["at"]
                    with store.open_input_file(f"{base}/{row['part']}.cdx.gz") as index:
                        index.seek(row["at"])
                        lines = zlib.decompress(index.read(row["size"])).decode().split("\n")
                    keys = [line.split(" ", 1)[0] for line in lines]
                for start in range(bisect_left(keys, row["url_key"]), bisect_right(keys, row["url_key"]), 100):
                    records = []
                    for line in lines[start:min(start + 100, bisect_right(keys, row["url_key"]))]:
                        _, name, at, size = line.split(" ")
                        if name != archive:
                            archive, source = name, store.open_input_file(f"{base}/{name}")
                        source.seek(int(at))
                        records.append(parse_record(source.read(int(size))))
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), RECORDS)], schema=RECORDS)

    keys = urls.select("url").distinct().mapInArrow(find, "url_key string, part string, at long, size long").distinct()
    # a block is read by one task; a key that fills many blocks is read by many
    return keys.repartition("part", "at").sortWithinPartitions("part", "at").mapInArrow(read, RECORD)


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read every capture back through the index: size, digest and kind of each record."""
    pages = read_corpus(spark, root, "pages", "page_id", "url", "html")
    folder = new_output_dir(spark, "archives")
    return look_up(pages, archive_pages(pages, folder), folder).drop("url", "payload")
