"""WARC archives of web pages, and a two-level index to read single captures."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlparse, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from contrail.sources.sinks import qualified_path, scratch_path, stored

#: A new archive starts after so many bytes.
ARCHIVE_BYTES = 64 << 20
#: A task reads about so many bytes of the archives back.
READ_BYTES = 8 << 20
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Captures in an index block, more if the directory would pass MAX_BLOCKS.
BLOCK_LINES = 3000
MAX_BLOCKS = 100_000

_PLACE = "file string, offset long, length long"
_CAPTURE = (
    "record_id string, record_type string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def url_key(url: str | None) -> str:
    """A URL with its host reversed (``org,example)/path?query``), so that pages
    of a domain are neighbours. Scheme, port, case of the host and fragment don't count."""
    text = (url or "").strip()
    try:
        parts = urlsplit(text)
        host = parts.hostname or ""
    except ValueError:
        return text
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _keys(urls: pa.Array) -> pa.Array:
    return pa.array([url_key(u) for u in urls.to_pylist()], pa.string())


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, given as a URI."""
    if urlparse(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(folder).path
    return fs.FileSystem.from_uri(folder)


class _Members:
    """Appends gzip members to files of a folder; each can be read on its own.

    Every attempt at a task writes files of its own, and only the places that
    Spark commits are ever read.
    """

    def __init__(self, folder: str, suffix: str):
        self.store, self.path = _store(folder)
        self.suffix = suffix
        self.file = None

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.file is None:
            self.store.create_dir(self.path, recursive=True)
            self.name, self.offset = f"{uuid.uuid4().hex}{self.suffix}", 0
            self.file = self.store.open_output_stream(f"{self.path}/{self.name}", compression=None)
        member = gzip.compress(data, 6, mtime=0)
        self.file.write(member)
        place = self.name, self.offset, len(member)
        self.offset += len(member)
        if self.offset >= ARCHIVE_BYTES:
            self.close()
        return place

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.file = None


class _Ranges:
    """Reads single gzip members of a folder's files."""

    def __init__(self, folder: str):
        self.store, self.path = _store(folder)
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.name, self.file = name, self.store.open_input_file(f"{self.path}/{name}")
        return gzip.decompress(self.file.read_at(length, offset))


def warc_record(row: dict, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit without."""
    payload = row["payload"] or b""
    head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    revisit = row["refers_to"] is not None
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:capture:{'' if row['id'] is None else row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:capture:{row['refers_to']}>"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record that `warc_record` wrote; a revisit has no payload."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")

    def capture(name: str) -> str | None:
        return fields.get(name, "")[len("<urn:capture:") : -1] or None

    return {
        "record_id": capture("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": capture("WARC-Refers-To"),
        "payload_digest": stated,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": None if revisit else payload,
    }


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Archive every page under ``folder`` and index the captures by URL.

    Each row becomes one record. Of equal payloads of at least REVISIT_BYTES,
    the one with the largest id is stored, the others refer to it; without any
    id all are stored. Null payloads are empty, null URLs have an empty key.

    ``folder`` (shared by all executors) gets ``archives`` (WARC files, a gzip
    member for each record), ``places`` (where each record is), ``blocks``
    (the places sorted by URL key, in compressed blocks) and ``directory``
    (the first key of each block).
    """
    folder = qualified_path(pages.sparkSession, folder)
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{url_col}`").cast("string").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    shared = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1 and stored is not null")
        .select("digest", "stored")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored"))
    records = rows.join(shared, "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        "digest",
        refers_to.cast("string").alias("refers_to"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Members(f"{folder}/archives", ".warc.gz")
        for batch in batches:
            found = [(url_key(r["url"]), *files.add(warc_record(r, date))) for r in batch.to_pylist()]
            yield _batch(found, ("key", "file", "offset", "length"))
        files.close()

    records.mapInArrow(archive, f"key string, {_PLACE}").write.parquet(f"{folder}/places")
    _write_index(pages.sparkSession, folder)


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    types = [pa.int64() if n in ("offset", "length", "block") else pa.string() for n in names]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(names))


def _write_index(spark: SparkSession, folder: str) -> None:
    places = spark.read.parquet(f"{folder}/places")
    lines = max(BLOCK_LINES, -(-places.count() // MAX_BLOCKS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, waiting = _Members(f"{folder}/blocks", ".idx.gz"), []

        def write(rows: list[dict]) -> tuple:
            text = "\n".join(f"{r['key']}\t{r['file']}\t{r['offset']}\t{r['length']}" for r in rows)
            return rows[0]["key"], rows[-1]["key"], *files.add(text.encode())

        for batch in batches:
            waiting += batch.to_pylist()
            full = len(waiting) // lines * lines
            found = [write(waiting[i : i + lines]) for i in range(0, full, lines)]
            waiting = waiting[full:]
            yield _batch(found, ("first", "last", "file", "offset", "length"))
        yield _batch([write(waiting)] if waiting else [], ("first", "last", "file", "offset", "length"))
        files.close()

    key = F.regexp_replace("key", r"[\t\n]", " ").alias("key")
    ordered = places.select(key, "file", "offset", "length").orderBy("key", "file", "offset")
    ordered.mapInArrow(blocks, f"first string, last string, {_PLACE}").write.parquet(
        f"{folder}/directory"
    )


def read_captures(urls: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """All captures of the given URLs, each read by its place in the archives.

    The directory (at most about MAX_BLOCKS keys) is broadcast. A binary search
    in it names the blocks that can hold a URL's key; each such block is read
    once and searched in turn; then only the records found are read, in order of
    their place, by as many tasks as their bytes need. Repeated URLs are looked
    up once.

    Returns ``record_id``, ``record_type`` (response or revisit), ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for a revisit).
    """
    spark = urls.sparkSession
    folder = qualified_path(spark, folder)
    order = ("first", "last", "file", "offset")
    directory = sorted(map(tuple, spark.read.parquet(f"{folder}/directory").select(*order, "length").collect()))
    blocks = spark.sparkContext.broadcast(directory)

    def candidates(keys: pa.Array) -> pa.Array:
        firsts, lasts = [b[0] for b in blocks.value], [b[1] for b in blocks.value]
        return pa.array(
            [list(range(bisect_left(lasts, k), bisect_right(firsts, k))) for k in keys.to_pylist()],
            pa.list_(pa.int64()),
        )

    def search(group: pa.Table) -> pa.Table:
        _, _, name, offset, length = blocks.value[group.column("block")[0].as_py()]
        text = _Ranges(f"{folder}/blocks").read(name, offset, length).decode()
        entries = [line.split("\t") for line in text.split("\n")]
        keys, found = [e[0] for e in entries], []
        for key in group.column("key").to_pylist():
            for _, file, at, size in entries[bisect_left(keys, key) : bisect_right(keys, key)]:
                found.append((file, int(at), int(size)))
        return pa.Table.from_batches([_batch(found, ("file", "offset", "length"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = _Ranges(f"{folder}/archives")
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256).to_pylist()
                found = [parse_record(archives.read(r["file"], r["offset"], r["length"])) for r in part]
                yield pa.RecordBatch.from_pylist(found, schema=captures)

    captures = pa.schema(
        [
            (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (c.split() for c in _CAPTURE.split(", "))
        ]
    )
    key = F.regexp_replace(arrow_udf(_keys, "string")(F.col(f"`{url_col}`").cast("string")), r"[\t\n]", " ")
    wanted = urls.select(key.alias("key")).distinct()
    places = (
        wanted.select("key", F.explode(arrow_udf(candidates, "array<long>")("key")).alias("block"))
        .groupBy("block")
        .applyInArrow(search, _PLACE)
    )
    places, _ = stored(places, "captures")
    tasks = -(-(places.agg(F.sum("length")).first()[0] or 1) // READ_BYTES)
    dealt = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read, _CAPTURE)


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read every capture back through the index."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = scratch_path(spark, "warc")
    write_archives(pages, folder)
    return read_captures(pages, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
