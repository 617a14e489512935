"""Web archives (WARC 1.1) written and read as streams of payload chunks.

Payloads that occur repeatedly are stored once, as a ``response`` record; the
other pages become ``revisit`` records that refer to it.  Reading gives a table
of chunks, a row per record identifier and chunk number, each with the byte
count and SHA-1 digest of the payload up to there.  Neither side ever holds
more than a chunk besides what it was given, however long a record is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import kept
from ledgerline.session import work_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

#: Bytes of compressed archive after which a task starts another file.
_ARCHIVE_BYTES = 256 << 20
_CHUNK_BYTES = 1 << 20
#: Payload bytes that are sent on together when reading.
_BATCH_BYTES = 8 << 20

CHUNKS = ("page_id bigint, record_type string, refers_to bigint, chunk_no bigint, chunk binary, "
          "payload_bytes bigint, payload_digest string, is_last boolean")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file in any store Arrow reads (local, HDFS, S3, ...)."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        uri = "file:///" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page with a smaller id has too: ``page_id``, ``digest`` and ``refers_to``.

    Payloads under ``least_bytes`` never count as revisits.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    light = kept(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")),
                 "payload-digests").where(F.col("size") >= least_bytes)
    first = light.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (light.join(first, "digest").where(F.col("page_id") != F.col("refers_to"))
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page (``page_id``, ``url``, ``html``) and return the list of finished archives.

    Archives are gzip files with a member per record.  Each attempt of a task
    writes files of its own and only those of finished tasks are listed, so a
    repeated task leaves nothing twice.  ``date`` is the capture time for all
    records.  A null html is an empty payload, a null url an empty address;
    further columns are left out.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    revisits = find_revisits(pages, least_bytes)
    records = (pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
               .join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, done, n = None, [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    name, n = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                for piece in _record(page_id.as_py(), url.as_py(), html.as_buffer(), refers_to.as_py(), date):
                    out.write(piece)
                n += 1
                if out.tell() > _ARCHIVE_BYTES:
                    out.close()
                    out = done.append((f"{folder}/{name}", n))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", n))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done]), pa.array([c for _, c in done])],
                                             ["path", "records"])

    return kept(records.mapInArrow(write, "path string, records bigint"), "archive-list")


def _record(page_id: int | None, url: str | None, html: pa.Buffer, refers_to: int | None, date: str) -> Iterator[bytes]:
    """A record as the pieces of one gzip member."""
    payload = memoryview(html)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, stored = ("response", payload) if refers_to is None else ("revisit", payload[:0])
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}",
             "WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url or ""),
             f"WARC-Payload-Digest: sha1:{_base32(hashlib.sha1(payload).digest())}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(stored)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    member = zlib.compressobj(level=1, wbits=31)
    yield member.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + http)
    for at in range(0, len(stored), _CHUNK_BYTES):
        yield member.compress(stored[at: at + _CHUNK_BYTES])
    yield member.compress(b"\r\n\r\n") + member.flush()


def _headers(stream: io.BufferedReader) -> tuple[str, dict[str, str], int]:
    """First line, fields by lower-case name, and length in bytes of a header block."""
    first, size, fields = stream.readline(), 0, {}
    size += len(first)
    while (line := stream.readline()).strip():
        size += len(line)
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return first.decode().strip(), fields, size + len(line)


def read_records(stream: io.BufferedReader, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` of one uncompressed archive, a chunk at a time."""
    while stream.peek(1):
        version, warc, _ = _headers(stream)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record where one should start: {version[:80]!r}")
        _, http, http_bytes = _headers(stream)
        left, kind = int(warc["content-length"]) - http_bytes, warc["warc-type"]
        page, refers_to = _page_of(warc["warc-record-id"]), _page_of(warc.get("warc-refers-to"))
        stated = warc["warc-payload-digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield page, kind, refers_to, 0, b"", int(http["content-length"]), stated, True
        else:
            digest, done, number = hashlib.sha1(), 0, 0
            while left or not number:
                chunk = stream.read(min(left, chunk_bytes))
                if left and not chunk:
                    raise ValueError(f"the archive ends within record {page}")
                digest.update(chunk)
                left, done = left - len(chunk), done + len(chunk)
                if not left and _base32(digest.digest()) != stated:
                    raise ValueError(f"the payload of record {page} does not match its digest")
                yield page, kind, refers_to, number, chunk, done, _base32(digest.digest()), not left
                number += 1
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {page} is not closed")


def read_archives(spark: SparkSession, archives: DataFrame, chunk_bytes: int = _CHUNK_BYTES,
                  payloads: bool = True) -> DataFrame:
    """Read listed archives (``path``) as chunk rows, see ``CHUNKS``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to
    and with the row's chunk, so in the last row they are those of all of it; a
    revisit has a single empty chunk with the figures of the payload it repeats.
    With ``payloads`` off, chunks are checked but left null.  A damaged archive
    stops the job.
    """
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [field.split()[0] for field in CHUNKS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, name = _open(path)
            with store.open_input_stream(name, compression=None) as raw:
                rows, held = [], 0
                for row in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), _CHUNK_BYTES), chunk_bytes):
                    held += len(row[4]) if payloads else 64
                    rows.append(row if payloads else (*row[:4], None, *row[5:]))
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    n = max(1, archives.count())
    return archives.select("path").repartition(n, "path").mapInArrow(read, CHUNKS)


def archive_round_trip(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write all pages to archives in the shared work folder and list what reading them back finds.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` for every record.
    """
    spark = pages.sparkSession
    archives = write_archives(pages, work_dir(spark, "archives"), date, least_bytes)
    return (read_archives(spark, archives, payloads=False).where("is_last")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
