"""Write web pages as WARC archives and read them back, piece by piece.

A payload travels as rows of (page_id, chunk number, bytes) of limited
length, so that no Python task ever holds a whole record, however large.
A SHA-1 digest is carried along: readers find with each chunk the digest of the
payload up to its end, and a payload that doesn't match its header is an error.

Each distinct payload is stored once. The page with the smallest page_id keeps
it in a `response` record; the others become `revisit` records, which refer to
it and have no payload of their own. Every record is a gzip member of its own.

A null html is an empty payload, and a null url an empty one. Repeated rows of a
page give repeated records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysentry.llm.shared_files import new_folder, reading, spread, writing
from paysentry.session import materialize
from paysentry.sources.tables import read_table

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 27  # payload bytes after which an archive is closed
PRINTABLE = "".join(map(chr, range(33, 127)))
ID_PREFIX, ID_SUFFIX = "<urn:x-page:", ">"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_FIELDS = ("page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
                "chunk int, is_last boolean, digest_so_far string, data binary")
CHUNK_SCHEMA = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("chunk", pa.int32()),
                          ("is_last", pa.bool_()), ("digest_so_far", pa.string()), ("data", pa.binary())])


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows (page_id, url, sha1, payload_bytes, first_page, chunk, data); a page's chunks follow each other.

    Pages whose payload another page keeps have a single chunk without data.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("body"))
    digests = pages.select("page_id", F.sha1("body").alias("sha1"))
    kept = digests.groupBy("sha1").agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies")).where("copies > 1")
    # Written first: its size then tells Spark whether it can go to all tasks, so that no page has to be shuffled.
    copies = materialize(digests.join(kept, "sha1").where("page_id > first_page").select("page_id", "first_page").distinct())
    stored = pages.join(copies, "page_id", "left").select(
        "page_id", "url", "first_page", F.sha1("body").alias("sha1"), F.octet_length("body").cast("long").alias("payload_bytes"),
        F.when(F.col("first_page").isNull(), F.col("body")).otherwise(F.lit(b"")).alias("body"))
    last = F.floor(F.greatest(F.octet_length("body") - 1, F.lit(0)) / chunk_bytes).cast("int")
    return stored.withColumn("chunk", F.explode(F.sequence(F.lit(0), last))).select(
        "page_id", "url", "sha1", "payload_bytes", "first_page", "chunk",
        F.substring("body", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"))


def _head(row: dict, date: str) -> bytes:
    """The record's WARC header and the HTTP header that begins its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["first_page"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {ID_PREFIX}{row['page_id']}{ID_SUFFIX}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(row['url'], safe=PRINTABLE)}",
             f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(row['sha1']))}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {ID_PREFIX}{row['first_page']}{ID_SUFFIX}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write `pages` (page_id, url, html) to archives in `folder`; a row (name) for each archive."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(rows: Iterator[dict], out: IO[bytes]) -> bool:
        """Write records until the archive is full or the rows end; whether rows are left."""
        size, packed = 0, None
        for row in rows:
            if row["chunk"] == 0:
                if packed:
                    out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                packed = zlib.compressobj(wbits=31)
                out.write(packed.compress(_head(row, date)))
            out.write(packed.compress(row["data"]))
            size += len(row["data"])
            ends = (row["chunk"] + 1) * chunk_bytes >= row["payload_bytes"] or row["first_page"] is not None
            if size >= archive_bytes and ends:
                out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                return True
        out.write(packed.compress(b"\r\n\r\n") + packed.flush() if packed else b"")
        return False

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, part, names, more = (row for batch in batches for row in batch.to_pylist()), TaskContext.get().partitionId(), [], True
        while more:
            names.append(f"{part:06d}-{len(names):06d}.warc.gz")
            with writing(folder, names[-1]) as out:
                more = archive(rows, out)
        yield pa.RecordBatch.from_pydict({"name": names})

    return materialize(payload_chunks(pages, chunk_bytes).mapInArrow(write, "name string"))


def _header(lines: IO[bytes]) -> dict[str, str]:
    found = {}
    while (line := lines.readline().strip()):
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def _records(file: IO[bytes], chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of an archive, read as a stream."""
    def page(header: dict[str, str], name: str) -> int | None:
        text = header.get(name, "").removeprefix(ID_PREFIX).removesuffix(ID_SUFFIX)
        return int(text) if text not in ("", "None") else None

    while file.readline():  # the line with the version
        header, http = _header(file), _header(file)
        row = {"page_id": page(header, "WARC-Record-ID"), "record_type": header["WARC-Type"], "refers_to": page(header, "WARC-Refers-To"),
               "payload_bytes": int(http["Content-Length"]), "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha1:")}
        left, chunk, digest = row["payload_bytes"] if row["record_type"] == "response" else 0, 0, hashlib.sha1()
        while True:
            data = file.read(min(left, chunk_bytes))
            digest.update(data)
            left -= len(data)
            so_far = _base32(digest.digest())
            yield row | {"chunk": chunk, "is_last": left == 0, "digest_so_far": so_far, "data": data}
            if left == 0:
                break
            if not data:
                raise EOFError(f"record {row['page_id']} is cut off")
            chunk += 1
        if row["record_type"] == "response" and so_far != row["payload_digest"]:
            raise ValueError(f"record {row['page_id']} doesn't match its digest")
        file.read(4)  # the empty lines between records


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The archives' records as chunk rows (see CHUNK_FIELDS)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with reading(folder, name) as stored, gzip.GzipFile(fileobj=stored) as file:
                    for row in _records(file, chunk_bytes):
                        rows.append(row)
                        size += len(row["data"]) + 200
                        if size > 32 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    return spread(archives).mapInArrow(read, CHUNK_FIELDS)


def page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all of `pages` and list the records that the archives hold."""
    folder = new_folder(spark, "warc")
    chunks = read_archives(write_archives(read_table(spark, base_dir, "pages"), folder), folder)
    return chunks.where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
