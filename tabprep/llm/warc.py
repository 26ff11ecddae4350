"""Write pages as Zstandard-compressed WARC archives and read them back.

Each archive starts with a skippable frame that holds a dictionary trained on
the archive's own records, and each record is a frame of its own, compressed
with that dictionary. Any record can so be read alone, yet small records profit
from what they share. Of pages with equal payloads one is stored, as a response;
the others become revisit records that refer to it.

Archives are written and read by Spark's own file formats, so they can lie on any
file system that Spark reaches, and a repeated task leaves no half file behind.
The text writer ends each file with a separator; here that is an empty skippable
frame, which readers pass over.

Defined results: a null payload is an empty one; a null url is left out; a row with a
null id gets a record under a random name and is read back without an id, and no other
record refers to it; rows that repeat an id each get a record; an empty table gives no
archive.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table

# Payloads below this size are stored each time, since a revisit record would save nothing.
LEAST_SHARED = 100
# Bytes of uncompressed records in an archive; a task holds one archive in memory.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on evenly spaced records of the archive, of so many bytes together.
TRAINING_BYTES = 2 << 20

_DICTIONARY_FRAME = 0x184D2A5D
# An empty skippable frame; its bytes are plain characters, as the writer's separator has to be.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:{}>"
_NO_ID = "<urn:uuid:{}>"

_PAGE = re.compile("<urn:page:(-?[0-9]+)>")

_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
_RECORD_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def record_bytes(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; without the payload if it refers to another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _NO_ID.format(uuid.uuid4()) if page is None else _ID.format(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "WARC-Refers-To": None if refers_to is None else _ID.format(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Dictionary frame and a frame for each record."""
    step = -(-sum(map(len, records)) // TRAINING_BYTES)
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], level=3)
    except zstandard.ZstdError:  # too few or too small records to learn from
        words = zstandard.ZstdCompressionDict(b"".join(records[:8])[:DICTIONARY_BYTES])
    compressor = zstandard.ZstdCompressor(level=3, dict_data=words)
    known = words.as_bytes()
    return b"".join(
        [struct.pack("<II", _DICTIONARY_FRAME, len(known)), known, *(compressor.compress(r) for r in records)]
    )


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive, one by one."""
    magic, size = struct.unpack_from("<II", content)
    if magic != _DICTIONARY_FRAME:
        raise ValueError("not a dictionary-compressed archive")
    words = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    rest = memoryview(content)[8 + size :]
    while len(rest):
        magic, size = struct.unpack_from("<II", rest) if len(rest) >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            rest = rest[8 + size :]
            continue
        frame = zstandard.ZstdDecompressor(dict_data=words).decompressobj()
        yield frame.decompress(rest)
        if not frame.eof:
            raise ValueError("the archive ends within a record")
        rest = rest[len(rest) - len(frame.unused_data) :]


def parse_record(record: bytes) -> dict:
    """Fields of a record, checked against the digest it names."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    page = lambda name: int(known[1]) if (known := _PAGE.match(fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
        raise ValueError(f"the payload of page {page('WARC-Record-ID')} was damaged")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _archives(batches: Iterator[pa.RecordBatch], date: str, most: int) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for batch in batches:
        columns = [batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")]
        for i in range(batch.num_rows):
            page, url, payload, digest, refers_to = (c[i].as_py() for c in columns)
            records.append(record_bytes(page, url, payload, digest, refers_to, date))
            size += len(records[-1])
            if size >= most:
                yield pa.RecordBatch.from_pydict({"archive": pa.array([archive(records)], pa.binary())})
                records, size = [], 0
    if records:
        yield pa.RecordBatch.from_pydict({"archive": pa.array([archive(records)], pa.binary())})


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Archive all pages in files under ``path``, a new folder."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = F.octet_length("payload") >= LEAST_SHARED
    # One short row for each payload that repeats; written, so that a payload of very many pages can be split.
    first = (
        rows.where(shared)
        .groupBy(F.col("digest").alias("key"))
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("key", "first")
    )
    first = checkpoint_table(first, "first-pages")
    # Small payloads match nothing; the id or address in their key spreads them over the tasks.
    name = F.coalesce(F.col("page_id").cast("string"), F.col("url"), F.lit(""))
    key = F.when(shared, F.col("digest")).otherwise(F.concat(F.lit("page "), name))
    typed = rows.withColumn("key", key).join(first.hint("shuffle_hash"), "key", "left")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = typed.select("page_id", "url", "payload", "digest", refers_to).mapInArrow(
        lambda batches: _archives(batches, date, archive_bytes), "archive binary"
    )
    # One row is one archive; the cast keeps its bytes as they are.
    files.select(F.col("archive").cast("string")).write.option("lineSep", _SEPARATOR).option(
        "maxRecordsPerFile", 1
    ).text(path)


def _records(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            # An empty task leaves a file without an archive.
            for record in read_archive(content.as_py()) if len(content.as_py()) > 8 else ():
                rows.append(parse_record(record))
                size += len(record)
                if not with_payload:
                    rows[-1]["payload"] = None
                if len(rows) == 10_000 or with_payload and size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives under ``path``; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(lambda batches: _records(batches, with_payload), _RECORD_COLUMNS)
