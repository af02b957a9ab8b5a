"""Write web pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so a reader can seek to it by offset and length. Payloads are
deduplicated: additional pages with the same payload become ``revisit`` records. All I/O uses Spark's built-in
writer and reader, so any file system is supported and task retries leave no partial files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    current_timezone,
    date_format,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from shelfwise.plans.lookup import Lookup
from shelfwise.plans.workspace import ScratchScope

ARCHIVE_BYTES = 16 << 20
ROWS_PER_BATCH = 256
READ_CHUNK_BYTES = 16 << 10

UNKNOWN_TIME = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
RECORD_ID_TEMPLATE = "<urn:x-page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id, url, html`` to archives of about ``archive_bytes`` in a new directory.

    Among duplicate payloads of at least ``min_revisit_bytes``, the page with the smallest id is the ``response`` and
    the others are ``revisit`` records. The optional ``fetched_at`` column sets the record date.

    A null html becomes an empty payload, a null or empty url becomes ``about:blank``, and a missing time becomes the
    epoch. Payloads are never truncated. Duplicate rows produce duplicate records. A row with a null id is written as
    a response that no revisit refers to. Extra columns are ignored, and empty input produces no records.
    """
    fetched_at = (
        col("fetched_at") if "fetched_at" in pages.columns else lit(None)
    ).try_cast("timestamp")
    fetched_at_utc = convert_timezone(
        current_timezone(), lit("UTC"), fetched_at.cast("timestamp_ntz")
    )
    date = coalesce(
        date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(UNKNOWN_TIME)
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        "page_id", "url", date.alias("date"), payload.alias("payload")
    )

    # SHA-1 has known collisions, so deduplicate on SHA-256 instead of the digest stored in the records.
    can_deduplicate = col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    records = records.withColumn("content", unhex(sha2("payload", 256)))
    first_page = F.min(when(can_deduplicate, struct("page_id", "date", "url")))
    with ScratchScope():
        duplicates = (
            records.groupBy("content")
            .agg(first_page.alias("first"), count("*").alias("n"))
            .where("n > 1")
        )
        records = Lookup(duplicates, "content", load="n").join(
            records, "first", how="left"
        )
        original = when(col("first.page_id") != col("page_id"), col("first"))
        records = records.select(
            "page_id", "url", "date", "payload", original.alias("original")
        )
        archives = records.mapInArrow(
            lambda batches: _pack_archives(batches, archive_bytes), "content binary"
        )
        # The text writer passes bytes through unchanged, and its line separator restores the zero byte that ``_pack_archives`` omits.
        archives.select(col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(path, lineSep="\0")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the archives in a directory, with the columns of ``RECORD_SCHEMA``.

    ``payload_bytes`` and the base32 SHA-1 ``payload_digest`` describe the full payload, even for a revisit record,
    whose own ``payload`` is null. A truncated archive or a payload digest mismatch fails the job.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for offset, length, data in _iter_gzip_members(
                    memoryview(content.as_buffer())
                ):
                    if record := _parse_record(data, with_payloads):
                        records.append(
                            {
                                "archive": archive_path,
                                "offset": offset,
                                "length": length,
                                **record,
                            }
                        )
                    if len(records) == ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records = []
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    schema = ", ".join(
        f"{field.name} {'bigint' if field.type == pa.int64() else field.type}"
        for field in RECORD_SCHEMA
    )
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_archives, schema)
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the URL to keep spaces and line breaks out of the header."""
    return quote(url, safe=URL_SAFE_CHARS) if url else UNKNOWN_URL


def _format_record(
    page_id: object, url: str | None, date: str, payload: bytes, original: dict | None
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": RECORD_ID_TEMPLATE.format(
            "unknown" if page_id is None else quote(str(page_id))
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = RECORD_ID_TEMPLATE.format(
            quote(str(original["page_id"]))
        )
        fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _pack_archives(
    batches: Iterator[pa.RecordBatch], archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per archive. Each ends with an empty gzip member whose last byte, always zero, is omitted."""

    def finalize_archive(members: bytearray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "content": pa.array(
                    [members + gzip.compress(b"", mtime=0)[:-1]], pa.binary()
                )
            }
        )

    archive = bytearray()
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            for page in batch.slice(start, ROWS_PER_BATCH).to_pylist():
                archive += zlib.compress(_format_record(**page), level=3, wbits=31)
                if len(archive) >= archive_bytes:
                    yield finalize_archive(archive)
                    archive = bytearray()
    if archive:
        yield finalize_archive(archive)


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    start = 0
    while start < len(archive):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        end = start
        while not decompressor.eof:
            if end == len(archive):
                raise ValueError(
                    f"the archive ends inside the record at offset {start}"
                )
            chunks.append(
                decompressor.decompress(archive[end : end + READ_CHUNK_BYTES])
            )
            end = min(end + READ_CHUNK_BYTES, len(archive))
        end -= len(decompressor.unused_data)
        yield start, end - start, b"".join(chunks)
        start = end


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lowercase name, and its body. The start line is skipped."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(data: bytes, with_payload: bool) -> dict | None:
    warc_headers, body = _parse_headers(data)
    record_type = warc_headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[: int(warc_headers["content-length"])])
    declared_digest = warc_headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if record_type == "response":
        size = len(payload)
        digest = _payload_digest(payload)
        if len(declared_digest) == len(digest) and declared_digest != digest:
            raise ValueError(
                f"the payload of {warc_headers['warc-record-id']} does not match its digest"
            )
    else:
        size = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
        digest = declared_digest
    return {
        "record_type": record_type,
        "record_id": warc_headers["warc-record-id"],
        "url": warc_headers["warc-target-uri"],
        "date": warc_headers["warc-date"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": warc_headers.get("warc-refers-to"),
        "payload": payload if with_payload and record_type == "response" else None,
    }
