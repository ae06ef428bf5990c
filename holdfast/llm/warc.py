"""Write pages to WARC 1.1 archives and read individual records back by byte range.

Each record is a separate gzip member, which allows random access. Tasks write archives directly
to shared storage under unique file names. A retried task writes new files, so only the files
referenced by the returned captures are part of the result.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import split_by_weight
from holdfast.llm.frames import arrow_schema, text_or_empty
from holdfast.llm.urls import surt_key
from holdfast.operators.skew import salted_join
from holdfast.runtime import materialize, get_shuffle_partitions, try_broadcast
from holdfast.sources.zone import FileZone

ARCHIVE_BYTES = 128 << 20
CAPTURE_SCHEMA = "url_key string, page_id long, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long,"
    " payload_digest string, refers_to long"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _GZIP_LEVEL = 31, 3
# Size of the archive range a task reads sequentially, and how much of it is in memory at once.
_SPAN_BYTES, _BYTES_AT_ONCE = 8 << 20, 1 << 20


def write_archives(
    pages: DataFrame,
    zone: FileZone,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return each record's location.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest
    ``page_id`` become response records and the rest become revisit records that refer to them. A
    row with a null ``page_id`` is always a response. Null HTML is written as an empty payload and a
    null URL as an empty target URI; characters not allowed in a URI are percent-encoded. Duplicate
    rows produce duplicate records, and other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        surt_key(F.col("url")).alias("url_key"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    by_content = records.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = materialize(originals.filter("copies > 1").drop("copies"))
    if broadcast_originals := try_broadcast(originals):
        records = records.join(broadcast_originals, "content", "left")
    else:
        records = salted_join(records, originals, ["content"], "left")
    records = records.withColumn(
        "original", F.expr("if(page_id < original.page_id, original, NULL)")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = arrow_schema(CAPTURE_SCHEMA)

    def generate_members(
        file: str, page_iter: Iterable[dict], captures: list[dict]
    ) -> Iterator[bytes]:
        offset = 0
        for page in page_iter:
            yield (member := compress(_format_record(page, warc_date)))
            location = {"file": file, "offset": offset, "length": len(member)}
            captures.append(
                {"url_key": page["url_key"], "page_id": page["page_id"], **location}
            )
            if (offset := offset + len(member)) >= archive_bytes:
                return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            file, captures = f"{uuid.uuid4().hex}.warc.gz", []
            zone.write(
                file, generate_members(file, chain([first_page], page_iter), captures)
            )
            yield pa.RecordBatch.from_pylist(captures, schema)

    return materialize(records.mapInArrow(write_partition, CAPTURE_SCHEMA))


def read_records(captures: DataFrame, zone: FileZone) -> DataFrame:
    """Read the record at each ``(file, offset, length)`` into a ``RECORD_SCHEMA`` DataFrame.

    Revisit records have a null ``payload`` but report the original payload's size and digest. A
    response whose payload does not match its digest raises an error.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_weight(batch["length"].to_numpy(), _BYTES_AT_ONCE):
                members = read_gzip_members(
                    zone, zip(*batch[chunk].to_pydict().values(), strict=True)
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, members)), schema
                )

    span_id = F.floor(F.col("offset") / _SPAN_BYTES)
    num_partitions = get_shuffle_partitions(captures.sparkSession)
    locations = captures.select("file", "offset", "length").repartition(
        num_partitions, "file", span_id
    )
    return locations.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def compress(data: bytes) -> bytes:
    """Compress ``data`` into a single gzip member."""
    return zlib.compress(data, _GZIP_LEVEL, _GZIP)


def read_gzip_members(
    zone: FileZone, locations: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Range-read and decompress the gzip member at each ``(file, offset, length)``."""
    for file, ranges in groupby(locations, itemgetter(0)):
        with zone.open(file) as stream:
            for _, offset, length in ranges:
                stream.seek(offset)
                yield zlib.decompress(stream.read(length), _GZIP)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation)


def _record_id(page: dict, content_hash: str) -> str:
    """Build a deterministic ID, so a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {content_hash} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers before the first blank line and the body, up to ``Content-Length``."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])]


def _parse_record(data: bytes) -> dict:
    warc_headers, block = _parse_headers(data)
    http_headers, payload = _parse_headers(block)
    is_response = warc_headers["WARC-Type"] == "response"
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
    }
