"""Read and write web pages as WARC 1.1 (ISO 28500), with one gzip member per record and deduplicated payloads."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from typing import Any
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    nullif,
    sha1,
    struct,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platewise import files
from platewise.llm.batches import iter_row_batches, limit_batch_bytes
from platewise.llm.expressions import text_or_empty
from platewise.llm.storage import (
    repartition_by_file,
    open_file,
    publish_file,
    read_manifest,
    write_manifest,
)
from platewise.operators.joins import Lookup, salted_join

DEFAULT_ARCHIVE_BYTES = 1_000_000_000
NO_URL = "about:blank"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def _header(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _capture_header_values(
    capture: Mapping[str, Any], digest: str
) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date, formatted as WARC header values."""
    url = _UNSAFE_IN_URL.sub(
        lambda match: f"%{ord(match[0]):02X}", capture["url"] or NO_URL
    )
    date = (
        datetime.fromtimestamp(capture["seconds"] or 0, timezone.utc)
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_id = uuid5(NAMESPACE_URL, f"{url} {date} {digest} {capture['page_id']}")
    return f"<{record_id.urn}>", url, date


def _format_record(page: Mapping[str, Any]) -> bytes:
    capture = page["capture"]
    original = page["original"]
    payload = page["payload"]
    digest = b32encode(bytes.fromhex(page["sha1"])).decode()
    record_id, url, date = _capture_header_values(capture, digest)
    http_header = _header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(
            zip(field_names, _capture_header_values(original, digest), strict=True)
        )
        fields |= {
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _header("WARC/1.1", fields) + block + _BLANK_LINE


def _take_until_size(members: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    for member in members:
        yield member
        if (n_bytes := n_bytes - len(member)) <= 0:
            return


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = DEFAULT_ARCHIVE_BYTES,
    compression_level: int = 3,
    time_column: str | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes the ``response``
    and the rest become ``revisit`` records. Duplicates are found by shuffling digests, so payloads are not
    shuffled unless the lookup table of duplicates is too large to broadcast.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Missing capture times default to 1970-01-01. Null ids sort last, ties on id are broken by URL
    and time, and exact duplicate rows produce identical records. Empty input produces an empty manifest.
    Pages are never split across records, and no other columns are read.
    """
    limit_batch_bytes(pages.sparkSession)
    folder_uri = files.uri(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(iter_row_batches(batches))
        members = (
            _compress_gzip_member(_format_record(page), compression_level)
            for page in rows
        )
        for file_index, first in enumerate(members):
            name = publish_file(
                folder_uri,
                file_index,
                ".warc.gz",
                _take_until_size(chain([first], members), archive_bytes),
            )
            yield pa.record_batch({"name": [name]})

    seconds = unix_seconds(
        (col(time_column) if time_column else lit(None)).cast("timestamp")
    )
    capture = struct(
        isnull("page_id").alias("is_unnamed"),
        "page_id",
        "url",
        seconds.alias("seconds"),
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        capture.alias("capture"), payload.alias("payload"), sha1(payload).alias("sha1")
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("capture").alias("original"), count("*").alias("n_captures"))
        .where(col("n_captures") > 1)
        .drop("n_captures")
    )
    records = Lookup.computed(originals).attach(captures, "sha1", "left")
    records = records.withColumn("original", nullif("original", "capture"))
    write_manifest(records.mapInArrow(write_partition, "name string"), folder)


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip file."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_record(record: bytes) -> dict[str, Any] | None:
    """Parse a response or revisit record, validating its declared length and digest. Return None for other types."""
    fields, body = _split_header(record)
    if not record.startswith(b"WARC/1.") or _parse_int(
        fields.get("content-length")
    ) != len(body) - len(_BLANK_LINE):
        raise ValueError("a gzip member is not one whole record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _split_header(body[: -len(_BLANK_LINE)])
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if is_response := fields["warc-type"] == "response":
        expected_digest = digest
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(
            fields["warc-date"].replace("Z", "+00:00")
        ),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int(http_fields.get("content-length"))
        ),
        "payload": payload if is_response else None,
    }


def _read_archive(uri: str) -> Iterator[dict[str, Any]]:
    archive_name = uri.rpartition("/")[2]
    with pa.BufferedInputStream(open_file(uri), _BATCH_BYTES) as stream:
        try:
            for offset, length, member in _iter_gzip_members(stream):
                if record := _parse_record(member):
                    yield record | {
                        "archive": archive_name,
                        "offset": offset,
                        "length": length,
                    }
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _to_record_batches(
    records: Iterable[Mapping[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        if (
            n_bytes := n_bytes + _ROW_BYTES + len(record["payload"] or b"")
        ) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def read_records(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read response and revisit records (see ``RECORD_SCHEMA``) from the archives in the ``uri`` column.

    Each archive is streamed by one task. ``offset`` and ``length`` locate a record in its archive. A revisit has
    the size and digest of the payload it references. A corrupt archive fails the job with its URI in the error.
    """
    schema = (
        RECORD_SCHEMA
        if with_payload
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = chain.from_iterable(batch["uri"].to_pylist() for batch in batches)
        return _to_record_batches(chain.from_iterable(map(_read_archive, uris)), schema)

    return repartition_by_file(archives.select("uri")).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Read the records that :func:`write_archives` wrote to a folder."""
    return read_records(read_manifest(spark, folder), with_payload)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's pages as ``page_id``, ``url``, ``captured_at`` and ``html``, resolving revisit payloads."""
    records = read_archives(spark, folder, with_payload=True)
    responses = records.where(col("record_type") == "response")
    revisits = read_archives(spark, folder).where(col("record_type") == "revisit")
    originals = Lookup.computed(revisits.select("payload_digest").distinct()).attach(
        responses, "payload_digest"
    )
    payloads = originals.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    pages = responses.unionByName(
        salted_join(revisits, payloads, ["payload_digest"], "left")
    )
    return pages.select(
        "page_id", "url", "captured_at", col("payload").cast("string").alias("html")
    )
