"""Read and write web pages as WARC 1.1 archives with one gzip member per record."""

import itertools
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.task_files import (
    new_file,
    open_file,
    publish_files,
    validate_output_folder,
)
from transitloom.partitioning import repartition_for_explode
from transitloom.workspace import stage_lookup

_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_READ_BYTES = 2**14
_BATCH_BYTES = 2**22

# Placeholder for pages without a URL, since response records require a target URI.
_NO_URL = "about:blank"

_RAW_RECORD_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, warc_head BINARY, http_head BINARY, payload BINARY"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return ``archive`` and ``records`` per file.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is stored as a response, and the others as revisit records that refer
    to it and omit the payload. Duplicate rows each get a record of the same type, and a page without an id is always
    a response. Spaces and control characters in URLs are percent-encoded. Null timestamps default to 1970-01-01 UTC.
    Other columns are ignored, and empty input produces no files. The output folder must not already contain files.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        _escape_url(F.coalesce(F.nullif("url", F.lit("")), F.lit(_NO_URL))).alias(
            "url"
        ),
        _warc_date(captured_at).alias("date"),
    )
    captures = pages.select(
        capture.alias("capture"),
        F.sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max("capture").alias("original"),
            F.min("capture.page_id").alias("first_id"),
        )
        .filter(F.col("first_id") < F.col("original.page_id"))
    )
    records = captures.join(stage_lookup(originals), "digest", "left").select(
        _serialize_record().alias("record")
    )
    write_partition = partial(
        _write_records,
        validate_output_folder(pages.sparkSession, folder),
        archive_bytes,
    )
    return publish_files(
        records.mapInArrow(write_partition, "archive STRING, records BIGINT"), "archive"
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files at the URIs in the ``archive`` column, returning one row per response or revisit record.

    Columns: ``archive``, ``offset`` and ``length`` of the gzip member, ``record_type``, ``page_id``, ``url``,
    ``captured_at``, ``refers_to`` (a revisit's original page), ``payload`` (empty for a revisit), and
    ``payload_bytes`` and ``payload_digest`` of the full payload. The last two are computed for responses and
    read from the headers for revisits. A corrupt archive raises an error instead of silently dropping records.
    """
    raw_records = repartition_for_explode(archives.select("archive")).mapInArrow(
        _read_records, _RAW_RECORD_SCHEMA
    )
    record_type = _extract_header("warc_head", "WARC-Type")
    is_response = record_type == "response"
    declared_bytes = _extract_header("http_head", "Content-Length").try_cast("long")
    declared_digest = F.lower(
        F.substring_index(_extract_header("warc_head", "WARC-Payload-Digest"), ":", -1)
    )
    return raw_records.select(
        "archive",
        "offset",
        "length",
        record_type.alias("record_type"),
        _extract_header("warc_head", "WARC-Page-ID").try_cast("long").alias("page_id"),
        _extract_header("warc_head", "WARC-Target-URI").alias("url"),
        _extract_header("warc_head", "WARC-Date")
        .try_cast("timestamp")
        .alias("captured_at"),
        _extract_header("warc_head", "WARC-Refers-To-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
        "payload",
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    ).filter(F.col("record_type").isin("response", "revisit"))


def _escape_url(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"
    escaped_chars = F.transform(
        F.split(url, ""),
        lambda char: F.when(
            char.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(char))
        ).otherwise(char),
    )
    return F.when(url.rlike(unsafe_pattern), F.array_join(escaped_chars, "")).otherwise(
        url
    )


def _warc_date(timestamp: Column) -> Column:
    seconds = F.coalesce(F.unix_seconds(timestamp.cast("timestamp")), F.lit(0))
    utc = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.concat(F.replace(utc.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def _serialize_record() -> Column:
    """Serialize a ``capture`` as a WARC response, or as a revisit if it duplicates the payload of an ``original``."""
    capture = F.col("capture")
    digest = F.col("digest")
    is_revisit = capture.page_id < F.col("original.page_id")
    original = F.when(is_revisit, F.col("original"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    block = F.concat(
        _format_headers("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, digest)),
        "WARC-Refers-To-Date": original.date,
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Page-ID": original.page_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    return F.concat(_format_headers("WARC/1.1", warc_fields), block, F.lit(b"\r\n\r\n"))


def _record_id(capture: Column, digest: Column) -> Column:
    """Build a name-based UUID so that revisits can reference their original and reruns write identical records."""
    name_hash = F.md5(
        F.concat_ws(" ", capture.page_id, capture.url, capture.date, digest)
    )
    return F.regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _extract_header(headers_col: str, name: str) -> Column:
    return F.get(
        F.regexp_extract_all(
            F.col(headers_col).cast("string"), F.lit(rf"\n(?i){name}:[ \t]*([^\r\n]*)")
        ),
        0,
    )


def _write_records(
    folder_uri: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    for first_record in records:
        with new_file(folder_uri, ".warc.gz") as (uri, stream):
            for count, record in enumerate(itertools.chain([first_record], records), 1):
                stream.write(zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS))
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [uri], "records": [count]})


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (
        uri for batch in batches for uri in batch["archive"].drop_null().to_pylist()
    ):
        rows, buffered_bytes = [], 0
        for offset, length, record in _gzip_members(uri):
            warc_headers, _, block = record.removesuffix(b"\r\n\r\n").partition(
                b"\r\n\r\n"
            )
            http_headers, _, payload = block.partition(b"\r\n\r\n")
            location = {"archive": uri, "offset": offset, "length": length}
            rows.append(
                {
                    **location,
                    "warc_head": warc_headers,
                    "http_head": http_headers,
                    "payload": payload,
                }
            )
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    with pa.input_stream(open_file(uri), compression=None, buffer_size=2**20) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (pending := pending or stream.read(_READ_BYTES)):
                    raise EOFError(f"{uri} ends within the record at byte {offset}")
                chunks.append(decompressor.decompress(pending))
                length += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
            yield offset, length, b"".join(chunks)
            offset += length
