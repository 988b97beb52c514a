"""Read GTFS schedule archives on the executors, since Spark has no reader for zip members.

Python only decompresses members and splits them into string fields, which are emitted in bounded Arrow batches.
Casting, deduplication and all joins happen in Spark. A corrupt archive never affects other archives.

An archive is passed either as bytes in ``content`` or as a file referenced by ``uri``. For a URI, only the central
directory and the requested members are fetched, so the file can be any size and different tasks can read its members.
"""

import contextlib
import csv
import datetime
import hashlib
import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitloom.partitioning import repartition_for_explode, repartition_for_parsing
from transitloom.sources.ranged_file import open_ranged
from transitloom.workspace import stage

# The members and columns that determine an archive's service date range.
SERVICE_DATE_COLUMNS = {
    "calendar.txt": ("start_date", "end_date"),
    "calendar_dates.txt": ("date",),
}

BATCH_ROWS = 50_000
_IN_MEMORY_BYTES = 2**25

# Even a chunk of a few lines uses kilobytes while buffered, so flush after this many regardless of row count.
MAX_CHUNKS_PER_BATCH = 256

# Up to this size, Python parses a member faster than Arrow can initialize its reader.
_TINY_MEMBER_BYTES = 2**12

# Target uncompressed bytes per task when reading archives by URI. A larger member gets its own task.
_TASK_BYTES = 2**27

Opener = Callable[[], IO[bytes]]

# Errors that the zip and decompression modules raise for corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def get_body_column(archives: DataFrame) -> str:
    """Return the name of the column used to open the archives: ``content`` or ``uri``."""
    return "content" if "content" in archives.columns else "uri"


def repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition archives across all cores. The size of a URI listing does not reflect its processing cost."""
    return (
        repartition_for_parsing(archives)
        if get_body_column(archives) == "content"
        else repartition_for_explode(archives)
    )


def summarise_archives(archives: DataFrame, digest: bool = False) -> DataFrame:
    """Replace the body column with ``begin_date``, ``end_date`` and ``status``; other columns pass through.

    The status is 'unreadable', 'no_dates' or 'ok'. With ``digest``, usable archives also get a
    ``members_digest``, which matches if and only if they have the same members with the same bytes.
    """
    body_column = get_body_column(archives)
    passthrough_schema = archives.drop(body_column).schema
    summary_ddl = "begin_date DATE, end_date DATE, status STRING, members_digest STRING"
    arrow_types = (pa.date32(), pa.date32(), pa.string(), pa.string())
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(summary_ddl).fields
    )
    passthrough_names = passthrough_schema.names
    output_names = schema.names

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            summaries = [
                _summarize_archive(body.as_py(), digest) for body in batch[body_column]
            ]
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*summaries), arrow_types)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *columns], names=output_names
            )

    summaries = repartition_archives(archives).mapInArrow(summarize_batches, schema)
    return summaries if digest else summaries.drop("members_digest")


def read_members(
    archives: DataFrame, members: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read the requested CSV members and columns from every usable archive in one pass.

    Returns one row per data line: ``agency``, ``gtfs_file``, ``member``, ``row_no`` (1-based) and the columns
    as strings, null if empty or missing. Missing or corrupt members produce no rows; see `find_corruption`.
    """
    sources = archives.select("agency", "gtfs_file", get_body_column(archives))
    if get_body_column(archives) == "uri":
        return read_listed_members(
            stage(list_members(sources).filter(F.col("member").isin(*members))), members
        )
    return _read_lines(
        repartition_for_parsing(sources).withColumn(
            "member", F.lit(None).cast("string")
        ),
        members,
    )


def list_members(archives: DataFrame) -> DataFrame:
    """List the central directory entries of each usable archive referenced by URI.

    Returns one row per ``member``, with its ``offset`` in the file, ``compressed_bytes`` and ``size_bytes``,
    plus the archive's ``agency``, ``gtfs_file`` and ``uri``.
    """
    sources = archives.select("agency", "gtfs_file", "uri")
    entry_schema = StructType.fromDDL(
        "member STRING, offset BIGINT, compressed_bytes BIGINT, size_bytes BIGINT"
    )
    output_names = [*sources.columns, *entry_schema.names]

    def read_central_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened_archives = enumerate(
                map(_open_usable_archive, batch["uri"].to_pylist())
            )
            entries = (
                (
                    row_index,
                    name,
                    entry.header_offset,
                    entry.compress_size,
                    entry.file_size,
                )
                for row_index, archive in opened_archives
                for name, entry in (archive.NameToInfo.items() if archive else ())
            )
            for chunk in itertools.batched(entries, BATCH_ROWS):
                row_indices, *columns = map(list, zip(*chunk))
                yield pa.record_batch(
                    [*batch.take(row_indices).columns, *columns], names=output_names
                )

    return repartition_archives(sources).mapInArrow(
        read_central_directories,
        StructType(sources.schema.fields + entry_schema.fields),
    )


def read_listed_members(
    listing: DataFrame, members: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read members like `read_members`, using a stored `list_members` result.

    Each large member gets its own task. Small members share tasks based on their total size.
    """
    requested = listing.filter(F.col("member").isin(*members))
    is_large = F.col("size_bytes") >= _TASK_BYTES
    num_large, small_bytes = requested.agg(
        F.count_if(is_large), F.sum(F.when(~is_large, F.col("size_bytes")))
    ).first()
    num_small_tasks = max(
        (small_bytes or 0) // _TASK_BYTES,
        listing.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = requested.filter(~is_large).repartition(num_small_tasks)
    if num_large:
        repartitioned = (
            requested.filter(is_large)
            .repartitionByRange(num_large, F.desc("size_bytes"), "uri", "member")
            .union(repartitioned)
        )
    return _read_lines(
        repartitioned.select("agency", "gtfs_file", "uri", "member"), members
    )


def find_corruption(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Report what `read_members` skips, replacing the body column with ``status``, ``member`` and ``reason``.

    An unusable archive produces one 'unreadable' or 'no_dates' row. A usable archive produces a 'damaged_member' row
    for each requested member that fails decompression or its checksum. Members are verified without being parsed.
    """
    body_column, members = get_body_column(archives), tuple(members)
    passthrough_schema = archives.drop(body_column).schema
    schema = StructType(
        passthrough_schema.fields
        + StructType.fromDDL("status STRING, member STRING, reason STRING").fields
    )
    passthrough_names = passthrough_schema.names
    output_names = schema.names

    def find_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = enumerate(body.as_py() for body in batch[body_column])
            if errors := [
                (row_index, *error)
                for row_index, body in bodies
                for error in _iter_archive_errors(body, members)
            ]:
                row_indices, *error_columns = zip(*errors)
                columns = (
                    batch.select(passthrough_names).take(list(row_indices)).columns
                )
                yield pa.record_batch(
                    [
                        *columns,
                        *(pa.array(values, pa.string()) for values in error_columns),
                    ],
                    names=output_names,
                )

    return repartition_archives(archives).mapInArrow(find_errors, schema)


def _read_lines(sources: DataFrame, members: Mapping[str, Sequence[str]]) -> DataFrame:
    """Read the CSV lines for each (agency, archive name, body, member) row of ``sources``.

    A non-null member must belong to a usable archive. A null member validates the archive and reads all ``members``.
    """
    members = {member: tuple(columns) for member, columns in members.items()}
    fields = list(dict.fromkeys(itertools.chain(*members.values())))
    schema = "agency STRING, gtfs_file STRING, member STRING, row_no BIGINT"
    schema += "".join(f", `{field}` STRING" for field in fields)

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {
            member: _MemberBuffer(member, columns, fields)
            for member, columns in members.items()
        }
        for row in (row for batch in batches for row in zip(*batch.columns)):
            agency, name, body, member = (value.as_py() for value in row)
            if member:
                yield from buffers[member].add(
                    agency, name, zipfile.ZipFile(_stream(body))
                )
            elif archive := _open_usable_archive(body):
                for buffer in buffers.values():
                    yield from buffer.add(agency, name, archive)
        for buffer in buffers.values():
            yield from buffer.flush()

    return sources.mapInArrow(extract_members, schema)


class _LineChunk(NamedTuple):
    """A range of consecutive lines in one archive member, starting at offset ``skipped``."""

    agency: str
    name: str
    skipped: int
    length: int


class _MemberBuffer:
    """Buffers one member's lines from many archives into batches of about `BATCH_ROWS`.

    Arrow's CSV reader handles all but tiny members. It rejects ragged rows and invalid UTF-8, so Python's
    reader, which is about 20 times slower, is the fallback and resumes where Arrow failed.
    """

    def __init__(self, member: str, columns: Sequence[str], fields: Sequence[str]):
        self.member = member
        self.columns = columns
        self.fields = fields
        self.blocks: list[pa.RecordBatch] = []
        self.lines: list[tuple[str, ...]] = []
        self.block_runs: list[_LineChunk] = []
        self.line_runs: list[_LineChunk] = []
        self.size = 0

    def add(
        self, agency: str, name: str, archive: zipfile.ZipFile
    ) -> Iterator[pa.RecordBatch]:
        try:
            opener = _verified_member_opener(archive, self.member)
        except _CORRUPTION_ERRORS:
            return
        rows_read = 0
        if opener and archive.getinfo(self.member).file_size > _TINY_MEMBER_BYTES:
            with contextlib.suppress(pa.ArrowInvalid):
                for batch in _iter_csv_batches(opener, self.columns):
                    self.blocks.append(batch)
                    yield from self._note(
                        self.block_runs, _LineChunk(agency, name, rows_read, len(batch))
                    )
                    rows_read += len(batch)
                return
        lines = itertools.islice(_iter_csv_lines(opener, self.columns), rows_read, None)
        while chunk := list(itertools.islice(lines, BATCH_ROWS)):
            self.lines += chunk
            yield from self._note(
                self.line_runs, _LineChunk(agency, name, rows_read, len(chunk))
            )
            rows_read += len(chunk)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        agencies, names, chunk_starts, lengths = zip(*self.block_runs, *self.line_runs)
        chunk_indices = np.repeat(np.arange(len(lengths)), lengths)
        offsets = np.add(chunk_starts, lengths) - np.cumsum(lengths)
        columns = {
            "agency": pa.array(agencies, pa.string()).take(chunk_indices),
            "gtfs_file": pa.array(names, pa.string()).take(chunk_indices),
            "member": pa.repeat(self.member, self.size),
            "row_no": pa.array(
                np.arange(1, self.size + 1) + offsets[chunk_indices], pa.int64()
            ),
            **dict.fromkeys(self.fields, pa.nulls(self.size, pa.string())),
        }
        for index, column in enumerate(self.columns):
            line_values = pa.array(
                [line[index] or None for line in self.lines], pa.string()
            )
            columns[column] = pa.concat_arrays(
                [*(batch[index] for batch in self.blocks), line_values]
            )
        self.blocks, self.lines, self.block_runs, self.line_runs, self.size = (
            [],
            [],
            [],
            [],
            0,
        )
        yield pa.record_batch(columns)

    def _note(
        self, runs: list[_LineChunk], chunk: _LineChunk
    ) -> Iterator[pa.RecordBatch]:
        runs.append(chunk)
        self.size += chunk.length
        if self.size >= BATCH_ROWS or len(runs) >= MAX_CHUNKS_PER_BATCH:
            yield from self.flush()


def _stream(body: bytes | str) -> IO[bytes]:
    return open_ranged(body) if isinstance(body, str) else io.BytesIO(body)


def _summarize_archive(body: bytes | str, digest: bool) -> tuple:
    try:
        archive = zipfile.ZipFile(_stream(body))
        dates = set(_iter_service_dates(archive))
    except _CORRUPTION_ERRORS:
        return None, None, "unreadable", None
    if not dates:
        return None, None, "no_dates", None
    return (
        min(dates),
        max(dates),
        "ok",
        _members_digest(archive, body) if digest else None,
    )


def _iter_archive_errors(
    body: bytes | str, members: Sequence[str]
) -> Iterator[tuple[str, str | None, str | None]]:
    archive = _open_usable_archive(body)
    if archive is None:
        yield _summarize_archive(body, digest=False)[2], None, None
        return
    for member in members:
        try:
            _verified_member_opener(archive, member)
        except _CORRUPTION_ERRORS as error:
            yield "damaged_member", member, str(error) or type(error).__name__


def _open_usable_archive(body: bytes | str) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(_stream(body))
        return archive if any(_iter_service_dates(archive)) else None
    except _CORRUPTION_ERRORS:
        return None


def _iter_service_dates(archive: zipfile.ZipFile) -> Iterator[datetime.date]:
    tables = [
        _iter_csv_lines(_verified_member_opener(archive, name), columns)
        for name, columns in SERVICE_DATE_COLUMNS.items()
    ]
    for text in itertools.chain.from_iterable(itertools.chain(*tables)):
        if len(text) == 8 and text.isascii() and text.isdigit():
            try:
                yield datetime.date.fromisoformat(text)
            except ValueError:
                continue


def _members_digest(archive: zipfile.ZipFile, body: bytes | str) -> str:
    try:
        member_digests = [
            (
                entry.filename,
                hashlib.file_digest(archive.open(entry), "sha256").hexdigest(),
            )
            for entry in archive.infolist()
        ]
    except _CORRUPTION_ERRORS:
        return hashlib.file_digest(_stream(body), "sha256").hexdigest()
    return hashlib.sha256(ascii(sorted(member_digests)).encode()).hexdigest()


def _verified_member_opener(archive: zipfile.ZipFile, member: str) -> Opener | None:
    """Return a callable that opens the member, or None if it is missing.

    The checksum is verified first, so corruption is detected before any line is parsed.
    """
    if member not in archive.NameToInfo:
        return None
    with archive.open(member) as stream:
        content = stream.read(_IN_MEMORY_BYTES)
        if len(content) < _IN_MEMORY_BYTES:
            return partial(io.BytesIO, content)
        while content:
            content = stream.read(_IN_MEMORY_BYTES)
    return partial(archive.open, member)


def _read_header_and_lines(opener: Opener) -> tuple[list[str], Iterator[list[str]]]:
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(io.TextIOWrapper(opener(), "utf-8-sig", "replace", newline=""))
    lines = (line for line in reader if len(line) > 1 or (line and line[0].strip()))
    return [name.strip() for name in next(lines, [])], lines


def _iter_csv_lines(
    opener: Opener | None, columns: Sequence[str]
) -> Iterator[tuple[str, ...]]:
    """Iterate over the requested columns of each non-blank line, using '' for missing values."""
    if opener is None:
        return iter(())
    header, lines = _read_header_and_lines(opener)
    # Pad short lines. Columns missing from the header map to the last padding field.
    padding = [""] * (len(header) + 1)
    select_fields = itemgetter(
        *(header.index(name) if name in header else -1 for name in columns), -1
    )
    return (select_fields(line + padding) for line in lines)


def _iter_csv_batches(
    opener: Opener, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read the columns as Arrow batches, using null for missing values. Raises ``ArrowInvalid`` on a malformed line."""
    header, _ = _read_header_and_lines(opener)
    if len(header) < 2:
        raise pa.ArrowInvalid("with one column, blank lines look like values")
    arrow_columns = [
        f"f{header.index(name)}" if name in header else f"no {name}" for name in columns
    ]
    reader = arrow_csv.open_csv(
        _CrlfSafeStream(opener()),
        arrow_csv.ReadOptions(use_threads=False, autogenerate_column_names=True),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            include_columns=arrow_columns,
            include_missing_columns=True,
            column_types=dict.fromkeys(arrow_columns, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    return (batch.slice(0 if index else 1) for index, batch in enumerate(reader))


class _CrlfSafeStream(io.BufferedIOBase):
    """A stream that never splits a CRLF across reads. Arrow would otherwise drop the LF, even inside quotes."""

    def __init__(self, stream: IO[bytes]):
        self._stream, self._held_back = stream, b""

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        data = self._held_back + self._stream.read(size - len(self._held_back))
        block = data.rstrip(b"\r") or data
        self._held_back = data[len(block) :]
        return block
