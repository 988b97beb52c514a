"""Tests for reading archives from tables and folders. The corrupt archives are synthetic test data."""

import io
import random
import zipfile
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.brute_force import feeds
from tests.expected import expected_rows
from tests.support import assert_rows, collect, day, make_input_df, make_zip
from transitloom.operators import timetable
from transitloom.operators.catalog import build_catalog, identify_archives
from transitloom.plans.archives import feed_catalog
from transitloom.plans.timelines import feed_timeline_forward
from transitloom.sources import zip_members
from transitloom.sources.archive_folder import write_archive_folder
from transitloom.sources.tables import read_table
from transitloom.sources.zip_members import read_members

CALENDAR = (
    "service_id,start_date,end_date\n007,20230101,20230228\n7,20230201,20230331\n"
)


def archives(spark, files):
    rows = [
        {"path": f"metro/{name}", "content": content} for name, content in files.items()
    ]
    return identify_archives(make_input_df(spark, "feed_archives", rows))


def test_catalog_reports_file_date_service_range_and_status(spark):
    with_extra_date = {"calendar.txt": CALENDAR, "calendar_dates.txt": "date\n20230402"}
    with_bom = {"calendar.txt": "\ufeffstart_date,end_date\r\n20230301,TBD"}
    cases = {
        "20230101.zip": (make_zip({"calendar.txt": CALENDAR}), "01-01 01-01 03-31 ok"),
        "20230115.zip": (make_zip(with_extra_date), "01-15 01-01 04-02 ok"),
        "20230201-1.zip": (
            make_zip({"calendar_dates.txt": "date\n20230209\n20230205"}),
            "02-01 02-05 02-09 ok",
        ),
        "feed_20230301.zip": (make_zip(with_bom), "03-01 03-01 03-01 ok"),
        "current.zip": (make_zip({"calendar.txt": CALENDAR}), "- 01-01 03-31 ok"),
        "20230401.zip": (
            make_zip({"Calendar.txt": CALENDAR, "x/calendar.txt": CALENDAR}),
            "04-01 - - no_dates",
        ),
        "20230501.zip": (b"<html>Not found</html>", "05-01 - - unreadable"),
        "20230601.zip": (b"", "06-01 - - unreadable"),
    }
    catalog = collect(
        build_catalog(
            archives(spark, {name: content for name, (content, _) in cases.items()})
        )
    )
    assert len(catalog) == len(cases)
    for row in catalog:
        *dates, status = cases[row.gtfs_file][1].split()
        expected = [None if text == "-" else day(text) for text in dates]
        assert row.key("gtfs_file_date", "begin_date", "end_date", "status") == (
            *expected,
            status,
        )


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_single_byte_corruption_never_fails_job_or_returns_wrong_rows(spark, method):
    valid = make_zip({"calendar.txt": CALENDAR, "stops.txt": "stop_id\nA\nB\n"}, method)
    files = {
        f"{i}.zip": valid[:i] + bytes([valid[i] ^ 0xFF]) + valid[i + 1 :]
        for i in range(len(valid))
    }
    date_ranges = {
        row.key("begin_date", "end_date")
        for row in collect(build_catalog(archives(spark, files)))
    }
    assert date_ranges == {(day("01-01"), day("03-31")), (None, None)}
    rows = collect(read_members(archives(spark, files), {"stops.txt": ["stop_id"]}))
    assert {row.key("row_no", "stop_id") for row in rows} == {(1, "A"), (2, "B")}


@pytest.mark.parametrize("flaw", [b"", b"short\n", b"a,b,c,d\n", b"\xff,b,c\n"])
def test_large_member_matches_reference_with_or_without_malformed_row(spark, flaw):
    rng = random.Random(2)
    names = ["plain", '"a, ""b""\r\nc"', '""', " padded ", 'mid"quote', "é"]
    body = [
        f"{i:07},{rng.choice(names)},NULL{rng.choice(['', chr(13), chr(10)])}\n"
        for i in range(70_000)
    ]
    head = "".join(body[:-500]).encode()
    tail = "".join(body[-500:]).encode()
    member = "\ufeffstop_id,stop_name,note\n".encode() + head + flaw + tail
    content = make_zip({"calendar.txt": CALENDAR, "stops.txt": member})
    columns = ["note", "absent", "stop_name", "stop_id"]
    actual = (
        read_members(archives(spark, {"a.zip": content}), {"stops.txt": columns})
        .drop("member")
        .toArrow()
    )
    expected = feeds.lines(
        feeds.archive("metro", "a.zip", content), "stops.txt", *columns
    )
    assert actual.sort_by("row_no").to_pylist() == expected


@pytest.mark.parametrize("name", ["y\r\nz", "y\r\r\nz"])
def test_quoted_newline_is_preserved_at_block_boundary(spark, name):
    def make_csv(shift):
        head = "stop_id,stop_name\n" + "".join(
            f"{n:07},{'x' * 91}\n" for n in range(10_000)
        )
        line = f'edge,"{name}"\n'
        padding = 2**20 + shift - len(head) - line.index("\n") - len("fill,\n")
        return f"{head}fill,{'x' * padding}\n{line}last,stop\n"

    files = {
        f"{shift}.zip": make_zip(
            {"calendar.txt": CALENDAR, "stops.txt": make_csv(shift)}
        )
        for shift in range(-2, 3)
    }
    rows = collect(timetable.stops(archives(spark, files)).filter("stop_id = 'edge'"))
    assert [row.stop_name for row in rows] == [name] * len(files)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a", "é", " ", ",", ",", '"', "\n", "\r", "\r\n", "\x00", "\ufeff"]
        ),
        max_size=14,
    )
)
def test_fallback_parser_matches_arrow_parser_on_well_formed_csv(tokens):
    reopen = partial(io.BytesIO, ("one,two\n" + "".join(tokens)).encode())
    try:
        batches = list(zip_members._iter_csv_batches(reopen, ["one", "two"]))
    except pa.ArrowInvalid:
        return
    lines = [
        tuple(field or None for field in line[:2])
        for line in zip_members._iter_csv_lines(reopen, ["one", "two"])
    ]
    assert [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ] == lines


def test_folder_catalog_matches_table_catalog(spark, built, tmp_path):
    folder = tmp_path / "saved feeds é"
    write_archive_folder(read_table(spark, built.folder, "feed_archives"), str(folder))
    written = {
        str(path.relative_to(folder)): path.read_bytes() for path in folder.glob("*/*")
    }
    assert written == {row.path: row.content for row in built.rows("feed_archives")}
    assert_rows(
        feed_catalog(spark, built.folder, folder=str(folder)),
        expected_rows("feed_catalog", built),
    )


def test_write_archive_folder_rejects_path_traversal(spark, tmp_path):
    files_df = make_input_df(
        spark, "feed_archives", [{"path": "../outside.zip", "content": b""}]
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="not a plain relative path"
    ):
        write_archive_folder(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside.zip").exists()


def test_timeline_job_writes_both_timelines_and_rejected_archives(
    spark, built, tmp_path
):
    feed_timeline_forward(spark, built.folder, str(tmp_path))
    resolved = [
        row.without("output", "gtfs_file_date")
        for row in feeds.timeline(built, "forward", "resolved")
    ]
    rejected = [
        row.pick(*feeds.VERSION_COLUMNS[:3], "status")
        for row in feeds.catalog(built)
        if row.status != "ok"
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "timeline_resolved")), resolved)
    assert_rows(spark.read.parquet(str(tmp_path / "rejected_archives")), rejected)
    assert spark.read.parquet(str(tmp_path / "timeline_raw")).count() == len(
        feeds.get_valid_archives(built)
    )


@pytest.mark.parametrize("name", ["Main", "Main" * 2000], ids=["tiny", "long line"])
def test_member_buffer_flushes_small_members_incrementally(name):
    archive = zipfile.ZipFile(
        io.BytesIO(make_zip({"stops.txt": f"stop_id,stop_name\nA,{name}\n"}))
    )
    buffer = zip_members._MemberBuffer("stops.txt", ["stop_name"], ["stop_name"])
    batches = [
        batch for i in range(1000) for batch in buffer.add("metro", f"{i}.zip", archive)
    ]
    assert sum(map(len, batches)) > 700
    table = pa.Table.from_batches([*batches, *buffer.flush()]).select(
        ["gtfs_file", "row_no", "stop_name"]
    )
    assert [tuple(row.values()) for row in table.to_pylist()] == [
        (f"{i}.zip", 1, name) for i in range(1000)
    ]
