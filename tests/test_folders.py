"""Tests for folders of zip archives: batch listing, streaming, range reads and in-place refresh."""

import os
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, In, IsNotNull

from tests.brute_force import feeds, listings
from tests.expected import expected_rows
from tests.support import (
    assert_rows,
    collect,
    day,
    parse_timestamp,
    write_tables,
    make_zip,
)
from transitloom.functions.dates import parse_month_name_date
from transitloom.jobs import JOBS
from transitloom.operators import downloads, timetable
from transitloom.operators.catalog import build_catalog
from transitloom.plans.archives import load_archives
from transitloom.sources import ranged_file, zip_members
from transitloom.sources.archive_source import (
    FolderArrivals,
    FolderListing,
    register_archive_source,
)
from transitloom.sources.tables import SCHEMAS
from transitloom.workspace import Output

CALENDAR = "service_id,start_date,end_date\nwk,20230101,20231231\n"
ARCHIVE = make_zip({"calendar.txt": CALENDAR})


def save(root, path, content=ARCHIVE, seconds=None):
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    if seconds:
        os.utime(file, (seconds, seconds))
    return file


def read_folder_contents(root):
    return {str(file.relative_to(root)): file.read_bytes() for file in root.glob("*/*")}


def paths_read(reader, partitions):
    return sorted(
        path
        for part in partitions
        for batch in reader.read(part)
        for path in batch["path"].to_pylist()
    )


def test_agency_filter_pushdown_prunes_folders(spark, tmp_path):
    for path in (
        "a/1.zip",
        "a/_2.zip",
        "a/notes.txt",
        "b 100%/1.zip",
        "c/1.zip",
        "loose.zip",
    ):
        save(tmp_path, path, b"", seconds=86_400)
    reader = FolderListing({"path": str(tmp_path), "pushdown": "true"})
    unsupported_filter = IsNotNull(("path",))
    filters = [
        In(("agency",), ("a", "c", "..", None)),
        unsupported_filter,
        EqualTo(("agency",), "a"),
    ]
    assert list(reader.pushFilters(filters)) == [unsupported_filter]
    assert [partition.value for partition in reader.partitions()] == [["a"]]

    def load_listing(**options):
        return spark.read.format(register_archive_source(spark)).load(
            str(tmp_path), **options
        )

    filtered_df = load_listing(pushdown=True).filter(
        "agency IN ('b 100%', 'absent', 'loose.zip', '../x')"
    )
    assert "Filter " not in filtered_df._jdf.queryExecution().executedPlan().toString()
    expected = dict(
        path="b 100%/1.zip",
        agency="b 100%",
        size_bytes=0,
        modified_at=parse_timestamp("1970-01-02"),
    )
    assert_rows(
        filtered_df, [dict(expected, uri=(tmp_path / expected["path"]).as_uri())]
    )
    reused_df = load_listing()
    assert sorted(row.path for row in collect(reused_df.filter("agency = 'a'"))) == [
        "a/1.zip",
        "a/_2.zip",
    ]
    assert reused_df.count() == 4


def test_stream_emits_new_files_once_and_detects_backdated_files(tmp_path):
    reader = FolderArrivals({"path": str(tmp_path)})
    offsets = [reader.initialOffset()]

    def read_next_batch():
        offsets.append(reader.latestOffset())
        return paths_read(reader, reader.partitions(*offsets[-2:]))

    for path in ("a/1.zip", "b/1.zip"):
        save(tmp_path, path, seconds=100)
    assert (read_next_batch(), read_next_batch()) == (["a/1.zip", "b/1.zip"], [])
    save(tmp_path, "a/2.zip", seconds=200)
    assert read_next_batch() == ["a/2.zip"]
    save(tmp_path, "a/3.zip", seconds=300)
    assert paths_read(reader, reader.partitions(*offsets[-2:])) == ["a/2.zip"]
    save(tmp_path, "b/0.zip", seconds=50)
    assert read_next_batch() == ["a/3.zip", "b/0.zip", "b/1.zip"]


def test_streaming_timeline_processes_folder_changes_incrementally(spark, tmp_path):
    def run_stream():
        timeline_df = JOBS["stream_folder_timeline"](
            spark, "no tables", str(tmp_path), str(tmp_path / "zips")
        )
        return sorted(
            row.key("agency", "gtfs_file", "real_end_date")
            for row in collect(timeline_df)
        )

    for path in ("a/20230601.zip", "b/20230101.zip"):
        save(tmp_path / "zips", path)
    assert run_stream() == [
        ("a", "20230601.zip", day("12-31")),
        ("b", "20230101.zip", day("12-31")),
    ]
    save(tmp_path / "zips", "a/20230101.zip", seconds=100)
    save(tmp_path / "zips", "b/20230101.zip", b"")
    assert run_stream() == [
        ("a", "20230101.zip", day("05-31")),
        ("a", "20230601.zip", day("12-31")),
    ]
    assert Output(spark, str(tmp_path)).read("catalog").count() == 4


@pytest.fixture
def huge_archive(tmp_path):
    """Create a 5 GiB zip as a sparse file, so the gap between its members uses no disk space."""
    file = save(tmp_path, "big é/20230101.zip")
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("calendar.txt", CALENDAR)
        archive.writestr("routes.txt", "route_id\n7\n")
        archive.start_dir = 5 * 2**30
        for member, column in (("stops.txt", "stop_id"), ("trips.txt", "trip_id")):
            archive.writestr(member, "\n".join([column, *map(str, range(3000))]))
    return file


def test_archive_over_2gb_is_read_with_one_task_per_large_member(
    spark, huge_archive, monkeypatch
):
    monkeypatch.setattr(zip_members, "_TASK_BYTES", 10_000)
    archives_df = load_archives(spark, "no tables", str(huge_archive.parents[1]))
    assert (
        archives_df.first().size_bytes > 2**32
        and build_catalog(archives_df).first().status == "ok"
    )
    lines_df = timetable.unpack(archives_df, "routes.txt", "stops.txt", "trips.txt")
    tasks = collect(
        lines_df.withColumn("task", F.spark_partition_id())
        .groupBy("member", "task")
        .count()
    )
    assert {row.member: row["count"] for row in tasks} == {
        "routes.txt": 1,
        "stops.txt": 3000,
        "trips.txt": 3000,
    }
    assert len({row.task for row in tasks}) == 3


def test_archive_summary_reads_only_central_directory_and_calendars(
    huge_archive, monkeypatch
):
    bytes_read = []
    original_readinto = ranged_file._RangeReader.readinto

    def spy_readinto(reader, buffer):
        bytes_read.append(original_readinto(reader, buffer))
        return bytes_read[-1]

    monkeypatch.setattr(ranged_file._RangeReader, "readinto", spy_readinto)
    assert zip_members._summarize_archive(huge_archive.as_uri(), digest=False)[:3] == (
        day("01-01"),
        day("12-31"),
        "ok",
    )
    assert sum(bytes_read) < 2**20


def test_storage_failure_is_not_treated_as_corrupt_archive(spark, tmp_path):
    file = save(tmp_path, "a/20230101.zip")
    archives_df = load_archives(spark, "no tables", str(tmp_path))
    file.unlink()
    with pytest.raises(PythonException, match="StorageFailure"):
        build_catalog(archives_df).collect()


def test_parses_month_name_dates(spark):
    cases = dict.fromkeys(
        ["5-Oct-2023", "05_OCTOBER_2023", "oct 5-2023", "October-05 2023"], day("10-05")
    )
    cases |= dict.fromkeys(
        [
            "31-Sep-2023",
            "5-Sept-2023",
            "5--Oct-2023",
            "5-Oct-23",
            "x5-Oct-2023",
            "5.Oct.2023",
            None,
        ]
    )
    texts_df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert (
        dict(texts_df.select("text", parse_month_name_date(F.col("text"))).collect())
        == cases
    )


def test_month_name_link_replaces_same_date_file_only_when_enabled(spark, tmp_path):
    listing = "https://feeds.example/p/metro/7"
    fetch = dict(fetch_id=1, fetched_at=parse_timestamp("2023-12-01"))
    tables = write_tables(
        tmp_path,
        listing_pages=[
            dict(
                fetch,
                url=listing,
                html='<div class=row><a href="/5-Oct-2023">6 October 2023</a>',
            )
        ],
        feed_registry=[dict(company="Metro", listing_url=listing)],
        download_requests=[dict(request_id=1, company="Metro")],
        download_responses=[
            dict(
                fetch,
                download_url="https://feeds.example/5-Oct-2023/download",
                content=ARCHIVE,
            )
        ],
        feed_archives=[
            dict(path=f"metro/{name}.zip", content=b"")
            for name in ("20231005", "May 1 2023")
        ],
    )
    assert [
        row.gtfs_file
        for row in collect(JOBS["feed_download_plan"](spark, tables.folder))
    ] == ["5-Oct-2023.zip"]
    files = collect(JOBS["feed_folder_refresh"](spark, tables.folder))
    assert sorted(
        row.key("gtfs_file", "action", "gtfs_file_date", "status") for row in files
    ) == [
        ("20231005.zip", "replaced", day("10-05"), "ok"),
        ("May 1 2023.zip", "kept", day("05-01"), "unreadable"),
    ]


def test_folder_refresh_resumes_after_interruption_and_detects_manual_changes(
    spark, built, tmp_path, monkeypatch
):
    job = JOBS["feed_folder_refresh"]
    folder = tmp_path / "archives"
    original_write = downloads.write_archive_folder

    def write_subset_then_fail(files_df, root):
        original_write(files_df.filter("fetch_id % 2 = 0"), root)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(downloads, "write_archive_folder", write_subset_then_fail)
        job(spark, built.folder, str(tmp_path))
    assert_rows(
        job(spark, built.folder, str(tmp_path)),
        expected_rows("feed_folder_refresh", built),
    )
    non_zip_files = {
        row.path: row.content
        for row in built.rows("feed_archives")
        if not row.path.endswith(".zip")
    }
    assert (
        non_zip_files and non_zip_files.items() <= read_folder_contents(folder).items()
    )

    edits = {"newcomer/1-March-2023.zip": ARCHIVE, "Metro/20230905.zip": b""}
    for path, content in edits.items():
        save(folder, path, content)
    (folder / "metro/again.zip").unlink()
    files = {
        row.path: row.content
        for row in built.rows("feed_archives")
        if row.path != "metro/again.zip"
    } | edits
    rows = {name: built.rows(name) for name in SCHEMAS}
    rows["feed_archives"] = [
        dict(path=path, content=content) for path, content in files.items()
    ]
    updated = write_tables(tmp_path / "later", **rows)
    mtimes = [file.stat().st_mtime_ns for file in folder.glob("*/*")]
    assert_rows(
        job(spark, built.folder, str(tmp_path)),
        expected_rows("feed_folder_refresh", updated),
    )
    assert [file.stat().st_mtime_ns for file in folder.glob("*/*")] == mtimes


def test_transit_refresh_from_folder_saves_each_download_once(spark, built, tmp_path):
    folder = tmp_path / "my zips"
    for file in feeds.archives(built):
        save(folder, file.path, file.content)
    tables = write_tables(
        tmp_path / "in", **{name: built.rows(name) for name in SCHEMAS}
    )
    (tmp_path / "in" / "feed_archives.parquet").unlink()
    store = listings.store_after_downloads(built, overwrite=False)
    for _ in range(2):
        stages_df = JOBS["transit_refresh"](
            spark, tables.folder, str(tmp_path), overwrite=False, folder=str(folder)
        )
        assert read_folder_contents(folder) == {
            f"{file.agency}/{file.gtfs_file}": file.content for file in store
        }
    visible = [
        feeds.summarise(file) for file in store if not file.gtfs_file.startswith(".")
    ]
    resolved = [row for row in feeds.forward_rows(visible) if row.output == "resolved"]
    row_counts = {row.stage: row.row_count for row in collect(stages_df)}
    assert (row_counts["download"], row_counts["timeline"]) == (
        len(visible),
        len(resolved),
    )
