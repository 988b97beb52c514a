"""Incremental updates scale with the batch size, not the stored data size, and match a full rebuild."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import listings
from tests.expected import expected_rows
from tests.support import (
    DAY,
    assert_rows,
    collect,
    day,
    get_file_mtimes,
    make_input_df,
    parse_timestamp,
    write_tables,
    make_zip,
)
from transitloom.jobs import JOBS
from transitloom.operators.cleaning import CountedTrips
from transitloom.plans.downloads import feed_timeline_refresh
from transitloom.sources import timeline_store
from transitloom.sources.archive_store import ArchiveStore
from transitloom.sources.tables import SCHEMAS
from transitloom.sources.timeline_store import TimelineStore
from transitloom.streaming import weather as weather_streams
from transitloom.streaming.counts import CompleteTrips, HourlyBoardings, VehicleSessions
from transitloom.streaming.feeds import LiveTimeline, NewLinks
from transitloom.streaming.trip_state import missing_stops
from transitloom.streaming.weather import WeatherUpsert
from transitloom.workspace import Output, stage


def archive(number, agency=None):
    calendar = "service_id,start_date,end_date\nwk,20230101,20240131\n"
    return {
        "path": f"{agency or number}/20231224.zip",
        "content": make_zip({"calendar.txt": calendar}),
    }


def page(number):
    html = f'<div class=row><a href="/{number}">1 October 2023</a>'
    fetch = dict(
        fetch_id=number,
        url="https://feeds.example",
        fetched_at=parse_timestamp("2023-12-01"),
    )
    return dict(fetch, agency=str(number), html=html)


def response(number):
    body = '{"observations": [{"valid_time_gmt": 1700000000}]}'
    return dict(
        fetch_id=number,
        location_key=str(number),
        fetched_at=parse_timestamp("2023-12-01"),
        body=body,
    )


def record(number):
    offset = DAY * (number % 50)
    times = {
        "transit_date": day("09-01") + offset,
        "arrival_time": parse_timestamp("2023-09-01") + offset,
    }
    return dict(
        times,
        record_id=number,
        agency="metro",
        route_id=str(number),
        vehicle_id=number,
        overload_id=0,
    )


@pytest.mark.parametrize(
    ("job", "row", "written"),
    [
        (LiveTimeline, archive, 2),
        (NewLinks, page, 2),
        (VehicleSessions, record, 1),
        (HourlyBoardings, record, 1),
        (WeatherUpsert, response, 1),
    ],
)
def test_single_row_batch_does_not_rewrite_existing_rows(
    spark, tmp_path, job, row, written
):
    stream, (table,) = job(Output(spark, str(tmp_path / "out"))), job.inputs

    def process_batch(ids):
        make_input_df(spark, table, map(row, ids)).write.parquet(
            str(tmp_path / table), mode="append"
        )
        stream.catch_up(str(tmp_path))
        return get_file_mtimes(tmp_path / "out").keys()

    existing_files = process_batch(range(1, 200))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in process_batch([0]) - existing_files
        )
        == written
    )
    assert stream.result().count() == 200


def test_refresh_opens_only_changed_archives_and_matches_full_rebuild(
    spark, built, tmp_path, monkeypatch
):
    opened_paths = []
    original_summarise = timeline_store.summarise_archives
    output = str(tmp_path / "out")
    feed_timeline_refresh(spark, built.folder, output)

    def spy_summarise(archives_df):
        opened_paths.extend(
            f"{row.agency}/{row.gtfs_file}" for row in collect(archives_df)
        )
        return original_summarise(archives_df)

    monkeypatch.setattr(timeline_store, "summarise_archives", spy_summarise)
    assert (
        feed_timeline_refresh(spark, built.folder, output).isEmpty()
        and not opened_paths
    )

    files = {
        row.path: row
        for row in built.rows("feed_archives")
        if row.path != "metro/again.zip"
    }
    changed_files = [
        archive(0, "metro"),
        archive(0, "newcomer"),
        {"path": "Metro/20230905.zip", "content": b""},
    ]
    files.update((row["path"], row) for row in changed_files)
    rows = {name: built.rows(name) for name in SCHEMAS} | {
        "feed_archives": files.values()
    }
    updated = write_tables(tmp_path / "later", **rows)
    changes = collect(feed_timeline_refresh(spark, updated.folder, output))
    assert sorted(opened_paths) == sorted(row["path"] for row in changed_files)
    assert ("newcomer", "inserted") in {row.key("agency", "change") for row in changes}
    rebuilt = [
        row.without("output", "gtfs_file_date")
        for row in listings.refreshed_timeline(updated)
    ]
    assert_rows(TimelineStore(Output(spark, output)).timeline(), rebuilt)


def test_trip_state_tracks_admission_withdrawal_and_readmission(spark, tmp_path):
    job = CompleteTrips(Output(spark, str(tmp_path / "out")))
    trip = record(0) | {"trip_id": "t", "boardings": 2}

    def process_batch(*stops, disrupted=None):
        batch_fields = {
            "disrupted": disrupted,
            "received_at": parse_timestamp("2023-09-02"),
        }
        rows = [
            trip | batch_fields | {"record_id": stop, "stop_sequence": stop}
            for stop in stops
        ]
        make_input_df(spark, "apc_records", rows).write.parquet(
            str(tmp_path / "apc_records"), mode="append"
        )
        job.catch_up(str(tmp_path))
        stored = collect(spark.read.parquet(str(tmp_path / "out" / "complete_trips")))
        return [row.key("records", "last_sequence", "boardings") for row in stored]

    def get_gaps():
        return [
            row.key("first_missing", "last_missing", "boardings")
            for row in collect(missing_stops(job.states()))
        ]

    assert get_gaps() == []
    assert process_batch(1, 2, 2) == [(2, 2, 4)]
    assert process_batch(4, 1) == [] and get_gaps() == [(3, 3, 6)]
    assert (
        process_batch(3, *range(5, 5000)) == [(4999, 4999, 9998)] and get_gaps() == []
    )
    assert process_batch(0, disrupted=True) == []
    changes = [
        row.key("change", "status")
        for row in collect(job.changes.read().orderBy("batch_id"))
    ]
    admitted = ("admitted", "complete")
    assert changes == [
        admitted,
        ("withdrawn", "hole"),
        admitted,
        ("withdrawn", "disrupted"),
    ]
    state_df = spark.read.format("statestore").load(
        job.output.path("progress"), stateVarName="trip"
    )
    assert [row.value.runs for row in state_df.collect()] == [[0, 4999]]
    assert "spark.sql.streaming.stateStore.providerClass" not in spark.conf.getAll


def test_archive_bodies_are_deduplicated_by_hash(spark, built, tmp_path):
    entries = collect(
        JOBS["feed_download_keep_existing"](spark, built.folder, str(tmp_path))
    )
    hashes = pq.read_table(tmp_path / "archive_store" / "bodies")["sha256"].to_pylist()
    assert sorted(hashes) == sorted({row.sha256 for row in entries}) and len(
        hashes
    ) < len(entries)


def test_rerun_on_changed_input_leaves_no_stale_rows(spark, built, tmp_path):
    files = {
        row.path: row
        for row in built.rows("feed_archives")
        if row.path != "metro/again.zip"
    }
    files["Metro/20230905.zip"] = archive(0) | {"path": "Metro/20230905.zip"}
    first_request_id = min(
        row.request_id for row in expected_rows("weather_history", built)
    )
    requests = [
        row
        for row in built.rows("weather_requests")
        if row.request_id == first_request_id
    ]
    rows = {name: built.rows(name) for name in SCHEMAS}
    updated = write_tables(
        tmp_path / "later",
        **rows | {"feed_archives": files.values(), "weather_requests": requests},
    )
    JOBS["transit_refresh"](spark, built.folder, str(tmp_path))
    for job in ("transit_refresh", "weather_csv_export", "feed_download_overwrite"):
        assert expected_rows(job, updated) != expected_rows(job, built)
        assert_rows(
            JOBS[job](spark, updated.folder, str(tmp_path)), expected_rows(job, updated)
        )


@pytest.mark.parametrize("agency", ["long", "short", "absent"])
@pytest.mark.usefixtures("tiny_tasks")
def test_filtered_counted_trips_match_recomputation_with_duplicates_and_null_keys(
    spark, agency
):
    trip = dict(transit_date=day("09-12"), route_id="18", trip_id="t", overload_id=0)
    rows = [
        dict(trip, agency="long", record_id=n, stop_sequence=n)
        for n in (1, 2, 2, 3, 4, 5)
    ]
    rows += [
        dict(trip, agency="short", record_id=10 + n, stop_sequence=n) for n in (1, 2, 2)
    ]
    rows += [
        dict(trip, agency="short", record_id=20, stop_sequence=9) | {key: None}
        for key in ("agency", *trip)
    ]
    df = make_input_df(spark, "apc_records", rows)
    predicate = F.col("agency") == agency
    actual = CountedTrips(df).only(lambda trips: trips.filter(predicate))
    expected = CountedTrips(df.filter(predicate))
    assert_rows(actual.trips, collect(expected.trips))
    assert_rows(actual.cleaned(), collect(expected.cleaned()))


def test_daily_stream_stages_deduplicated_subtotals_and_preserves_null_keys(
    spark, tmp_path, monkeypatch
):
    staged_row_counts = []

    def spy_stage(df):
        staged_df = stage(df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(weather_streams, "stage", spy_stage)
    base = dict(
        agency="a",
        transit_date=day("09-12"),
        overload_id=0,
        boardings=2,
        received_at=parse_timestamp("2023-09-13"),
    )
    rows = [dict(base, record_id=n // 2) for n in range(1000)]
    rows += [
        dict(base, record_id=n, received_at=parse_timestamp("2023-09-20"))
        for n in range(499, 501)
    ]
    rows += [
        dict(base, record_id=600 + n) | {key: None}
        for n, key in enumerate(base)
        if key != "received_at"
    ]
    rows += [
        dict(base, agency="silent", record_id=700, boardings=None),
        dict(base, agency="no id"),
    ]
    tables = write_tables(tmp_path / "tables", apc_records=rows)
    daily_df = JOBS["stream_apc_daily_weather"](spark, tables.folder, deliveries=2)
    totals = {
        row.key("agency", "transit_date"): row.key("records", "boardings")
        for row in collect(daily_df)
    }
    assert totals == {
        ("a", day("09-12")): (502, 1002),
        (None, day("09-12")): (1, 2),
        ("silent", day("09-12")): (1, 0),
    }
    assert max(staged_row_counts) < 10


def test_refresh_counts_invalid_archives_without_rescanning_store(spark, tmp_path):
    # The corrupt and missing archive bodies are synthetic test cases.
    invalid = [
        dict(path="bad/page.zip", content=b"no zip"),
        dict(path="none/lost.zip"),
        archive(0) | {"path": "loose.zip"},
    ]
    tables = write_tables(
        tmp_path / "tables",
        feed_archives=[archive(1), archive(2), archive(2), *invalid],
    )
    stages_df = JOBS["transit_refresh"](spark, tables.folder, str(tmp_path / "out"))
    stored = collect(
        ArchiveStore(spark, str(tmp_path / "out" / "archive_store")).archives()
    )
    (download,) = (row for row in collect(stages_df) if row.stage == "download")
    assert download.key("row_count", "group_count") == (
        len(stored),
        len({row.agency for row in stored} - {None}),
    )
    assert not [file for file in stages_df.inputFiles() if "/archive_store/" in file]
