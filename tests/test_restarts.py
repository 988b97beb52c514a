"""Jobs that persist data recover from a crash at any commit and are idempotent on rerun."""

import contextlib
import itertools
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.brute_force import feeds, listings
from tests.expected import expected_rows
from tests.support import assert_rows, collect, day, get_file_mtimes
from transitloom import storage
from transitloom.jobs import JOBS
from transitloom.plans import weather_sql
from transitloom.sources.archive_store import ArchiveStore
from transitloom.sources.stored_tables import BatchTable, PartitionedTable
from transitloom.sources.timeline_store import TimelineStore
from transitloom.streaming.feeds import NewLinks
from transitloom.streaming.weather import WeatherUpsert
from transitloom.workspace import Output


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopped_at_commit(number):
    """Inject a crash just before the block's n-th table commit becomes visible."""
    commit_counter = itertools.count(1)
    original_publish = storage.publish
    original_replace = PartitionedTable.replace

    def crash_on_target_commit():
        if next(commit_counter) == number:
            raise SimulatedCrash("stopped on purpose")

    def publish_or_crash(spark, staging_path, path):
        if "batch_id=" in path:
            crash_on_target_commit()
        original_publish(spark, staging_path, path)

    def replace_or_crash(*args):
        crash_on_target_commit()
        original_replace(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "publish", publish_or_crash)
        patch.setattr(PartitionedTable, "replace", replace_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def run_with_restart(spark, tables, job, output, commit):
    with stopped_at_commit(commit):
        JOBS[job](spark, tables.folder, str(output))
    assert_rows(
        JOBS[job](spark, tables.folder, str(output)), expected_rows(job, tables)
    )


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        ("stream_apc_hourly_boardings", 2),
        ("stream_apc_complete_trips", 4),
        ("stream_vehicle_sessions", 2),
        ("stream_apc_daily_weather", 6),
        ("transit_refresh", 4),
    ],
)
def test_restart_after_crash_has_no_data_loss_or_duplicates(
    spark, built, tmp_path, job, commit
):
    run_with_restart(spark, built, job, tmp_path, commit)


@pytest.mark.parametrize(
    "job",
    [
        "feed_download_overwrite",
        "feed_download_keep_existing",
        "weather_upsert_overwrite",
        "weather_upsert_skip",
    ],
)
def test_merge_recovers_from_crash_and_rerun_preserves_existing_files(
    spark, built, tmp_path, job
):
    run_with_restart(
        spark, built, job, tmp_path, commit=2 if job.startswith("weather") else 4
    )
    store = tmp_path / ("weather" if job.startswith("weather") else "archive_store")
    mtimes_before = get_file_mtimes(store)
    assert_rows(
        JOBS[job](spark, built.folder, str(tmp_path)), expected_rows(job, built)
    )
    assert mtimes_before.items() <= get_file_mtimes(store).items()
    new_files = (
        file
        for file in get_file_mtimes(store).keys() - mtimes_before.keys()
        if "names" not in file.parts
    )
    assert not sum(pq.read_metadata(file).num_rows for file in new_files)


@pytest.mark.parametrize("job", ["apc_trip_loads", "weather_wet_spells"])
@pytest.mark.usefixtures("tiny_tasks")
def test_rows_are_recomputed_after_shuffle_output_loss(spark, built, job):
    df = JOBS[job](spark, built.folder)
    df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(df, expected_rows(job, built))


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, built, tmp_path
):
    job = "stream_apc_hourly_boardings"
    JOBS[job](spark, built.folder, str(tmp_path), deliveries=2)
    for commit_file in (tmp_path / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    assert_rows(
        JOBS[job](spark, built.folder, str(tmp_path), deliveries=2),
        expected_rows(job, built),
    )


def test_each_link_is_emitted_exactly_once(spark, built, tmp_path):
    run_with_restart(spark, built, "stream_listing_new_links", tmp_path, commit=4)
    emitted_df = NewLinks(Output(spark, str(tmp_path))).announcements.read()
    links = [
        row.pick("agency", "link_date", "link_url") for row in listings.sightings(built)
    ]
    assert_rows(emitted_df.drop("batch_id"), links)
    assert emitted_df.select("batch_id").distinct().count() == 3


def test_weather_stream_quarantines_each_invalid_payload_once(spark, built, tmp_path):
    run_with_restart(spark, built, "stream_weather_upsert", tmp_path, commit=4)
    valid_fetch_ids = {row.fetch_id for row in built.sql(weather_sql.OBSERVATIONS)}
    rejected_df = (
        WeatherUpsert(Output(spark, str(tmp_path)))
        .rejected.read()
        .drop("reason", "batch_id")
    )
    assert_rows(
        rejected_df,
        [
            row
            for row in built.rows("weather_payloads")
            if row.fetch_id not in valid_fetch_ids
        ],
    )


def test_archive_stream_quarantines_invalid_archives(spark, built, tmp_path):
    run_with_restart(spark, built, "stream_feed_timeline", tmp_path, commit=4)
    rejected = [
        row.pick(*feeds.VERSION_COLUMNS[:3], "status")
        for row in feeds.catalog(built)
        if row.status != "ok"
    ]
    assert_rows(TimelineStore(Output(spark, str(tmp_path))).rejected(), rejected)


@pytest.mark.parametrize("commit", [2, 4])
def test_timeline_refresh_matches_full_rebuild_and_is_idempotent(
    spark, built, tmp_path, commit
):
    run_with_restart(spark, built, "feed_timeline_refresh", tmp_path, commit)
    assert JOBS["feed_timeline_refresh"](spark, built.folder, str(tmp_path)).isEmpty()
    rebuilt = [
        row.without("output", "gtfs_file_date")
        for row in listings.refreshed_timeline(built)
    ]
    assert_rows(TimelineStore(Output(spark, str(tmp_path))).timeline(), rebuilt)


def test_archive_store_returns_latest_content_per_file(spark, built, tmp_path):
    JOBS["feed_download_overwrite"](spark, built.folder, str(tmp_path))
    df = (
        ArchiveStore(spark, str(tmp_path / "archive_store"))
        .archives()
        .select("agency", "gtfs_file", "content")
    )
    assert_rows(
        df,
        [
            row.pick(*df.columns)
            for row in listings.store_after_downloads(built, overwrite=True)
        ],
    )


def test_skipped_duplicates_are_counted(spark, built, tmp_path):
    stored = collect(JOBS["weather_upsert_skip"](spark, built.folder, str(tmp_path)))
    reload_fetch_ids = {
        row.fetch_id
        for row in built.rows("weather_payloads")
        if row.fetched_at.date() >= day("11-01")
    }
    num_incoming = sum(
        row.fetch_id in reload_fetch_ids for row in built.sql(weather_sql.OBSERVATIONS)
    )
    num_inserted = Counter(row.loaded_by for row in stored)["reload"]
    report_df = spark.read.parquet(str(tmp_path / "reload_report"))
    assert_rows(
        report_df,
        [
            {
                "offered": num_incoming,
                "inserted": num_inserted,
                "skipped": num_incoming - num_inserted,
            }
        ],
    )


def test_backfill_recovers_from_crash_and_is_idempotent(spark, table_set, tmp_path):
    job = "apc_schedule_backfill"
    tables = table_set("sf0.01")
    merged_path = tmp_path / "counts_with_schedule"
    # The seventh and final commit happens after the stale date partitions have been overwritten.
    run_with_restart(spark, tables, job, tmp_path, commit=7)
    expected = expected_rows(job, tables)
    mtimes_before = get_file_mtimes(merged_path)
    assert {row.redone for row in expected} == {True, False}
    expected_rerun = [
        row.plus(
            previous_file=row.gtfs_file, previous_status=row.match_status, redone=False
        )
        for row in expected
    ]
    assert_rows(JOBS[job](spark, tables.folder, str(tmp_path)), expected_rerun)
    assert get_file_mtimes(merged_path) == mtimes_before


def test_backfill_restores_partition_missing_after_crash(spark, built, tmp_path):
    rows = collect(JOBS["apc_schedule_backfill"](spark, built.folder, str(tmp_path)))
    missing_date = rows[0].transit_date
    shutil.rmtree(tmp_path / "counts_with_schedule" / f"transit_date={missing_date}")
    rerun_df = JOBS["apc_schedule_backfill"](spark, built.folder, str(tmp_path)).drop(
        "previous_file", "previous_status"
    )
    assert_rows(
        rerun_df,
        [
            row.pick(*rerun_df.columns[:-1], redone=row.transit_date == missing_date)
            for row in rows
        ],
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    assert table.append(spark.range(5), 0).count() == 2
    snapshot_df = table.read()
    with stopped_at_commit(1):
        table.append(spark.range(9, 10))
    table.append(spark.range(7, 8))
    assert snapshot_df.count() == 2 and sorted(map(tuple, table.read().collect())) == [
        (0, 0),
        (1, 0),
        (7, 1),
    ]


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id BIGINT, part INT", "part")
    table.replace(spark.range(6).withColumn("part", F.col("id") % 3))
    mtimes_before = get_file_mtimes(tmp_path / "part=2")
    table.replace(spark.range(7, 8).withColumn("part", F.lit(1)), [0, 1, 9])
    assert sorted(row.id for row in collect(spark.read.parquet(str(tmp_path)))) == [
        2,
        5,
        7,
    ]
    assert get_file_mtimes(tmp_path / "part=2") == mtimes_before
