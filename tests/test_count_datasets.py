"""Tests for the passenger count datasets: partition layout, merges, crash recovery, slices and retention."""

import os
import shutil
import threading
import time

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from tests.expected import expected_rows
from tests.support import assert_rows, collect, day, get_file_mtimes, make_input_df
from transitloom import storage
from transitloom.jobs import JOBS
from transitloom.plans import counts_sql
from transitloom.sources.count_dataset import (
    CountDataset,
    RollingDataset,
    rolling_month_start,
)
from transitloom.sources.tables import read_table


def read_record_ids(folder):
    """Return the record IDs visible to a plain Parquet reader."""
    return (
        pyarrow.dataset.dataset(folder).to_table(["record_id"])["record_id"].to_pylist()
    )


@pytest.fixture(scope="module")
def killed_write(spark, table_set, tmp_path_factory):
    """Return an output folder snapshot that simulates a killed write: one task has committed, but the job has not."""
    base_dir = tmp_path_factory.mktemp("killed")
    output_dir = base_dir / "live"
    snapshot_dir = base_dir / "frozen"
    resume_marker = str(base_dir / "go_on")

    def wait_for_marker(batches):
        deadline = time.monotonic() + 60
        while not os.path.exists(resume_marker) and time.monotonic() < deadline:
            time.sleep(0.05)
        yield from ()

    records_df = read_table(spark, table_set("built-0").folder, "apc_records")
    df = records_df.coalesce(1).union(
        spark.range(2, numPartitions=2).mapInArrow(wait_for_marker, records_df.schema)
    )
    writer = df.write.partitionBy("year", "month", "day", "route_id")
    writer_thread = threading.Thread(target=writer.parquet, args=[str(output_dir)])
    writer_thread.start()
    while writer_thread.is_alive() and not list(output_dir.glob("_temporary/*/task_*")):
        writer_thread.join(0.05)
    shutil.copytree(
        output_dir, snapshot_dir, ignore=shutil.ignore_patterns("attempt_*")
    )
    storage.make_folder(spark, resume_marker)
    writer_thread.join()
    assert list(snapshot_dir.glob("_temporary/*/task_*/**/part-*"))
    return snapshot_dir


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        ("apc_late_reload", "counts"),
        ("stream_apc_publish", "counts"),
        ("apc_recent_month", "recent_counts"),
        ("apc_publish", "counts"),
        ("apc_slice_copy", "counts"),
    ],
)
def test_files_from_killed_write_are_never_committed(
    spark, built, killed_write, tmp_path, job, dataset
):
    shutil.copytree(killed_write, tmp_path / dataset)
    assert_rows(
        JOBS[job](spark, built.folder, str(tmp_path)), expected_rows(job, built)
    )
    ids = read_record_ids(tmp_path / dataset)
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("copies", [1, 300])
def test_publish_deduplicates_and_splits_large_partition_into_files(
    spark, tmp_path, copies
):
    ids = [*range(200), *range(40), *[7] * copies]
    rows = [
        dict(
            record_id=n, year=2023, month=9, day=12, route_id=None if n < 190 else "18"
        )
        for n in ids
    ]
    CountDataset(spark, str(tmp_path), file_rows=50).publish(
        make_input_df(spark, "apc_records", rows)
    )
    assert sorted(read_record_ids(tmp_path)) == list(range(200))
    partition_dirs = sorted((tmp_path / "year=2023/month=9/day=12").iterdir())
    assert (
        len(get_file_mtimes(partition_dirs[0]))
        == 1
        < len(get_file_mtimes(partition_dirs[1]))
    )


def test_reload_reports_previously_stored_record_counts(spark, built, tmp_path):
    JOBS["apc_publish"](spark, built.folder, str(tmp_path))
    report = collect(JOBS["apc_late_reload"](spark, built.folder, str(tmp_path)))
    assert report and all(
        row.action == "unchanged" and row.stored_records == row.records
        for row in report
    )


def test_reload_is_idempotent(spark, built, tmp_path):
    JOBS["apc_late_reload"](spark, built.folder, str(tmp_path))
    before = get_file_mtimes(tmp_path / "counts")
    assert_rows(
        JOBS["apc_late_reload"](spark, built.folder, str(tmp_path)),
        expected_rows("apc_late_reload", built),
    )
    assert get_file_mtimes(tmp_path / "counts") == before


def test_slice_copy_publishes_full_source_only_if_missing(spark, built, tmp_path):
    JOBS["apc_slice_copy"](spark, built.folder, str(tmp_path))
    assert_rows(
        CountDataset(spark, str(tmp_path / "counts")).read(),
        built.sql(counts_sql.DISTINCT_RECORDS),
    )
    before = get_file_mtimes(tmp_path / "counts")
    assert_rows(
        JOBS["apc_slice_copy"](spark, built.folder, str(tmp_path)),
        expected_rows("apc_slice_copy", built),
    )
    assert get_file_mtimes(tmp_path / "counts") == before


def test_merge_completes_partial_write_without_rewriting_existing_files(
    spark, built, tmp_path
):
    records_df = read_table(spark, built.folder, "apc_records")
    dataset = CountDataset(spark, str(tmp_path))
    dataset.merge(records_df.filter((F.col("month") == 9) | (F.col("stop_id") < "A")))
    before = get_file_mtimes(tmp_path)
    september_before = get_file_mtimes(tmp_path / "year=2023" / "month=9")
    dataset.merge(records_df)
    after = get_file_mtimes(tmp_path)
    dataset.merge(records_df)
    assert before.items() < after.items() == get_file_mtimes(tmp_path).items()
    assert get_file_mtimes(tmp_path / "year=2023" / "month=9") == september_before
    assert_rows(dataset.read(), built.sql(counts_sql.DISTINCT_RECORDS))


def test_publish_overwrites_only_affected_partitions(spark, built, tmp_path):
    records_df = read_table(spark, built.folder, "apc_records")
    dataset = CountDataset(spark, str(tmp_path))
    dataset.publish(records_df)
    dataset.publish(records_df.filter(F.col("month") == 10))
    assert_rows(dataset.read(), built.sql(counts_sql.DISTINCT_RECORDS))


def test_special_route_ids_round_trip_as_partition_values(spark, tmp_path):
    routes = [
        None,
        "",
        " ",
        "__HIVE_DEFAULT_PARTITION__",
        "__encoded__+%41",
        "null",
        "1.0",
        "a=b:c%20",
        "..",
        "Süd*",
    ]
    date_fields = dict(transit_date=day("09-12"), year=2023, month=9, day=12)
    rows = [
        dict(date_fields, record_id=n, route_id=route) for n, route in enumerate(routes)
    ]
    records_df = make_input_df(spark, "apc_records", rows)
    dataset = CountDataset(spark, str(tmp_path))
    dataset.publish(records_df)
    assert_rows(dataset.read(), collect(records_df))
    assert [
        row.route_id
        for row in collect(dataset.read_slice(day("09-12"), day("09-12"), [""]))
    ] == [""]


def test_roll_deletes_only_expired_partitions_from_current_run(spark, built, tmp_path):
    records_df = read_table(spark, built.folder, "apc_records")
    dataset = RollingDataset(spark, str(tmp_path))
    dataset.roll(records_df, day("10-23"))
    before = get_file_mtimes(tmp_path)
    dataset.roll(records_df, day("11-06"))
    after = get_file_mtimes(tmp_path)
    dataset.roll(records_df, day("11-06"))
    assert after == get_file_mtimes(tmp_path)
    assert (retained := before.keys() & after.keys()) and all(
        before[file] == after[file] for file in retained
    )
    expected = [
        row
        for row in built.sql(counts_sql.DISTINCT_RECORDS)
        if row.transit_date > day("10-06")
    ]
    assert_rows(dataset.read(), expected)
    assert sorted(read_record_ids(tmp_path)) == sorted(
        row.record_id for row in expected
    )
    assert dataset.expired_folders() == {}


def test_expired_partitions_from_previous_run_are_reported_but_not_deleted(
    spark, built, tmp_path
):
    previous_dataset = RollingDataset(spark, str(tmp_path / "recent_counts"))
    previous_dataset.roll(read_table(spark, built.folder, "apc_records"), day("10-23"))
    before = get_file_mtimes(tmp_path)
    assert_rows(
        JOBS["apc_recent_month"](spark, built.folder, str(tmp_path)),
        expected_rows("apc_recent_month", built),
    )
    assert before.items() < get_file_mtimes(tmp_path).items()
    report = collect(spark.read.parquet(str(tmp_path / "expired_folders")))
    expired = {row.folder.partition("year=2023/")[2] for row in report}
    assert expired == {"month=9/day=30", "month=10/day=1", "month=10/day=6"}


@pytest.mark.parametrize(
    ("as_of", "first"),
    [("11-12", "10-13"), ("03-30", "03-01"), ("01-01", "2022-12-02")],
)
def test_rolling_month_start_handles_shorter_months(as_of, first):
    assert rolling_month_start(day(as_of)) == day(first)
