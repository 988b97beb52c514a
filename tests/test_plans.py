"""Tests for physical plan properties that affect job scalability."""

import contextlib
import io
import re
from datetime import date

import pytest

from tests.expected import expected_rows
from tests.support import assert_rows, day, make_input_df
from transitloom import storage
from transitloom.jobs import JOBS
from transitloom.operators import cleaning
from transitloom.operators.timeline import backward_timeline, forward_timeline
from transitloom.partitioning import TASK_ROWS_CONF
from transitloom.plans.archives import load_archives, stage_versions
from transitloom.plans.weather import load_readings
from transitloom.sources.count_dataset import (
    DEFAULT_FILE_ROWS,
    CountDataset,
    deduplicate_and_partition_by_file,
)
from transitloom.sources.tables import read_table
from transitloom.workspace import stage


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_nodes(df, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", get_query_plan(df), re.MULTILINE))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame staged or written during a test."""
    plans, original_writer = [], storage.writer

    def spy_writer(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_writer(df)

    monkeypatch.setattr(storage, "writer", spy_writer)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        "feed_coverage_gaps",
        "feed_window_overlaps",
        "download_request_report",
        "weather_daily",
        "weather_hourly_grid",
        "apc_feed_version",
        "apc_ridership_rollup",
        "apc_top_stops",
        "stop_transfer_pairs",
        "stop_nearest_station",
    ],
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    spark, built, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|BatchEvalPython",
        get_query_plan(JOBS[job](spark, built.folder)),
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("apc_trip_audit", 1),
        ("apc_trip_loads", 1),
        ("apc_on_time", 2),
        ("apc_headways", 2),
        ("apc_segment_times", 2),
    ],
)
def test_records_are_scanned_and_shuffled_once_between_trip_sizing_and_aggregation(
    spark, built, job, shuffles
):
    df = JOBS[job](spark, built.folder)
    assert (count_nodes(df, "Scan"), count_nodes(df, "Exchange")) == (1, shuffles)
    assert "remark" not in get_query_plan(df)


@pytest.mark.parametrize("file_rows", [20, DEFAULT_FILE_ROWS])
def test_publish_shuffles_records_once(spark, built, file_rows):
    records_df = stage(read_table(spark, built.folder, "apc_records").distinct())
    assert (
        count_nodes(
            deduplicate_and_partition_by_file(records_df, records_df, file_rows)[0],
            "Exchange",
        )
        == 1
    )


def test_schedule_merge_shuffles_records_three_times_without_broadcasts(
    spark, built, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    JOBS["apc_schedule_merge"](spark, built.folder)
    num_joins = written_plans[-1].count("SortMergeJoin")
    assert written_plans[-1].count("Exchange") - num_joins == 3


@pytest.mark.parametrize("job", ["apc_schedule_merge", "apc_weather_merge"])
def test_merge_scans_apc_records_twice(spark, built, settings, written_plans, job):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    JOBS[job](spark, built.folder)
    assert sum(plan.count("apc_records.parquet") for plan in written_plans) == 2


def test_jobs_on_bucketed_table_scan_once_without_shuffle(
    spark, built, tmp_path, written_plans
):
    for num_buckets in (3, 5):
        JOBS["apc_bucketed_clean"](
            spark, built.folder, str(tmp_path / "it's here"), num_buckets
        )
    assert (
        "SelectedBucketsCount: 5 out of 5" in written_plans[-1]
        and "Exchange" not in written_plans[-1]
    )
    for job in ("apc_trip_audit", "apc_trip_loads"):
        df = JOBS[job](
            spark.newSession(),
            "no tables",
            bucketed=str(tmp_path / "it's here" / "counts_by_trip"),
        )
        assert (count_nodes(df, "Scan"), count_nodes(df, "Exchange")) == (1, 0)
        assert_rows(df, expected_rows(job, built))
    assert not spark.catalog.listTables()


def test_small_merge_skips_row_groups_without_matching_ids(
    spark, tmp_path, monkeypatch
):
    def make_records_df(ids):
        base = dict(transit_date=day("09-12"), year=2023, month=9, day=12)
        return stage(
            make_input_df(
                spark,
                "apc_records",
                [dict(base, record_id=n, route_id=str(n % 41)) for n in ids],
            )
        )

    def stage_with_scan_metrics(df):
        df.collect()
        scans = (
            df._jdf.queryExecution()
            .executedPlan()
            .executedPlan()
            .plan()
            .collectLeaves()
        )
        scanned_row_counts.append(scans.head().metrics().apply("numOutputRows").value())
        return stage(df)

    # Each route's IDs span the full range, so min/max statistics alone cannot skip any row groups.
    dataset = CountDataset(spark, str(tmp_path))
    scanned_row_counts = []
    dataset.publish(make_records_df(range(0, 82_000, 2)))
    monkeypatch.setattr(cleaning, "stage_lookup", stage_with_scan_metrics)
    dataset.merge(make_records_df([40_000, *range(40_001, 40_041, 2)]))
    assert 1000 <= scanned_row_counts[0] <= 3000 and dataset.read().count() == 41_020
    assert (
        JOBS["apc_scan"](spark, "no tables", str(tmp_path), [40_000, 40_001, 7]).count()
        == 2
    )


def test_slice_date_filters_are_pushed_down(spark, built):
    pushed_filters = re.search(
        "PushedFilters: .*",
        get_query_plan(JOBS["apc_partition_slice"](spark, built.folder)),
    )[0]
    assert "GreaterThanOrEqual(transit_date,2023-09-12)" in pushed_filters
    assert "LessThanOrEqual(transit_date,2023-09-12)" in pushed_filters


def test_overload_filter_is_pushed_down(spark, built):
    assert "EqualTo(overload_id,0)" in get_query_plan(
        JOBS["apc_ridership_trend"](spark, built.folder)
    )


@pytest.mark.parametrize("policy", [forward_timeline, backward_timeline])
def test_timeline_uses_one_shuffle_and_no_join(spark, built, policy):
    resolved_df = policy(stage_versions(load_archives(spark, built.folder))).resolved
    assert count_nodes(resolved_df, "Exchange") == 1
    assert "Join" not in get_query_plan(resolved_df)


def test_weather_json_is_parsed_in_one_plan_node(spark, built):
    nodes = get_query_plan(
        load_readings(spark, built.folder).filter("tempf > 0")
    ).split("\n\n")
    assert sum("from_json" in node for node in nodes) == 1


@pytest.mark.parametrize(
    "job",
    [
        "weather_history",
        "weather_csv_export",
        "weather_observations",
        "weather_hourly_grid",
    ],
)
def test_weather_job_parses_each_payload_once(spark, built, written_plans, job):
    final_plan = get_query_plan(JOBS[job](spark, built.folder))
    assert sum("from_json" in plan for plan in [*written_plans, final_plan]) == 1


def test_read_slice_prunes_partitions(spark, built, tmp_path):
    dataset = CountDataset(spark, str(tmp_path))
    dataset.publish(read_table(spark, built.folder, "apc_records"))
    df = dataset.read_slice(day("09-12"), day("09-13"), ["18"])
    assert df.inputFiles() and all(
        "/month=9/day=12/" in file for file in df.inputFiles()
    )
    assert re.search(r"PartitionFilters: .*route_id#\d+.* = 18", get_query_plan(df))


def test_unbounded_slice_checks_only_existing_day_partitions(
    spark, built, tmp_path, monkeypatch
):
    dataset = CountDataset(spark, str(tmp_path))
    locate_calls = []
    original_locate = storage.locate
    dataset.publish(read_table(spark, built.folder, "apc_records"))
    num_days = len(dataset.day_folders())
    monkeypatch.setattr(
        storage,
        "locate",
        lambda *args: locate_calls.append(args) or original_locate(*args),
    )
    assert dataset.read_slice(date.min, date.max).count() == dataset.read().count()
    assert len(locate_calls) <= 3 * num_days + 2


@pytest.mark.parametrize(
    "job",
    [
        "apc_overload_usage",
        "apc_service_delivered",
        "apc_trip_audit",
        "learn_disruption_risk",
        "apc_ridership_by_weather",
    ],
)
def test_trip_aggregation_partitions_scale_with_record_count(
    spark, built, settings, written_plans, job
):
    num_records = (
        read_table(spark, built.folder, "apc_records")
        .filter(cleaning.filled(*cleaning.TRIP_KEY))
        .count()
    )
    min_partitions = 3 * max(spark.sparkContext.defaultParallelism, 8)
    settings({TASK_ROWS_CONF: str(num_records // min_partitions)})
    final_plan = get_query_plan(JOBS[job](spark, built.folder))
    partition_counts = re.findall(
        r"trip_id#\d+, (\d+)\), REPARTITION_BY_NUM",
        "".join([*written_plans, final_plan]),
    )
    assert partition_counts and min(map(int, partition_counts)) >= min_partitions


def test_merge_into_published_counts_shuffles_full_records_once(
    spark, tmp_path, settings, written_plans
):
    def make_records_df(ids):
        base = dict(
            transit_date=day("09-12"), year=2023, month=9, day=12, route_id="18"
        )
        return stage(
            make_input_df(
                spark,
                "apc_records",
                [dict(base, record_id=n * 2_654_435_761) for n in ids],
            )
        )

    dataset = CountDataset(spark, str(tmp_path))
    dataset.publish(make_records_df(range(40_000)))
    # The stored IDs exceed the broadcast threshold, but the subset repeated in the new batch does not.
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k", TASK_ROWS_CONF: "1000"})
    dataset.merge(make_records_df(range(39_990, 79_990)))
    num_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", written_plans[-1]) == [
        str(num_partitions)
    ]
    assert dataset.read().count() == 79_990


def test_backfill_does_not_shuffle_unchanged_rows(spark, built, written_plans):
    JOBS["apc_schedule_backfill"](spark, built.folder)
    (rewrite_plan,) = (
        plan for plan in written_plans if "Union" in plan and "correction#" in plan
    )
    above_union, _, below_union = rewrite_plan.partition("Union")
    assert (
        "Exchange" not in above_union
        and below_union.count("Exchange hashpartitioning") == 1
    )


def count_table_scans(table, plans):
    return len(
        re.findall(
            rf"FileScan parquet .*Location: \S+ paths\)\[[^\]]*/{table}\b",
            "\n".join(plans),
        )
    )


def test_backfill_computes_trips_catalog_and_stored_versions_once(
    spark, built, settings, written_plans
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    assert_rows(
        JOBS["apc_schedule_backfill"](spark, built.folder),
        expected_rows("apc_schedule_backfill", built),
    )
    # One scan each to count trips, clean all trips, and clean the trips on stale dates.
    assert count_table_scans("apc_records", written_plans) == 3
    # One scan each for replaced rows, unchanged rows, and the list of reprocessed dates.
    assert count_table_scans("counts_with_schedule", written_plans) == 3
    # Archives are summarised once before the downloads and once after.
    assert sum("MapInArrow summarise" in plan for plan in written_plans) == 2
