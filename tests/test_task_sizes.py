"""Task count scales with record count and task size stays bounded, regardless of cores and shuffle partitions."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import day, make_input_df
from transitloom import storage
from transitloom.partitioning import TASK_ROWS_CONF
from transitloom.sources.trip_buckets import (
    merge_trip_buckets,
    read_trip_buckets,
    write_trip_buckets,
)
from transitloom.workspace import stage

ROWS_PER_TASK = 50


@pytest.fixture
def tasks(spark, settings):
    """Return a task count that exceeds both the default parallelism and the shuffle partition count."""
    settings({TASK_ROWS_CONF: str(ROWS_PER_TASK)})
    return 3 * max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@pytest.fixture
def records(spark, tasks):
    """Stage enough records to fill ``tasks`` tasks, with two stops per trip."""
    common_fields = dict(
        agency="metro",
        transit_date=day("09-12"),
        year=2023,
        month=9,
        day=12,
        overload_id=0,
    )
    rows = (
        dict(
            common_fields,
            record_id=i,
            route_id=str(i // 2),
            trip_id="t",
            stop_sequence=i % 2,
        )
        for i in range(tasks * ROWS_PER_TASK)
    )
    return stage(make_input_df(spark, "apc_records", rows))


def test_bucket_count_scales_with_record_count(records, tasks, tmp_path):
    write_trip_buckets(records, str(tmp_path))
    sizes = [pq.read_metadata(file).num_rows for file in tmp_path.glob("*.parquet")]
    assert (len(sizes), sum(sizes)) == (tasks, tasks * ROWS_PER_TASK) and max(
        sizes
    ) <= 2 * ROWS_PER_TASK


def test_merge_deduplicates_only_after_repartitioning(
    spark, records, tasks, tmp_path, monkeypatch
):
    def spy_writer(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_writer(df)

    write_trip_buckets(records.filter("record_id < 9"), str(tmp_path), 2)
    plans, original_writer = [], storage.writer
    monkeypatch.setattr(storage, "writer", spy_writer)
    merge_trip_buckets(records, str(tmp_path))
    (plan,) = (plan for plan in plans if re.search(r"Aggregate\(key.*remark", plan))
    _, pre_shuffle_plan = re.split(
        rf"Exchange hashpartitioning\(.*trip_id#\d+, {tasks}\)", plan
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert (
        read_trip_buckets(spark, str(tmp_path)).together().count()
        == tasks * ROWS_PER_TASK
    )
