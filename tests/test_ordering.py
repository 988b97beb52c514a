"""Tests for window functions over skewed groups that are too large for a single task."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import Record, assert_rows, collect, group_by_key
from transitloom.operators.ordering import CHUNK_COLUMN, BySize, Ordering


@pytest.fixture
def rows():
    rng = random.Random(1)
    groups = ["hot"] * 200 + [None] * 40 + ["pair"] * 2 + ["single"]
    values = [None, None, *range(-9, 10)]
    return [
        Record(group=group, place=position, value=rng.choice(values))
        for position, group in enumerate(groups)
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(
        [tuple(row.values()) for row in rows], "group STRING, place INT, value INT"
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_chunked_windows_match_single_pass_results(rows, table):
    ordering = Ordering(["group"], [F.desc("place")])
    value = F.col("value")

    def add_window_columns(df):
        df = ordering.following(ordering.previous(df, before=value), after=value)
        df = ordering.running_min(
            ordering.running_max(df, "most", value), "least", value
        )
        return ordering.number(
            ordering.running_sum(df, "sum", F.zeroifnull(value)), "number", start=1
        )

    expected = []
    for group in group_by_key(reversed(rows), "group").values():
        values = [None, *(row.value for row in group), None]
        for row_num, row in enumerate(group, 1):
            seen = [x for x in values[: row_num + 1] if x is not None]
            running = {
                "most": max(seen, default=None),
                "least": min(seen, default=None),
                "sum": sum(seen),
            }
            expected.append(
                row.plus(
                    before=values[row_num - 1],
                    after=values[row_num + 1],
                    number=row_num,
                    **running
                )
            )
    assert_rows(ordering.apply(table, add_window_columns), expected)


@pytest.mark.usefixtures("tiny_tasks")
def test_only_oversized_groups_are_isolated(table):
    by_size = BySize.of(table, ["group"])
    assert {row.group for row in collect(by_size.long)} == {"hot", None}
    assert {row.group for row in collect(by_size.short)} == {"pair", "single"}


def test_no_oversized_groups_at_default_task_size(table):
    assert BySize.of(table, ["group"]).long is None


def test_chunks_are_contiguous_and_much_smaller_than_group(table):
    hot_key_rows = [
        row
        for row in collect(Ordering(["group"], ["place"]).split(table))
        if row.group == "hot"
    ]
    chunk_ids = [
        row[CHUNK_COLUMN] for row in sorted(hot_key_rows, key=lambda row: row.place)
    ]
    assert chunk_ids == sorted(chunk_ids)
    assert (
        max(len(list(chunk)) for _, chunk in itertools.groupby(chunk_ids))
        < len(hot_key_rows) / 4
    )
