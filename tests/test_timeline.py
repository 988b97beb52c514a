"""Tests for the forward and backward timeline policies, using hand-computed cases and random catalogs."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import feeds
from tests.support import Record, assert_rows, collect, day, date_range
from transitloom.operators import versions
from transitloom.operators.day_ranges import with_each_day
from transitloom.operators.timeline import backward_timeline, forward_timeline
from transitloom.operators.versions import (
    find_coverage_gaps,
    build_policy_windows,
    tag_with_version,
    find_window_overlaps,
)

SCHEMA = "agency STRING, gtfs_file STRING, gtfs_file_date DATE, begin_date DATE, end_date DATE"

# Agency a has a republished span, a superseded version, a gap and an overlap. b has a duplicate window, c retains
# overlapping windows, d lasts one day and e is published after it has expired. A dash marks a dropped version.
#   published, span   | forward raw      | forward resolved | backward raw    | backward resolved
CASES = """
a 01-01 01-01 03-31 | 01-01 01-14  -89 | 01-01 01-14  -89 | 2022-12-31  -90 | -
a 01-15 01-01 03-31 | 01-15 03-31    1 | 01-15 03-31    1 | 03-31         0 | 03-31    0
a 03-20 04-01 05-31 | 04-01 03-31  -60 | -                | 03-31       -61 | -
a 03-25 04-01 06-30 | 04-01 07-09   10 | 04-01 07-09   10 | 07-09         9 | 07-09    9
a 07-05 07-10 09-30 | 07-10 09-19  -15 | 07-10 09-19  -15 | 09-14       -16 | 09-14  -16
a 09-20 09-15 12-31 | 09-20 12-31 none | 09-20 12-31 none | 12-31         0 | 12-31    0
b 01-01 01-01 06-30 | 01-01 02-28 -121 | -                | 02-28      -122 | -
b 01-10 03-01 06-30 | 03-01 01-19 -180 | -                | 2022-12-31 -181 | -
b 01-20 01-01 06-30 | 01-20 02-28 -121 | 01-20 02-28 -121 | 02-28      -122 | 02-28 -122
b 02-01 03-01 08-31 | 03-01 08-31 none | 03-01 08-31 none | 08-31         0 | 08-31    0
c 01-01 01-01 06-30 | 01-01 04-30  -60 | 01-01 04-30 -149 | 04-30       -61 | 01-31 -150
c 01-10 05-01 06-30 | 05-01 01-31 -149 | -                | 01-31      -150 | -
c 02-01 02-01 07-31 | 02-01 07-31 none | 02-01 07-31 none | 07-31         0 | 07-31    0
d 01-01 01-01 01-01 | 01-01 01-01 none | -                | 01-01         0 | 01-01    0
e 05-01 01-01 03-31 | 05-01 03-31 none | 05-01 03-31 none | 03-31         0 | 03-31    0
"""
ROWS = [
    [cell.split() for cell in line.split("|")] for line in CASES.strip().splitlines()
]
VERSIONS = [
    (agency, f"{day(dates[0]):%Y%m%d}.zip", *map(day, dates))
    for (agency, *dates), *_ in ROWS
]


@pytest.mark.parametrize(
    ("policy", "form", "cell", "dates"),
    [
        (forward_timeline, "raw", 1, ["real_begin_date", "real_end_date"]),
        (forward_timeline, "resolved", 2, ["real_begin_date", "real_end_date"]),
        (backward_timeline, "raw", 3, ["real_end_date"]),
        (backward_timeline, "resolved", 4, ["real_end_date"]),
    ],
)
def test_windows_and_gaps_match_hand_computed_cases(spark, policy, form, cell, dates):
    expected = {
        (
            *version[:2],
            *map(day, row[cell][:-1]),
            None if row[cell][-1] == "none" else int(row[cell][-1]),
        )
        for version, row in zip(VERSIONS, ROWS)
        if row[cell] != ["-"]
    }
    timeline_df = getattr(policy(spark.createDataFrame(VERSIONS, SCHEMA)), form)
    assert {
        row.key("agency", "gtfs_file", *dates, "gap") for row in collect(timeline_df)
    } == expected


def test_each_fact_is_tagged_with_at_most_one_version(spark):
    facts = [
        ("a", day("01-14"), "20230101.zip"),
        ("a", day("07-05"), "20230325.zip"),
        ("b", day("01-05"), None),
        ("c", day("03-01"), "20230201.zip"),
        ("c", day("03-01"), "20230201.zip"),
        ("e", day("02-01"), None),
        ("a", None, None),
        ("A", day("01-14"), None),
    ]
    timeline_df = forward_timeline(
        spark.createDataFrame(VERSIONS, SCHEMA)
    ).resolved.drop("gtfs_file_date")
    tagged_df = tag_with_version(
        spark.createDataFrame(facts, "agency STRING, seen DATE, right STRING"),
        timeline_df,
        "seen",
    )
    assert [row.gtfs_file == row.right for row in collect(tagged_df)] == [True] * len(
        facts
    )


dates = st.dates(day("01-01"), day("01-09")) | st.dates(
    datetime.date(2, 1, 1), datetime.date(9999, 12, 30)
)
catalogs = st.lists(
    st.tuples(st.sampled_from("ab"), st.none() | dates, dates, dates),
    min_size=15,
    max_size=60,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(catalogs)
def test_random_catalogs_match_brute_force_resolution(spark, entries):
    rows = [
        (agency, f"{n}.zip", published, *sorted(span))
        for n, (agency, published, *span) in enumerate(entries)
    ]
    files = [Record(zip(feeds.VERSION_COLUMNS, row), status="ok") for row in rows]
    for policy, brute_force in (
        (forward_timeline, feeds.forward_rows),
        (backward_timeline, feeds.backward_rows),
    ):
        expected = [
            row.without("output")
            for row in brute_force(files)
            if row.output == "resolved"
        ]
        assert_rows(policy(spark.createDataFrame(rows, SCHEMA)).resolved, expected)


def test_finds_gaps_around_open_ended_versions_without_exploding_days(
    spark, monkeypatch
):
    monkeypatch.setattr(versions, "with_each_day", None)
    spans = [
        ("20230110.zip", "01-10", "01-01", "01-31"),
        ("20230201.zip", "02-01", "5000-01-01", "9999-12-31"),
    ]
    catalog_df = spark.createDataFrame(
        [("a", name, *map(day, dates)) for name, *dates in spans], SCHEMA
    )
    gaps = collect(
        find_coverage_gaps(catalog_df, build_policy_windows(catalog_df, ("forward",)))
    )
    assert sorted(row.key("first_date", "last_date", "kind") for row in gaps) == [
        (day("01-01"), day("01-09"), "uncovered"),
        (day("02-01"), day("4999-12-31"), "expired"),
    ]


def test_long_date_range_is_exploded_across_partitions(spark):
    bounds_df = spark.createDataFrame(
        [(day("1960-01-01"), day("2400-12-31"))], "first DATE, last DATE"
    )
    exploded_df = with_each_day(bounds_df, F.col("first"), F.col("last"), "date")
    days = collect(exploded_df.select("date", F.spark_partition_id().alias("task")))
    assert sorted(row.date for row in days) == date_range(
        day("1960-01-01"), day("2400-12-31")
    )
    assert len({row.task for row in days}) > 4


def test_salted_join_finds_each_overlap_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(versions, "_WINDOWS_PER_LANE", 3)
    rows = [
        ("forward", "a", f"{n}.zip", n, day(f"01-{1 + n % 3:02}"), day("06-30"))
        for n in range(20)
    ]
    columns = ["policy", "agency", "gtfs_file", "position", "first_date", "last_date"]
    pairs = [
        row.key("file_a", "file_b")
        for row in collect(find_window_overlaps(spark.createDataFrame(rows, columns)))
    ]
    assert sorted(pairs) == sorted(
        (f"{i}.zip", f"{j}.zip") for j in range(20) for i in range(j)
    )
