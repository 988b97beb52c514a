"""Tests for schedule file exports and the options of the transit_refresh entry point."""

import csv
import re

import pytest
from pyspark.sql import functions as F

from tests.brute_force import listings
from tests.support import assert_rows, collect, day, index_by_key, write_tables
from transitloom.functions.dates import any_date_in_name
from transitloom.jobs import JOBS
from transitloom.plans import counts_sql
from transitloom.sources.tables import SCHEMAS


def test_archive_export_matches_stored_bytes_after_interrupted_run(
    spark, built, tmp_path
):
    folder = tmp_path / "archive_export"
    JOBS["feed_archive_export"](spark, built.folder, str(tmp_path))
    (folder / "metro" / ".unfinished.draft").write_bytes(b"PK")
    exported_count = JOBS["feed_archive_export"](
        spark, built.folder, str(tmp_path)
    ).count()
    stored = {
        row.key("agency", "gtfs_file"): row.content
        for row in listings.store_after_downloads(built, True)
    }
    assert {
        (path.parent.name, path.name): path.read_bytes()
        for path in folder.glob("*/*.zip")
    } == stored
    assert exported_count == len(stored)


def test_parses_additional_date_formats_in_file_names(spark):
    cases = {
        "2023-10-01.zip": "10-01",
        "feed_2023_10_02.zip": "10-02",
        "v2023.10.03-1.zip": "10-03",
        "2023-10-01_20231104.zip": "11-04",
        "20231341 2023-10-05.zip": "10-05",
        "2023-02-30 2023-10-05.zip": None,
        "2023-10_05.zip": None,
    }
    names_df = spark.createDataFrame([(name,) for name in cases], "name STRING")
    parsed_df = names_df.withColumn("date", any_date_in_name(F.col("name")))
    assert_rows(
        parsed_df,
        [{"name": name, "date": date and day(date)} for name, date in cases.items()],
    )


def test_transit_refresh_applies_schedule_and_count_options(spark, built, tmp_path):
    rows = {name: built.rows(name) for name in SCHEMAS}
    valid_archive = index_by_key(rows["feed_archives"], "path")["metro/again.zip",]
    extra_archives = [
        valid_archive.plus(path="other/2023-12-01.zip"),
        valid_archive.plus(path="other/20230101.zip"),
    ]
    tables = write_tables(
        tmp_path / "in",
        **rows | {"feed_archives": rows["feed_archives"] + extra_archives}
    )
    schedule_opts = dict(
        overwrite=False, policy="backward", free_text_dates=True, more_name_dates=True
    )
    count_opts = dict(first=day("09-30"), last=day("10-06"), routes=["018", "N 8/9"])
    stages = collect(
        JOBS["transit_refresh"](
            spark, tables.folder, str(tmp_path), **schedule_opts, **count_opts
        )
    )

    store = list(listings.caught_up_store(tables))
    assert any(file.free_text for file in store) and any(
        file.action == "renamed" for file in store
    )
    timeline_columns = ["agency", "gtfs_file", "position", "real_end_date"]
    resolved = [
        file.pick(*timeline_columns) for file in store if file.position is not None
    ]
    assert [file.gtfs_file for file in resolved if file.agency == "other"] == [
        "2023-12-01.zip"
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "timeline_resolved")).select(
            *timeline_columns
        ),
        resolved,
    )
    in_range = [
        row
        for row in tables.sql(counts_sql.DISTINCT_RECORDS)
        if day("09-30") <= row.transit_date <= day("10-06")
    ]
    row_counts = {row.stage: row.row_count for row in stages}
    assert (row_counts["download"], row_counts["counts"]) == (
        len(store),
        sum(row.route_id in count_opts["routes"] for row in in_range),
    )


def test_transit_refresh_fails_fast_on_unknown_policy(spark, tmp_path):
    with pytest.raises(ValueError, match="forward, backward"):
        JOBS["transit_refresh"](spark, "no tables", str(tmp_path), policy="newest")
