"""Correct the stored join of passenger counts and schedules after the schedules change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions.dates import is_in_dates
from transitloom.operators import catalog, schedule_match, versions
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.cleaning import CountedTrips
from transitloom.operators.schedule_match import (
    COUNTED_DAY_KEY,
    CountedDays,
    CountedSchedules,
)
from transitloom.plans.archives import load_archives
from transitloom.plans.downloads import download_into_store
from transitloom.plans.timelines import write_timeline
from transitloom.sources.stored_tables import BatchTable, PartitionedTable
from transitloom.sources.tables import read_table
from transitloom.workspace import (
    Output,
    run_concurrently,
    stage_lookup,
    stage_with_metric,
)

# The joined columns, plus the source archive's checksum and the run ID and previous values of the last correction.
_MERGED_SCHEMA = """
    record_id BIGINT, agency STRING, transit_date DATE, trip_id STRING, stop_sequence INT, stop_id STRING,
    gtfs_file STRING, service_id STRING, arrival_seconds INT, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE,
    match_status STRING, sha256 STRING, correction STRUCT<run: BIGINT, gtfs_file: STRING, match_status: STRING>
"""

_DAY_VERSION_COLUMNS = [*COUNTED_DAY_KEY, "gtfs_file", "sha256"]


def apc_schedule_backfill(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Download schedules, and correct ``counts_with_schedule`` for days whose effective version has changed.

    The first run starts by joining all cleaned counts with the saved archives. An agency-day is stale if its effective
    file or that file's checksum has changed, or if the day is missing from the table. Only stale days are cleaned and
    joined again, and only their date partitions are rewritten. ``redone_days`` lists them per run.

    Returns the whole table. ``redone`` flags the records corrected by this run, and ``previous_file`` and
    ``previous_status`` hold each record's values before the run. The next run completes an interrupted one
    with the same result.
    """
    out = Output(spark, output)
    records = read_table(spark, tables, "apc_records")
    table = PartitionedTable(
        spark, out.claim("counts_with_schedule"), _MERGED_SCHEMA, "transit_date"
    )
    reprocessed_days = BatchTable(
        spark,
        out.claim("redone_days"),
        "agency STRING, transit_date DATE, records BIGINT",
    )
    run_id = reprocessed_days.next_batch
    counted = CountedTrips(records)
    days = CountedDays(counted.trips)

    def ensure_initial_load() -> DataFrame:
        """Initialize the table if needed and return each stored day's version. Only a pre-existing table is scanned."""
        if table.is_written:
            return table.read().select(*_DAY_VERSION_COLUMNS).distinct()
        initial_schedules = CountedSchedules(days, load_archives(spark, tables))
        effective_files = _stage_effective_files(
            initial_schedules, catalog.with_checksum(initial_schedules.archives)
        )
        table.replace(
            _build_merged_records(
                counted, initial_schedules, effective_files
            ).withColumn("correction", F.lit(None))
        )
        return _get_day_versions(days, initial_schedules, effective_files)

    stored_versions, store = run_concurrently(
        spark,
        ensure_initial_load,
        lambda: download_into_store(out, tables, overwrite=True),
    )
    resolved = write_timeline(store.archives(), "forward", out).filter(
        F.col("output") == "resolved"
    )
    windows = versions.to_validity_windows(resolved).withColumn(
        "policy", F.lit("forward")
    )
    schedules = CountedSchedules(days, store.archives(), windows=windows)
    expected_versions = _get_day_versions(days, schedules, store.index())
    stale_days, dates = _stage_with_dates(
        expected_versions.subtract(stored_versions).select(*COUNTED_DAY_KEY)
    )
    if dates:
        stale_trips = counted.only(
            lambda df: _filter_by_dates(df, dates).join(
                stale_days, COUNTED_DAY_KEY, "semi"
            )
        )
        changed_schedules = schedules.on(stale_days)
        _replace_days(
            table,
            stale_days,
            dates,
            _build_merged_records(
                stale_trips,
                changed_schedules,
                _stage_effective_files(changed_schedules, store.index()),
            ),
            run_id,
        )

    is_reprocessed = F.col("correction.run").eqNullSafe(run_id)
    reprocessed_days.append(
        table.read()
        .filter(is_reprocessed)
        .groupBy(*COUNTED_DAY_KEY)
        .agg(F.count("*").alias("records")),
        run_id,
    )
    previous_values = {
        name: F.when(is_reprocessed, F.col("correction")[column]).otherwise(
            F.col(column)
        )
        for name, column in (
            ("previous_file", "gtfs_file"),
            ("previous_status", "match_status"),
        )
    }
    return (
        table.read()
        .withColumns({**previous_values, "redone": is_reprocessed})
        .drop("sha256", "correction")
    )


def _stage_effective_files(schedules: CountedSchedules, files: DataFrame) -> DataFrame:
    return stage_lookup(
        files.join(schedules.in_force(), ARCHIVE_KEY, "semi").select(
            *ARCHIVE_KEY, "sha256"
        )
    )


def _build_merged_records(
    counted: CountedTrips, schedules: CountedSchedules, effective_files: DataFrame
) -> DataFrame:
    return _with_checksums(
        schedule_match.join_with_timetable(counted, schedules), effective_files
    )


def _get_day_versions(
    counted: CountedDays, schedules: CountedSchedules, files: DataFrame
) -> DataFrame:
    tagged = schedules.tag(
        counted.days.withColumnRenamed("service_date", "transit_date")
    )
    return _with_checksums(tagged, files).select(*_DAY_VERSION_COLUMNS)


def _with_checksums(df: DataFrame, files: DataFrame) -> DataFrame:
    return df.join(files.select(*ARCHIVE_KEY, "sha256"), ARCHIVE_KEY, "left")


def _replace_days(
    table: PartitionedTable,
    days: DataFrame,
    dates: list[str],
    merged: DataFrame,
    run_id: int,
) -> None:
    correction = F.struct(
        F.lit(run_id).alias("run"), "gtfs_file", "match_status"
    ).alias("correction")
    previous_values = (
        _filter_by_dates(table.read(), dates)
        .join(days, COUNTED_DAY_KEY, "semi")
        .select("record_id", correction)
    )
    default_correction = F.struct(
        F.lit(run_id).alias("run"),
        *(F.lit(None).alias(name) for name in ("gtfs_file", "match_status"))
    )
    corrected = merged.join(previous_values, "record_id", "left").withColumn(
        "correction", F.coalesce("correction", default_correction)
    )
    corrected, dates = _stage_with_dates(corrected)
    other_agencies = _filter_by_dates(table.read(), dates).join(
        days, COUNTED_DAY_KEY, "anti"
    )
    table.replace(corrected, dates, other_agencies)


def _stage_with_dates(df: DataFrame) -> tuple[DataFrame, list[str]]:
    return stage_with_metric(df, F.collect_set(F.col("transit_date").cast("string")))


def _filter_by_dates(df: DataFrame, dates: list[str]) -> DataFrame:
    return df.filter(is_in_dates(F.col("transit_date"), dates))
