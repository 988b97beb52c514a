"""A copy of the passenger counts, bucketed and sorted by trip.

Cleaning, auditing and passenger load tracking all start by shuffling records by trip, which dominates their cost.
Bucketing performs that shuffle once. Spark knows how a bucketed table is partitioned, so these jobs read it with one
task per bucket and no shuffle. Trips too long for one task are stored in a separate long-trips directory.
Late-arriving records are appended to their trips' buckets, so the table stays current without a rebuild.
"""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom import storage
from transitloom.functions.dates import is_in_dates
from transitloom.operators.cleaning import TRIP_KEY, trip_ordering, filter_new_rows
from transitloom.operators.ordering import BySize, max_group_rows
from transitloom.partitioning import estimate_task_count
from transitloom.sources.tables import SCHEMAS
from transitloom.workspace import stage, stage_lookup, stage_with_metric

_SORT_COLUMNS = [*TRIP_KEY, *trip_ordering().order]

# The completion marker's name is this prefix followed by the bucket count.
_BUCKET_MARKER_PREFIX = "_buckets-"


def write_trip_buckets(
    records: DataFrame, root: str, num_buckets: int | None = None
) -> None:
    """Deduplicate the records and write them bucketed by trip, overwriting any existing table.

    One task holds a whole bucket, so ``num_buckets`` defaults to an estimate from the row count. Size on disk is a
    poor guide: a record is about 50 times larger in memory than in Parquet.
    """
    spark = records.sparkSession
    trips = BySize.of(records, TRIP_KEY)
    num_buckets = num_buckets or min(
        estimate_task_count(records, trips.short_rows), _max_buckets(spark)
    )
    with _temporary_table_name(spark) as table:
        writer = storage.writer(
            trips.short.repartition(num_buckets, *TRIP_KEY).distinct()
        )
        writer.bucketBy(num_buckets, *TRIP_KEY).sortBy(*_SORT_COLUMNS).saveAsTable(
            table, None, "overwrite", path=_absolute_path(spark, root)
        )
    if trips.long is not None:
        storage.writer(trips.long.distinct()).save(_long_trips_path(root))
    storage.make_folder(spark, f"{root}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def merge_trip_buckets(records: DataFrame, root: str) -> None:
    """Append new records to a completed bucketed table, writing one file per affected bucket.

    Existing files are never rewritten. A trip that becomes too long for one task is copied in full to the long-trips
    directory and read from there afterwards. Assumes a single writer. An interrupted merge is safe to rerun.
    """
    spark = records.sparkSession
    transit_date = F.col("transit_date")
    dates = records.agg(F.collect_set(transit_date.cast("string"))).first()[0]
    stored = _read_stored_files(spark, root).map(
        lambda df: df.filter(is_in_dates(transit_date, dates))
    )
    new_records = filter_new_rows(
        records.select(*stored.short.columns), stored.together()
    )
    deduplicated = stage(
        BySize.of(new_records, TRIP_KEY, counted=records)
        .gather(TRIP_KEY)
        .map(lambda df: df.distinct())
        .together()
    )
    long_trips, num_long_trips = stage_with_metric(
        _find_long_trips_after_merge(stored, deduplicated), F.count("*")
    )
    if num_long_trips:
        long_records = BySize.apart(
            stored.short.union(deduplicated), TRIP_KEY, long_trips
        ).long
        new_long_records = (
            long_records
            if stored.long is None
            else long_records.join(stored.long, "record_id", "anti")
        )
        storage.writer(new_long_records).save(_long_trips_path(root), mode="append")
        deduplicated = BySize.apart(deduplicated, TRIP_KEY, long_trips).short
    with _bucketed_table(spark, root, **storage.get_write_options()) as table:
        deduplicated.repartition(
            _read_bucket_count(spark, root), *TRIP_KEY
        ).write.insertInto(table)


def read_trip_buckets(spark: SparkSession, root: str) -> BySize:
    """Read a completed bucketed table. Works in any session because the bucket count is stored with the data."""
    stored = _read_stored_files(spark, root)
    if stored.long is None:
        return stored
    long_trips = stage_lookup(stored.long.select(*TRIP_KEY).distinct())
    return BySize(BySize.apart(stored.short, TRIP_KEY, long_trips).short, stored.long)


def _read_stored_files(spark: SparkSession, root: str) -> BySize:
    """Read the bucket files and the long-trip files. A trip that outgrew its bucket has its early records in both."""
    with _bucketed_table(spark, root) as table:
        bucketed = spark.table(table)
    has_long_trips = storage.exists(spark, _long_trips_path(root))
    return BySize(
        bucketed,
        (
            spark.read.schema(bucketed.schema).parquet(_long_trips_path(root))
            if has_long_trips
            else None
        ),
    )


def _find_long_trips_after_merge(stored: BySize, new_records: DataFrame) -> DataFrame:
    """Return the keys of existing long trips and of trips that ``new_records`` pushes over the row limit."""
    row_counts = (
        stored.short.groupBy(*TRIP_KEY)
        .count()
        .union(new_records.groupBy(*TRIP_KEY).count())
    )
    totals = row_counts.groupBy(*TRIP_KEY).agg(F.sum("count").alias("count"))
    oversized = totals.filter(
        F.col("count") > max_group_rows(new_records.sparkSession)
    ).select(*TRIP_KEY)
    return (
        oversized
        if stored.long is None
        else oversized.union(stored.long.select(*TRIP_KEY)).distinct()
    )


def _read_bucket_count(spark: SparkSession, root: str) -> int:
    bucket_counts = [
        name.removeprefix(_BUCKET_MARKER_PREFIX)
        for name in storage.list_child_names(spark, root)
        if name.startswith(_BUCKET_MARKER_PREFIX)
    ]
    if not bucket_counts:
        raise FileNotFoundError(f"{root} holds no finished copy by trip")
    return int(bucket_counts[0])


@contextlib.contextmanager
def _bucketed_table(spark: SparkSession, root: str, **options: object) -> Iterator[str]:
    """Temporarily register the completed buckets as a table and yield its name. Inserts inherit its ``options``."""
    num_buckets = _read_bucket_count(spark, root)
    bucket_spec = f"CLUSTERED BY ({', '.join(TRIP_KEY)}) SORTED BY ({', '.join(_SORT_COLUMNS)}) INTO {num_buckets} BUCKETS"
    location = _absolute_path(spark, root).replace("\\", "\\\\").replace("'", "\\'")
    options_sql = ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
    source = f"parquet OPTIONS ({options_sql})" if options else "parquet"
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({SCHEMAS['apc_records']}) USING {source} {bucket_spec} LOCATION '{location}'"
        )
        yield table


@contextlib.contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps the files.
    """
    table = f"trip_buckets_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _absolute_path(spark: SparkSession, root: str) -> str:
    """Fully qualify ``root``, since the catalog resolves relative paths against the warehouse directory."""
    fs, hadoop_path = storage.locate(spark, root)
    return fs.makeQualified(hadoop_path).toString()


def _long_trips_path(root: str) -> str:
    return f"{root}/_long/trips"


def _max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
