"""Jobs that publish passenger counts and keep the published datasets up to date."""

import datetime
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions.clock import midnight
from transitloom.functions.numbers import total
from transitloom.sources.count_dataset import (
    PARTITION_COLUMNS,
    CountDataset,
    RollingDataset,
)
from transitloom.sources.tables import read_table
from transitloom.workspace import Output

DEFAULT_SLICE_DAY = datetime.date(2023, 9, 12)
DEFAULT_SLICE_ROUTES = ("18",)


def publish_counts(output: Output, tables: str) -> CountDataset:
    """Publish all passenger counts as ``counts``."""
    dataset = CountDataset(output.spark, output.path("counts"))
    dataset.publish(read_table(output.spark, tables, "apc_records"))
    return dataset


def apc_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the deduplicated counts partitioned by year, month, day and route, and summarize each partition."""
    return (
        publish_counts(Output(spark, output), tables)
        .read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("agency").alias("agencies"),
            total("boardings").alias("boardings"),
            total("alightings").alias("alightings"),
        )
    )


def apc_late_reload(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    loaded_before: datetime.date = datetime.date(2023, 10, 15),
    reload_from: datetime.date = datetime.date(2023, 10, 12),
) -> DataFrame:
    """Merge new and late-arriving counts into ``counts``, and report which partitions were created or extended.

    The initial load covers records received before ``loaded_before``. The reload covers records received on or
    after ``reload_from``, and the two may overlap. Partition row counts before the reload are saved in
    ``counts_before_reload``, so that a restart or rerun produces the same report.
    """
    out = Output(spark, output)
    records = read_table(spark, tables, "apc_records")
    dataset = CountDataset(spark, out.path("counts"))

    def load_and_count() -> DataFrame:
        dataset.merge(records.filter(F.col("received_at") < midnight(loaded_before)))
        return (
            dataset.read()
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.count("*").alias("stored_records"))
        )

    initial_row_counts = out.write_once(
        f"counts_before_reload/{loaded_before}_{reload_from}", load_and_count
    )
    dataset.merge(records.filter(F.col("received_at") >= midnight(reload_from)))
    row_counts = initial_row_counts.unionByName(
        dataset.read().select(*PARTITION_COLUMNS, F.lit(1).alias("records")),
        allowMissingColumns=True,
    )
    count_before = total("stored_records")
    count_after = total("records")
    action = (
        F.when(count_before == 0, "created")
        .when(count_after > count_before, "extended")
        .otherwise("unchanged")
    )
    return row_counts.groupBy(*PARTITION_COLUMNS).agg(
        count_before.alias("stored_records"),
        count_after.alias("records"),
        action.alias("action"),
    )


def apc_slice_copy(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    first: datetime.date = DEFAULT_SLICE_DAY,
    last: datetime.date = DEFAULT_SLICE_DAY,
    routes: Sequence[str] = DEFAULT_SLICE_ROUTES,
    published: str | None = None,
) -> DataFrame:
    """Copy the published counts for the given date range and routes to ``counts_slice`` and return the copy.

    ``published`` is the source dataset's folder, by default ``counts``. An existing source is never
    modified. If the default source does not exist, all records are published to it first.
    """
    out = Output(spark, output)
    source = CountDataset(spark, published or out.path("counts"))
    if not (published or source.is_written):
        publish_counts(out, tables)
    target = CountDataset(spark, out.path("counts_slice"))
    target.publish(source.read_slice(first, last, routes))
    return target.read_slice(first, last, routes)


def apc_recent_month(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    start_days_back: int = 14,
) -> DataFrame:
    """Roll ``recent_counts`` forward to the latest transit date, and summarize it per agency and day.

    A new dataset is first initialized as of ``start_days_back`` days earlier. Expired days written by
    this run are deleted. Those written by earlier runs are listed in ``expired_folders`` for cleanup.
    """
    out = Output(spark, output)
    records = read_table(spark, tables, "apc_records")
    dataset = RollingDataset(spark, out.path("recent_counts"))
    as_of = records.agg(F.max("transit_date")).first()[0]
    if as_of:
        if dataset.as_of is None:
            dataset.roll(records, as_of - datetime.timedelta(start_days_back))
        dataset.roll(records, as_of)
    expired = dataset.expired_folders()
    arrow_columns = {
        "transit_date": pa.array(expired.keys(), pa.date32()),
        "folder": pa.array(expired.values(), pa.string()),
    }
    out.write("expired_folders", spark.createDataFrame(pa.table(arrow_columns)))
    return (
        dataset.read()
        .groupBy("agency", "transit_date")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("route_id").alias("routes"),
            total("boardings").alias("boardings"),
        )
    )
