"""Published passenger counts, stored as Parquet partitioned by year, month, day and route."""

import datetime
import operator
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitloom import storage
from transitloom.functions.dates import date_literal
from transitloom.operators.cleaning import filter_new_rows
from transitloom.partitioning import get_parallelism, estimate_task_count
from transitloom.sources.folder_names import from_folder_value, to_folder_value
from transitloom.sources.tables import SCHEMAS, empty_table
from transitloom.workspace import stage, stage_with_metric

PARTITION_COLUMNS = ["year", "month", "day", "route_id"]

DEFAULT_FILE_ROWS = 4_000_000

# This Bloom filter size per record gives a false positive rate of about 0.1%.
_BLOOM_FILTER_BYTES_PER_ID = 2


def select_slice(
    records: DataFrame,
    start: datetime.date,
    end: datetime.date,
    routes: Collection[str] | None = None,
) -> DataFrame:
    """Filter records to an inclusive date range and, optionally, to exact route IDs.

    The range is applied to the date column for row group skipping and to the partition columns for partition pruning.
    """
    partition_filter = _partition_bound_predicate(
        start, operator.gt
    ) & _partition_bound_predicate(end, operator.lt)
    filtered = records.filter(
        F.col("transit_date").between(date_literal(start), date_literal(end))
        & partition_filter
    )
    return (
        filtered
        if routes is None
        else filtered.filter(F.col("route_id").isin(list(routes)))
    )


def _partition_bound_predicate(
    bound: datetime.date, compare: Callable[[Column, int], Column]
) -> Column:
    year, month, day = map(F.col, PARTITION_COLUMNS[:3])
    in_month = (month == bound.month) & (compare(day, bound.day) | (day == bound.day))
    return compare(year, bound.year) | (
        (year == bound.year) & (compare(month, bound.month) | in_month)
    )


def deduplicate_and_partition_by_file(
    records: DataFrame, sizing_df: DataFrame, file_rows: int = DEFAULT_FILE_ROWS
) -> tuple[DataFrame, int]:
    """Return the deduplicated records, repartitioned by output file, and the estimated maximum rows per file.

    Duplicates share a partition, so one shuffle does both. Partitions with over ``file_rows`` rows in ``sizing_df`` are
    split into files by salting on a hash of the record ID. If duplicates alone could fill a file, they are dropped
    first to avoid skewing a single task. The task count scales with the row count to avoid spills.
    """
    key_hash = F.xxhash64(*PARTITION_COLUMNS).alias("_folder")
    row_count = F.col("rows")
    sizes = sizing_df.groupBy(key_hash).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("record_id").alias("ids")
    )
    metrics = F.struct(
        F.sum(row_count), F.max(row_count), F.max(row_count - 1.25 * F.col("ids"))
    )
    sizes, (total_rows, max_rows, max_duplicates) = stage_with_metric(sizes, metrics)
    num_tasks = max(
        get_parallelism(records), estimate_task_count(records, total_rows or 0)
    )
    if (max_rows or 0) <= file_rows:
        return (
            records.repartition(num_tasks, *PARTITION_COLUMNS).distinct(),
            max_rows or 0,
        )
    oversized_partitions = stage(sizes.filter(row_count > file_rows))
    if max_duplicates > file_rows:
        records = records.distinct()
    salt = F.pmod(F.xxhash64("record_id"), F.ceil(F.col("ids") / file_rows)).alias(
        "_file"
    )
    salted = (
        records.select("*", key_hash)
        .join(oversized_partitions, "_folder", "left")
        .select(*records.columns, salt)
    )
    return (
        salted.repartition(num_tasks, *PARTITION_COLUMNS, "_file")
        .distinct()
        .drop("_file"),
        file_rows,
    )


def _bloom_filter_options(file_rows: int) -> dict[str, object]:
    """Return writer options for a ``record_id`` Bloom filter per row group. Parquet picks the smallest size that fits."""
    return {
        "parquet.bloom.filter.enabled#record_id": True,
        "parquet.bloom.filter.fpp#record_id": 0.001,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.candidates.number#record_id": 14,
        "parquet.bloom.filter.max.bytes": 1
        << (_BLOOM_FILTER_BYTES_PER_ID * max(file_rows, 1000)).bit_length(),
    }


class CountDataset:
    """A partitioned dataset with one row per ``record_id``, readable by any Parquet reader.

    Supports one writer at a time. An interrupted write leaves only complete files visible and is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_rows: int = DEFAULT_FILE_ROWS
    ):
        self.spark = spark
        self.root = root
        self._file_rows = file_rows
        self._schema = StructType.fromDDL(SCHEMAS["apc_records"])
        self._written_mark = f"{root}/_written"

    @property
    def is_written(self) -> bool:
        """Whether at least one write has completed."""
        return storage.exists(self.spark, self._written_mark) or storage.exists(
            self.spark, f"{self.root}/_SUCCESS"
        )

    def publish(self, records: DataFrame) -> None:
        """Deduplicate and write the records, overwriting only the partitions they belong to."""
        self._write(
            records,
            records,
            "overwrite" if storage.exists(self.spark, self.root) else "append",
        )

    def merge(self, records: DataFrame) -> None:
        """Append records that are not already stored, as new files in their partitions.

        Duplicates share a date, so only the IDs in the incoming day partitions are read. Existing files are never
        rewritten, and retrying an interrupted merge skips the records it already wrote.
        """
        new_records = records
        if storage.exists(self.spark, self.root):
            days = records.select(*PARTITION_COLUMNS[:3]).distinct().collect()
            new_records = filter_new_rows(records, self._read_days(days))
        self._write(new_records, records, "append")

    def day_folders(
        self,
        start: datetime.date = datetime.date.min,
        end: datetime.date = datetime.date.max,
    ) -> dict[datetime.date, str]:
        """Map each stored date in an inclusive range to its partition path, without listing other years or months."""
        partitions = [(self.root, ())]
        for depth, column in enumerate(PARTITION_COLUMNS[:3], 1):
            children = (
                (f"{folder}/{name}", (*date_parts, int(name.partition("=")[2])))
                for folder, date_parts in partitions
                for name in storage.list_child_names(self.spark, folder)
                if name.startswith(f"{column}=")
            )
            partitions = [
                child
                for child in children
                if start.timetuple()[:depth] <= child[1] <= end.timetuple()[:depth]
            ]
        return {datetime.date(*date_parts): folder for folder, date_parts in partitions}

    def read(self) -> DataFrame:
        """Read all records. The explicit schema prevents route ``007`` from being inferred as the integer 7."""
        return self._read([self.root])

    def read_slice(
        self,
        start: datetime.date,
        end: datetime.date,
        routes: Collection[str] | None = None,
    ) -> DataFrame:
        """Apply `select_slice` to the stored records, without listing partitions outside the date range."""
        return select_slice(
            self._read(list(self.day_folders(start, end).values())), start, end, routes
        )

    def _read_days(self, days: Collection[tuple[int, int, int]]) -> DataFrame:
        year_folders = set(storage.list_child_names(self.spark, self.root))
        candidate_days = (day for day in days if f"year={day[0]}" in year_folders)
        return self._read(
            [
                f"{self.root}/year={year}/month={month}/day={day}"
                for year, month, day in candidate_days
            ]
        )

    def _read(self, folders: list[str]) -> DataFrame:
        existing_folders = [
            folder for folder in folders if storage.exists(self.spark, folder)
        ]
        if not existing_folders:
            return empty_table(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.root)
        records = reader.parquet(*existing_folders).select(*self._schema.names)
        return records.withColumn("route_id", from_folder_value(F.col("route_id")))

    def _write(self, records: DataFrame, sizing_df: DataFrame, mode: str) -> None:
        output_df, file_rows = deduplicate_and_partition_by_file(
            records.select(*self._schema.names), sizing_df, self._file_rows
        )
        route = to_folder_value(self.spark, self.root, F.col("route_id"))
        writer = storage.writer(output_df.withColumn("route_id", route)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(
            self.root,
            mode=mode,
            partitionBy=PARTITION_COLUMNS,
            **_bloom_filter_options(file_rows),
        )
        storage.make_folder(self.spark, self._written_mark)


class RollingDataset:
    """A rolling one-month window of passenger counts, backed by a `CountDataset`.

    Rolling forward appends the new days and then records the new as-of date. From then on, reads exclude
    days outside the window. Expired partitions are deleted only if this instance created them.
    Those from earlier runs are left for external cleanup, which can find them with `expired_folders`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._dataset = CountDataset(spark, root)
        self._markers = f"{root}/_as_of"
        self._own_folders: set[str] = set()

    @property
    def as_of(self) -> datetime.date | None:
        """The end date of the current window, or None before the first roll."""
        markers = storage.list_child_names(self._spark, self._markers)
        return datetime.date.fromisoformat(markers[-1]) if markers else None

    def roll(self, records: DataFrame, as_of: datetime.date) -> None:
        """Advance the as-of date and append any records in the resulting window that are not already stored."""
        as_of = max(as_of, self.as_of or as_of)
        existing_folders = set(self._dataset.day_folders().values())
        self._dataset.merge(select_slice(records, rolling_month_start(as_of), as_of))
        self._own_folders |= (
            set(self._dataset.day_folders().values()) - existing_folders
        )
        storage.make_folder(self._spark, f"{self._markers}/{as_of.isoformat()}")
        for folder in self._own_folders.intersection(self.expired_folders().values()):
            storage.remove_owned_folder(self._spark, folder)

    def read(self) -> DataFrame:
        """Read the records in the one-month window ending on the as-of date."""
        as_of = self.as_of
        if as_of is None:
            return self._dataset.read().limit(0)
        return self._dataset.read_slice(rolling_month_start(as_of), as_of)

    def expired_folders(self) -> dict[datetime.date, str]:
        """Map each stored date before the current window to its partition path."""
        as_of = self.as_of
        folders_by_date = self._dataset.day_folders() if as_of else {}
        return {
            day: folder
            for day, folder in folders_by_date.items()
            if day < rolling_month_start(as_of)
        }


def rolling_month_start(as_of: datetime.date) -> datetime.date:
    """Return ``as_of`` minus one calendar month (clamped to the end of a shorter month), plus one day."""
    prev_month_end = as_of.replace(day=1) - datetime.timedelta(1)
    return prev_month_end.replace(
        day=min(as_of.day, prev_month_end.day)
    ) + datetime.timedelta(1)
