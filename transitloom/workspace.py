"""Storage for intermediate tables and job outputs.

Intermediate tables are stored as Parquet under ``spark.checkpoint.dir``. They survive executor loss, and Spark
knows their actual size, so it broadcasts one only if it is below the broadcast threshold and otherwise
falls back to a shuffle join whose skewed partitions it can split.
"""

import contextlib
import contextvars
import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitloom import storage
from transitloom.partitioning import cluster_for_write, never_broadcast

MAX_BROADCAST_ROWS = 1_000_000

_staged_in_scope: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "staged_in_scope"
)
_local_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _local_folder_lock:
        return _get_local_folder().name


@functools.cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback temporary directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="transitloom-", ignore_cleanup_errors=True
    )


def _new_folder_path(spark: SparkSession, kind: str) -> str:
    return f"{get_shared_folder(spark)}/transitloom/{kind}/{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as an intermediate table and return that table."""
    spark = rows.sparkSession
    folder = _new_folder_path(spark, "staged")
    storage.writer(rows).save(folder)
    _staged_in_scope.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Stage a DataFrame and return it along with an aggregate metric observed during the write."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, metric.alias("measure")))
    return staged_df, observation.get["measure"]


def stage_lookup(rows: DataFrame) -> DataFrame:
    """Stage a computed lookup before joining it to a large table that may have a hot key.

    Spark optimizes a skewed join only when its inputs are stored or freshly shuffled, not directly after an
    aggregate or a window, and it shuffles the large side before it knows the size of a computed one. A lookup
    with more than `MAX_BROADCAST_ROWS` rows is never broadcast, however well its files compress.
    """
    staged_df, row_count = stage_with_metric(rows, F.count("*"))
    return never_broadcast(staged_df) if row_count > MAX_BROADCAST_ROWS else staged_df


@contextlib.contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that `stage` created within the block."""
    folders: list[str] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            storage.remove_owned_folder(spark, folder)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks in one step do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]


def stage_lookups(*tables: DataFrame) -> list[DataFrame]:
    """Run `stage_lookup` on several independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(functools.partial(stage_lookup, df) for df in tables)
    )


class Output:
    """A job's output folder, with one named subfolder per table."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else _new_folder_path(spark, "results")
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Mark a table as safe to overwrite and return its path. Raise if it exists and no job created it."""
        marker_path = self.path(f"_tables/{name}")
        if not storage.exists(self.spark, marker_path):
            if storage.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by a job; choose another output folder"
                )
            storage.make_folder(self.spark, marker_path)
        return self.path(name)

    def within(self, name: str) -> "Output":
        """Return a nested `Output` rooted at the named subfolder."""
        return Output(self.spark, self.path(name))

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named Parquet table with the given rows and read it back."""
        output_df = cluster_for_write(rows, partition_by) if partition_by else rows
        storage.writer(output_df).save(
            self.claim(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(*rows.columns)
        )

    def write_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and write the table unless a previous run completed it, then read it back."""
        success_marker = self.path(f"_tables/{name}/finished")
        if not storage.exists(self.spark, success_marker):
            self.write(name, compute())
            storage.make_folder(self.spark, success_marker)
        return self.read(name)

    def write_values(self, name: str, **values: Any) -> DataFrame:
        """Write the given values as a single-row table."""
        columns = (F.lit(value).alias(column) for column, value in values.items())
        return self.write(name, self.spark.range(1, numPartitions=1).select(*columns))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        steps = (functools.partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *steps)))
