"""Order-dependent operations within groups, for skewed data in which one group may hold a large share of all rows.

A window processes each group in one task. That is the cheapest plan for normal groups and a bottleneck
for an oversized one. `BySize` isolates the oversized groups, and `Ordering` splits only those into consecutive
chunks, applies the window to each chunk, and merges the results through the chunks' boundary rows.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from transitloom.partitioning import get_parallelism, estimate_task_count
from transitloom.workspace import stage_with_metric

MAX_GROUP_ROWS_CONF = "spark.transitloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

CHUNK_COLUMN = "_piece"

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Spark drops lower-ranked rows before the shuffle, so hot keys are cheap."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_fetches(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest fetch per key. Fetch ids only break ties, as they are not chronological."""
    return first_per_key(fetches, keys, [F.desc("fetched_at"), F.desc("fetch_id")])


@dataclass(frozen=True)
class BySize:
    """Rows split into normal groups (``short``) and groups too large for one task (``long``), if any.

    ``short_rows`` is the row count of the normal groups when they were counted, or 0 if they never were.
    """

    short: DataFrame
    long: DataFrame | None = None
    short_rows: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], counted: DataFrame | None = None
    ) -> "BySize":
        """Split rows by the size of their group.

        Counting requires an extra scan of the key columns. If ``df`` is expensive to compute, pass a
        materialized table as ``counted`` whose groups are at least as large.
        """
        counted = df if counted is None else counted
        is_oversized = F.col("count") > max_group_rows(df.sparkSession)
        observation = Observation()
        group_sizes = (
            counted.groupBy(*keys)
            .count()
            .observe(
                observation, F.sum(F.when(~is_oversized, F.col("count"))).alias("rows")
            )
        )
        oversized_groups, oversized_count = stage_with_metric(
            group_sizes.filter(is_oversized), F.count("*")
        )
        return replace(
            cls.apart(df, keys, oversized_groups) if oversized_count else cls(df),
            short_rows=observation.get["rows"] or 0,
        )

    @classmethod
    def apart(
        cls, df: DataFrame, keys: Sequence[str], oversized_groups: DataFrame
    ) -> "BySize":
        """Isolate the rows of groups that are known to be oversized."""
        oversized_keys = oversized_groups.select(
            *(F.col(key).alias(f"_long_{key}") for key in keys)
        )
        join_condition = reduce(
            operator.and_,
            (F.col(key).eqNullSafe(F.col(f"_long_{key}")) for key in keys),
        )
        return cls(
            df.join(oversized_keys, join_condition, "anti"),
            df.join(oversized_keys, join_condition, "semi"),
        )

    @classmethod
    def of_staged(cls, df: DataFrame, keys: Sequence[str]) -> "BySize":
        """Stage the rows and split them by group size, skipping the group counts if the total is within the limit."""
        staged, row_count = stage_with_metric(df, F.count("*"))
        return (
            cls.of(staged, keys)
            if row_count > max_group_rows(df.sparkSession)
            else cls(staged)
        )

    def map(
        self, transform: Transform, oversized_transform: Transform | None = None
    ) -> "BySize":
        """Apply a transform that never mixes groups to both subsets; ``oversized_transform`` overrides it for ``long``."""
        oversized_df = (
            None if self.long is None else (oversized_transform or transform)(self.long)
        )
        return replace(self, short=transform(self.short), long=oversized_df)

    def gather(self, keys: Sequence[str]) -> "BySize":
        """Repartition the normal groups by key, so that all later per-group operations share one shuffle.

        Adaptive execution sizes tasks by compressed bytes, which can put millions of narrow rows in one task. It
        chooses the partition count only when all rows would fit in one task per core.
        """
        num_tasks = estimate_task_count(self.short, self.short_rows)
        is_small = num_tasks <= self.short.sparkSession.sparkContext.defaultParallelism
        return replace(
            self,
            short=(
                self.short.repartition(*keys)
                if is_small
                else self.short.repartition(num_tasks, *keys)
            ),
        )

    def together(self) -> DataFrame:
        """Union both subsets into one DataFrame."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(CHUNK_COLUMN))
        )


@dataclass(frozen=True)
class Ordering:
    """Grouping keys and a total order of the rows within each group.

    The window methods work on any DataFrame. They also work on groups chunked by `split`, as long
    as intermediate transforms preserve `CHUNK_COLUMN`.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def apply(self, data: DataFrame | BySize, transform: Transform) -> DataFrame:
        """Apply a transform that uses this ordering, chunking the groups that are too large for one task."""
        if isinstance(data, DataFrame):
            data = BySize.of_staged(data, self.keys)
        return self.split_long(data).map(transform).together()

    def split_long(self, groups: BySize) -> BySize:
        """Apply `split` to the oversized groups only."""
        return groups.map(lambda df: df, self.split)

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition every group into consecutive chunks, with ascending ids in `CHUNK_COLUMN`."""
        partitioned = df.repartitionByRange(
            get_parallelism(df), *self.keys, *self.order
        )
        return partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id())

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add values from the previous row (lag); null on a group's first row."""
        return self._neighbour(df, F.lag, values)

    def following(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add values from the next row (lead); null on a group's last row."""
        return self._neighbour(df, F.lead, values)

    def number(self, df: DataFrame, name: str, start: int = 0) -> DataFrame:
        """Add the row number within each group as a BIGINT, counting from ``start``."""
        if CHUNK_COLUMN not in df.columns:
            return df.withColumn(
                name, F.row_number().over(self._window()).cast("long") + (start - 1)
            )
        return self.running_sum(df, name, F.lit(1)).withColumn(
            name, F.col(name) + (start - 1)
        )

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of a non-null value within each group, including the current row."""
        return self._running(
            df,
            name,
            value,
            F.sum,
            lambda chunk_sum, carry: chunk_sum + F.zeroifnull(carry),
        )

    def running_min(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running minimum within each group, including the current row."""
        return self._running(df, name, value, F.min, F.least)

    def running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum within each group, including the current row."""
        return self._running(df, name, value, F.max, F.greatest)

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _neighbour(
        self, df: DataFrame, offset_fn: Callable, values: dict[str, Column]
    ) -> DataFrame:
        if CHUNK_COLUMN not in df.columns:
            group_window = self._window()
            return df.withColumns(
                {
                    name: offset_fn(value).over(group_window)
                    for name, value in values.items()
                }
            )
        chunk_window = self._window(CHUNK_COLUMN)
        value_struct = F.struct(*(value.alias(name) for name, value in values.items()))
        is_interior = (
            F.lag(CHUNK_COLUMN).over(chunk_window).isNotNull()
            & F.lead(CHUNK_COLUMN).over(chunk_window).isNotNull()
        )
        # The boundary rows of a group's chunks share one small partition; interior rows stay partitioned by chunk.
        boundary_window = self._window(F.when(F.col("_inner"), F.col(CHUNK_COLUMN)))
        return (
            df.withColumns(
                {
                    "_beside": offset_fn(value_struct).over(chunk_window),
                    "_inner": is_interior,
                }
            )
            .withColumn(
                "_beside",
                F.coalesce("_beside", offset_fn(value_struct).over(boundary_window)),
            )
            .withColumns({name: F.col("_beside")[name] for name in values})
            .drop("_beside", "_inner")
        )

    def _running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> DataFrame:
        running_frame = (Window.unboundedPreceding, Window.currentRow)
        if CHUNK_COLUMN not in df.columns:
            return df.withColumn(
                name, agg_fn(value).over(self._window().rowsBetween(*running_frame))
            )
        chunk_window = self._window(CHUNK_COLUMN)
        chunk_agg = agg_fn(value).over(chunk_window.rowsBetween(*running_frame))
        # Each chunk's last row holds its aggregate. Combine those of preceding chunks and propagate the result to every row.
        preceding_window = self._window(
            F.when(~F.col("_last"), F.col(CHUNK_COLUMN))
        ).rowsBetween(running_frame[0], -1)
        carry = F.max("_carried").over(Window.partitionBy(*self.keys, CHUNK_COLUMN))
        return (
            df.withColumns(
                {
                    name: chunk_agg,
                    "_last": F.lead(CHUNK_COLUMN).over(chunk_window).isNull(),
                }
            )
            .withColumn(
                "_carried", F.when(F.col("_last"), agg_fn(name).over(preceding_window))
            )
            .withColumn(name, combine_fn(F.col(name), carry))
            .drop("_last", "_carried")
        )
