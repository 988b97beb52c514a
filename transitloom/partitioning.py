"""Helpers for partitioning rows across tasks and files. They do not affect query results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_ROWS_CONF = "spark.transitloom.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Multiple task waves balance the load for inputs with skewed sizes, such as archives.
_BYTES_PER_WAVE = 2 * 2**20
_MAX_WAVES = 4

# At this many input bytes per core, the scan has enough splits to use all cores without repartitioning.
_SPLIT_BYTES = 16 * 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the plan's inputs. The result is very large if Spark has no size statistics."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive parsing, unless the input already has enough splits."""
    bytes_per_core = estimate_input_bytes(df) / _default_parallelism(df)
    if bytes_per_core >= _SPLIT_BYTES:
        return df
    return df.repartition(
        _default_parallelism(df)
        * min(1 + int(bytes_per_core / _BYTES_PER_WAVE), _MAX_WAVES)
    )


def get_parallelism(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, with a minimum of one per core."""
    return max(
        _default_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(df: DataFrame, num_rows: int) -> int:
    """Estimate the number of tasks needed to hold ``num_rows`` rows in memory, with a minimum of one per core."""
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS))
    )
    return max(_default_parallelism(df), math.ceil(num_rows / rows_per_task))


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, using an explicit partition count to prevent AQE from coalescing."""
    return df.repartition(get_parallelism(df), *keys)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side whose size Spark underestimates, such as unzipped or exploded rows."""
    return df.hint("merge")


def cluster_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Oversized partitions are split."""
    return df.hint("rebalance", *partition_columns)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
