"""Limit the disk usage of multi-step operators to what a single step needs."""

import contextlib
import contextvars
import functools
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from transitloom.workspace import stage_lookup, staging_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of saved config values, one per running operator. The first is the user's original setting.
_saved_conf_values: dict[SparkSession, list[str]] = {}
_lock = threading.Lock()


def keeps_only_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to clean up the intermediate tables it stages.

    The result is staged before the intermediate tables are deleted. Spark also removes each step's shuffle
    files as soon as the step is written, rather than at the next garbage collection.
    """

    @functools.wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        outer_context = contextvars.copy_context()
        with _shuffle_cleanup_enabled(spark), staging_scope(spark):
            return outer_context.run(stage_lookup, steps(df, *args, **kwargs))

    return wrapper


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so it stays on until all concurrent operators exit."""
    with _lock:
        _saved_conf_values.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_conf_values[spark].pop())
            if not _saved_conf_values[spark]:
                del _saved_conf_values[spark]
