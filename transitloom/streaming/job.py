"""Base class for streaming jobs: file ingestion, checkpointing and idempotent micro-batch processing."""

import abc
import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from transitloom.session import passing_settings
from transitloom.sources.stored_tables import BatchTable, PartitionedTable
from transitloom.sources.tables import read_landing_stream
from transitloom.workspace import Output, staging_scope

# Keep state on executor disks in RocksDB and checkpoint only each batch's changes, unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()

# For small rows, the row limit is enough to bound an Arrow batch. A byte limit adds a size check after every row.
SMALL_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


class StreamJob(abc.ABC):
    """Incrementally updates tables in an output folder from the files that land in ``<landing_path>/<table name>``.

    State carried between batches is kept in Spark's state store and checkpointed under ``progress``. Arbitrarily late
    records are accepted, so no watermark expires the state. Spark retries interrupted batches, so `absorb` must be
    idempotent.
    """

    # Maps each input table to the columns the job needs.
    inputs: Mapping[str, Sequence[str]]

    # Default Spark settings for the query. Values set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, output: Output):
        self.spark = output.spark
        self.output = output

    def batch_table(self, name: str, schema: str) -> BatchTable:
        """Open an output table to which each batch appends a partition."""
        return BatchTable(self.spark, self.output.claim(name), schema)

    def partitioned_table(
        self, name: str, schema: str, partition_column: str
    ) -> PartitionedTable:
        """Open an output table in which each batch overwrites the affected partitions."""
        return PartitionedTable(
            self.spark, self.output.claim(name), schema, partition_column
        )

    def arrivals(self, landing_path: str, table: str) -> DataFrame:
        """Read the required columns of an input table as a stream."""
        return read_landing_stream(self.spark, f"{landing_path}/{table}", table).select(
            *self.inputs[table]
        )

    def source(self, landing_path: str) -> DataFrame:
        """Return the job's source stream, which defaults to its first input table."""
        return self.arrivals(landing_path, next(iter(self.inputs)))

    @abc.abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. A batch from a stateful operator must be evaluated exactly once."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, landing_path: str, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="5 minutes"``."""
        writer = self.source(landing_path).writeStream.option(
            "checkpointLocation", self.output.path("progress")
        )
        # A query copies the session's settings on start, so the originals can be restored immediately.
        with _start_lock, passing_settings(
            self.spark, {**_STATE_SETTINGS, **self.settings}
        ):
            return writer.foreachBatch(self._run_batch).trigger(**trigger).start()

    def catch_up(self, landing_path: str) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(landing_path, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(self.spark):
            self.absorb(batch_df, batch_id)
