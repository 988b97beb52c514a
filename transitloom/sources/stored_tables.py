"""Partitioned Parquet tables updated by batch append or partition overwrite. Interrupted writes are safe to retry."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitloom import storage
from transitloom.partitioning import cluster_for_write
from transitloom.session import UNSORTED_WRITE_SETTINGS, passing_settings
from transitloom.sources.tables import empty_table


class BatchTable:
    """An append-only table with one ``batch_id=<number>`` partition per write. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark, self._root = spark, root
        self._stored = StructType.fromDDL(schema)
        self._schema = StructType.fromDDL(f"{schema}, batch_id BIGINT")

    @property
    def next_batch(self) -> int:
        """The highest stored batch ID plus one, or 0 if there are no batches."""
        name_parts = (
            name.partition("batch_id=")
            for name in storage.list_child_names(self._spark, self._root)
        )
        return max(
            (int(batch_id) + 1 for _, separator, batch_id in name_parts if separator),
            default=0,
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Atomically write ``df`` as batch ``batch_id`` (the next one by default) and return the stored batch.

        A replayed batch is not written again, but is still evaluated so that streaming state is updated.
        """
        batch_id = self.next_batch if batch_id is None else batch_id
        if storage.exists(self._spark, self._folder(batch_id)):
            df.write.format("noop").mode("append").save()
        else:
            temp_path = f"{self._root}/_drafts/{uuid.uuid4().hex}"
            storage.writer(df.to(self._stored)).save(temp_path)
            storage.publish(self._spark, temp_path, self._folder(batch_id))
        return self.read_batch(batch_id)

    def read(self) -> DataFrame:
        """Read all stored batches, including the ``batch_id`` column."""
        if not self.next_batch:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._root)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        if not storage.exists(self._spark, self._folder(batch_id)):
            return empty_table(self._spark, self._stored)
        return self._spark.read.schema(self._stored).parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/batch_id={batch_id}"


class PartitionedTable:
    """A table partitioned by a date or integer ``column`` and updated with dynamic partition overwrite.

    An interrupted write can leave a partition stale or missing, so the data must be recomputable from other tables.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, column: str):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema)
        self._column = column

    @property
    def is_written(self) -> bool:
        """Whether at least one `replace` has completed."""
        return storage.exists(self._spark, f"{self._root}/_written")

    def read(self) -> DataFrame:
        """Read all rows. The result is valid until the next `replace`."""
        if not storage.exists(self._spark, self._root):
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._root)
            .select(*self._schema.names)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection = (),
        retained: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any in ``partitions`` that receive no rows.

        ``retained`` holds rows read from those partitions that must be preserved. They are already clustered by
        partition, so they are written back without a shuffle.
        """
        observation = Observation()
        written_partitions = F.collect_set(F.col(self._column).cast("string")).alias(
            "filled"
        )
        output_df = cluster_for_write(df.to(self._schema), [self._column])
        if retained is not None:
            output_df = output_df.union(retained.to(self._schema))
        with passing_settings(
            df.sparkSession, {} if retained is None else UNSORTED_WRITE_SETTINGS
        ):
            writer = storage.writer(output_df.observe(observation, written_partitions))
            writer.save(
                self._root,
                None,
                "overwrite",
                self._column,
                partitionOverwriteMode="dynamic",
            )
        empty_df = empty_table(self._spark, self._schema).drop(self._column)
        for value in set(map(str, partitions)).difference(observation.get["filled"]):
            if storage.exists(
                self._spark, folder := f"{self._root}/{self._column}={value}"
            ):
                storage.writer(empty_df).save(folder, mode="overwrite")
        storage.make_folder(self._spark, f"{self._root}/_written")
