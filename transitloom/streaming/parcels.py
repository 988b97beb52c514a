"""Batched Arrow serialization for the input and output of stateful processors.

`transformWithState` converts every row to Python objects, and every state entry requires state store calls. To reduce
this overhead, each day's rows are hashed into shards with one state entry each, and a shard's rows are passed as
payloads: Arrow tables serialized into a single binary value.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

SHARDS_PER_DAY = 64
SHARD_KEY = ["_day", "_lot"]

# Approximate number of bytes to buffer when serializing rows or deserializing payloads.
_MAX_BUFFER_BYTES = 32 * 2**20


def with_shard_key(
    df: DataFrame, day: Column, keys: Iterable[Column | str], shards_per_day: int
) -> DataFrame:
    """Add the `SHARD_KEY` columns, assigning rows with the same day and keys to the same shard."""
    return df.withColumns(
        dict(zip(SHARD_KEY, (day, F.pmod(F.xxhash64(*keys), F.lit(shards_per_day)))))
    )


def transform_shards(
    df: DataFrame, processor: StatefulProcessor, schema: StructType | str
) -> DataFrame:
    """Apply a stateful processor to each shard of a stream.

    The processor must read its input with `deserialize_payloads` and build its output rows with `to_payload_row`.
    """
    payloads_df = df.mapInArrow(
        _pack_shards,
        df.select(*SHARD_KEY, F.lit(None).cast("binary").alias("parcel")).schema,
    )
    results_df = payloads_df.groupBy(*SHARD_KEY).transformWithState(
        processor, "parcel BINARY", "Append", "None"
    )
    return results_df.mapInArrow(_unpack_results, schema)


def deserialize_payloads(payload_rows: Iterator[Row]) -> Iterator[pa.Table]:
    """Deserialize a shard's payloads into Arrow tables of bounded size."""
    return _coalesce_tables(unpack(row.parcel) for row in payload_rows)


def to_payload_row(table: pa.Table) -> Row:
    """Serialize a table of processor output into a single payload row."""
    return Row(parcel=pack(table))


def pack(table: pa.Table) -> bytes:
    """Serialize a table as an LZ4-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> pa.Table:
    """Deserialize a table serialized by `pack`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_tables(map(pa.table, batches)):
        indexed = table.select(SHARD_KEY).append_column(
            "row", pa.array(np.arange(len(table)))
        )
        shards, data = indexed.group_by(SHARD_KEY, use_threads=False).aggregate(
            [("row", "list")]
        ), table.drop_columns(SHARD_KEY)
        payloads = pa.array(
            (pack(data.take(row_indices.values)) for row_indices in shards["row_list"]),
            pa.binary(),
        )
        yield from shards.select(SHARD_KEY).append_column(
            "parcel", payloads
        ).to_batches()


def _unpack_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_tables(
        unpack(payload.as_py()) for batch in batches for payload in batch["parcel"]
    ):
        yield from table.to_batches()
