"""Stateful stream deduplication with no limit on how late a duplicate can arrive."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from transitloom.streaming.parcels import (
    SHARDS_PER_DAY,
    to_payload_row,
    deserialize_payloads,
    pack,
    transform_shards,
    unpack,
    with_shard_key,
)

# IDs that differ only in this many low bits share a shard, so their small deltas compress well.
_NEAR_BITS = 10

_NO_ID = np.iinfo(np.int64).min

ArrowTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def deduplicate_stream(
    records: DataFrame,
    date_column: str = "transit_date",
    then: ArrowTransform = iter,
    schema: str | None = None,
) -> DataFrame:
    """Deduplicate a stream by ``record_id``. Duplicates are assumed to share the date or timestamp in ``date_column``.

    The state store keeps each day's IDs in `SHARDS_PER_DAY` entries, whereas ``dropDuplicates`` would read and write
    one entry per record. Sharding by ID avoids skew from a trip or vehicle with a large share of the records.
    ``then`` and ``schema`` act like `mapInArrow` on the result, but avoid a round trip between Python and the JVM.
    """
    sharded = with_shard_key(
        records,
        F.to_date(date_column),
        [F.shiftright("record_id", _NEAR_BITS)],
        SHARDS_PER_DAY,
    )
    return transform_shards(
        sharded, _DeduplicationProcessor(then), schema or records.schema
    )


class _DeduplicationProcessor(StatefulProcessor):
    def __init__(self, then: ArrowTransform):
        self._then = then

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("ids", "steps BINARY")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        saved_state = self._state.get()
        seen_ids = (
            np.cumsum(unpack(saved_state[0])["step"].to_numpy())
            if saved_state
            else np.empty(0, np.int64)
        )
        initial_count = len(seen_ids)
        for records in deserialize_payloads(rows):
            ids, first_indices = np.unique(
                records["record_id"].fill_null(_NO_ID).to_numpy(), return_index=True
            )
            is_new = np.searchsorted(seen_ids, ids, "left") == np.searchsorted(
                seen_ids, ids, "right"
            )
            seen_ids = np.sort(np.concatenate([seen_ids, ids[is_new]]), kind="stable")
            for batch in self._then(records.take(first_indices[is_new]).to_batches()):
                yield to_payload_row(pa.table(batch))
        if len(seen_ids) > initial_count:
            self._state.update(
                (pack(pa.table({"step": np.diff(seen_ids, prepend=0)})),)
            )
