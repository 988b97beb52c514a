"""Track trip completeness incrementally using per-trip aggregates in Spark's state store.

Reading and writing a state entry from Python costs far more than classifying a trip, so each day's trips are hashed
into shards. The trips in a shard share one state entry and are classified together as a single Arrow table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from transitloom import storage
from transitloom.operators.cleaning import TRIP_KEY
from transitloom.partitioning import repartition_for_explode
from transitloom.sources.tables import empty_table
from transitloom.streaming.copies import deduplicate_stream
from transitloom.streaming.parcels import (
    SHARD_KEY,
    SHARDS_PER_DAY,
    to_payload_row,
    deserialize_payloads,
    pack,
    transform_shards,
    unpack,
    with_shard_key,
)

_TRIP_KEY_SCHEMA = "agency STRING, transit_date DATE, route_id STRING, trip_id STRING"
_AGGREGATES_SCHEMA = "records BIGINT, boardings BIGINT, last_received_at TIMESTAMP_NTZ, disrupted BOOLEAN"
_TRIP_AGGREGATES_SCHEMA = f"{_TRIP_KEY_SCHEMA}, {_AGGREGATES_SCHEMA}, stops ARRAY<INT>"
_TRIP_STATE_SCHEMA = f"{_TRIP_KEY_SCHEMA}, {_AGGREGATES_SCHEMA}, runs ARRAY<INT>"

# A shard's trips are stored as one serialized table. Their runs are flattened into one array, with a slice per trip.
_STATE_ENTRY_SCHEMA = "trips BINARY, runs ARRAY<INT>"
_STATE_NAME = "trip"

# A task aggregates its buffer after this many new rows, and retains at most this many trips between aggregations.
_HELD_ROWS = 500_000

TRIP_TOTALS_SCHEMA = f"""
    {_TRIP_KEY_SCHEMA}, records BIGINT, first_sequence INT, last_sequence INT, boardings BIGINT, last_received_at TIMESTAMP_NTZ
"""
TRIP_CHANGES_SCHEMA = f"{TRIP_TOTALS_SCHEMA}, status STRING, change STRING"


def trip_changes(records: DataFrame, shards_per_day: int = SHARDS_PER_DAY) -> DataFrame:
    """Deduplicate a stream of regular bus records and emit changes to the set of complete trips.

    The output follows `TRIP_CHANGES_SCHEMA`. A trip is 'admitted' when it becomes complete, 'updated' when it gains
    records and stays complete, and 'withdrawn' when a record marks it as disrupted or creates a stop sequence gap,
    with the reason in ``status``. Later records may fill the gap. Records are pre-aggregated during deduplication, so
    a hot key such as a placeholder trip sends only a few rows to the stateful processor. ``shards_per_day`` must not
    change for the lifetime of a checkpoint.
    """
    input_df = records.select(
        "record_id", *TRIP_KEY, "stop_sequence", "boardings", "received_at", "disrupted"
    )
    partial_sums_df = deduplicate_stream(
        input_df.fillna(0, ["boardings"]),
        then=_sum_by_trip,
        schema=_TRIP_AGGREGATES_SCHEMA,
    )
    sharded_df = with_shard_key(
        partial_sums_df, F.col("transit_date"), TRIP_KEY, shards_per_day
    )
    return transform_shards(
        repartition_for_explode(sharded_df, *SHARD_KEY),
        _TripStatusProcessor(),
        TRIP_CHANGES_SCHEMA,
    )


def read_trip_states(spark: SparkSession, progress: str) -> DataFrame:
    """Read each trip's state as of the last committed `trip_changes` batch, or no rows if none has committed.

    ``runs`` holds the start and end of each run of consecutive stop sequence numbers. Tasks read the state partitions
    from the checkpoint location ``progress``.
    """
    if not any(
        name.isdigit()
        for name in storage.list_child_names(spark, f"{progress}/commits")
    ):
        return empty_table(spark, StructType.fromDDL(_TRIP_STATE_SCHEMA))
    shards_df = (
        spark.read.format("statestore")
        .load(progress, stateVarName=_STATE_NAME)
        .select("value.*")
    )
    return shards_df.mapInArrow(_unpack_states, _TRIP_STATE_SCHEMA)


def missing_stops(states_df: DataFrame) -> DataFrame:
    """Return one row per gap in a trip's stop sequence, with the current totals for the whole trip.

    Disrupted trips are excluded because no further record can make them complete.
    """
    runs, end_index = F.col("runs"), F.col("run_end")
    incomplete_df = states_df.filter(~F.col("disrupted") & (F.size(runs) > 2))
    gaps_df = incomplete_df.withColumn(
        "run_end", F.explode(F.sequence(F.lit(1), F.size(runs) - 3, F.lit(2)))
    )
    gap_bounds = (runs[end_index] + 1).alias("first_missing"), (
        runs[end_index + 1] - 1
    ).alias("last_missing")
    return gaps_df.select(
        *TRIP_KEY, *gap_bounds, "records", "boardings", "last_received_at"
    )


class _TripStatusProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState(_STATE_NAME, _STATE_ENTRY_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        buffer = []
        if entry := self._state.get():
            previous = _deserialize_state(*entry)
            buffer = _with_flags(
                previous,
                was_complete=_classify_trips(previous) == "complete",
                is_changed=False,
            ).to_batches()
        for partial_sums in _merge_partial_sums(
            batch
            for table in deserialize_payloads(rows)
            for batch in table.to_batches()
        ):
            incoming = _with_flags(
                _stops_as_runs(pa.table(partial_sums)),
                was_complete=False,
                is_changed=True,
            )
            merged = _aggregate_by_trip(
                [*buffer, *incoming.to_batches()],
                "runs",
                was_complete="any",
                is_changed="any",
            )
            buffer = [
                _replace_column(trips, "runs", _merge_runs(trips["runs"]))
                for trips in merged
            ]
        trips = pa.Table.from_batches(buffer)
        self._state.update(
            _serialize_state(trips.drop_columns(["was_complete", "is_changed"]))
        )
        yield to_payload_row(_build_trip_changes(trips.filter(trips["is_changed"])))


def _serialize_state(trips: pa.Table) -> tuple[bytes, list[int]]:
    runs = trips["runs"].combine_chunks()
    return (
        pack(_replace_column(trips, "runs", runs.value_lengths())),
        runs.flatten().to_numpy().tolist(),
    )


def _deserialize_state(payload: bytes, runs: list[int] | pa.Array) -> pa.Table:
    trips = unpack(payload)
    return _replace_column(
        trips, "runs", _build_list_array(runs, trips["runs"].to_numpy())
    )


def _unpack_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload, runs in zip(batch["trips"], batch["runs"]):
            yield from _deserialize_state(payload.as_py(), runs.values).to_batches()


def _classify_trips(trips: pa.Table) -> np.ndarray:
    """Return each trip's status: 'complete', or the reason the cleaning step would reject it."""
    num_bounds = pc.list_value_length(trips["runs"]).to_numpy()
    reject_masks = {
        "disrupted": trips["disrupted"].to_numpy(),
        "no_sequence": num_bounds == 0,
        "hole": num_bounds > 2,
    }
    return np.select(list(reject_masks.values()), list(reject_masks), "complete")


def _build_trip_changes(trips: pa.Table) -> pa.Table:
    """Build `TRIP_CHANGES_SCHEMA` rows for trips with new records that are, or previously were, complete."""
    status = _classify_trips(trips)
    was_complete = trips["was_complete"].to_numpy()
    is_complete = status == "complete"
    change_type = np.where(
        was_complete, np.where(is_complete, "updated", "withdrawn"), "admitted"
    )
    should_emit = was_complete | is_complete
    emitted_trips = trips.drop_columns("runs").filter(should_emit)
    runs = trips["runs"].combine_chunks()
    offsets = runs.offsets.to_numpy()
    return pa.table(
        {
            **{name: emitted_trips[name] for name in (*TRIP_KEY, "records")},
            "first_sequence": runs.values.take(offsets[:-1][should_emit]),
            "last_sequence": runs.values.take(offsets[1:][should_emit] - 1),
            "boardings": emitted_trips["boardings"],
            "last_received_at": emitted_trips["last_received_at"],
            "status": pa.array(status[should_emit], pa.string()),
            "change": pa.array(change_type[should_emit], pa.string()),
        }
    )


def _stops_as_runs(partial_sums: pa.Table) -> pa.Table:
    """Convert partial sums to the state schema: each stop becomes its own run, and null ``disrupted`` becomes false."""
    stops = partial_sums["stops"].combine_chunks()
    runs = _build_list_array(
        np.repeat(stops.flatten().to_numpy(), 2), 2 * stops.value_lengths().to_numpy()
    )
    null_filled = _replace_column(
        partial_sums, "disrupted", partial_sums["disrupted"].fill_null(False)
    )
    return null_filled.drop_columns("stops").append_column("runs", runs)


def _merge_runs(runs: pa.ListArray) -> pa.ListArray:
    """Sort each trip's runs and merge overlapping or adjacent ones."""
    trip_indices = runs.value_parent_indices().to_numpy()[::2]
    # Offset each trip into a disjoint numeric range so that a single sort handles all trips.
    trip_offsets = trip_indices[:, None] << 33
    bounds = np.sort(runs.flatten().to_numpy().reshape(-1, 2) + trip_offsets, axis=0)
    is_new_run = np.ones(len(bounds), bool)
    is_new_run[1:] = bounds[1:, 0] > bounds[:-1, 1] + 1
    starts, ends = (bounds - trip_offsets).T
    merged = np.column_stack([starts[is_new_run], ends[np.roll(is_new_run, -1)]])
    return _build_list_array(
        merged.ravel(), 2 * np.bincount(trip_indices[is_new_run], minlength=len(runs))
    )


def _build_list_array(
    values: list[int] | np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))


def _with_flags(trips: pa.Table, **flags: np.ndarray | bool) -> pa.Table:
    columns = dict(zip(trips.column_names, trips.columns))
    return pa.table(
        columns | {name: np.full(len(trips), flag) for name, flag in flags.items()}
    )


def _replace_column(
    table: pa.Table | pa.RecordBatch, name: str, values: pa.Array
) -> pa.Table | pa.RecordBatch:
    return table.set_column(table.column_names.index(name), name, values)


def _sum_by_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aggs = {
        "records": ([], "count_all"),
        "boardings": ("boardings", "sum"),
        "last_received_at": ("received_at", "max"),
        "disrupted": ("disrupted", "any"),
        "stops": ("stop_sequence", "distinct"),
    }
    for batch in batches:
        trips = (
            pa.table(batch)
            .group_by(TRIP_KEY, use_threads=False)
            .aggregate(list(aggs.values()))
        )
        yield from trips.rename_columns([*TRIP_KEY, *aggs]).to_batches()


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, pending_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        pending_rows += len(batch)
        if pending_rows >= _HELD_ROWS:
            buffer = _aggregate_by_trip(buffer)
            pending_rows = 0
            if sum(map(len, buffer)) >= _HELD_ROWS:
                yield from buffer
                buffer = []
    yield from _aggregate_by_trip(buffer) if pending_rows else buffer


def _aggregate_by_trip(
    batches: list[pa.RecordBatch], list_column: str = "stops", **extra_aggs: str
) -> list[pa.RecordBatch]:
    partial_sums = pa.Table.from_batches(batches)
    aggs = {
        "records": "sum",
        "boardings": "sum",
        "last_received_at": "max",
        "disrupted": "any",
        "row": "list",
    } | extra_aggs
    indexed = partial_sums.append_column("row", pa.array(np.arange(len(partial_sums))))
    trips = (
        indexed.group_by(TRIP_KEY, use_threads=False)
        .aggregate(list(aggs.items()))
        .rename_columns([*TRIP_KEY, *aggs])
    )
    # Arrow has no aggregate that concatenates lists, so order the lists by trip and rebuild the offsets.
    row_indices = trips["row"].combine_chunks()
    lists = partial_sums[list_column].combine_chunks().take(row_indices.values)
    concatenated = pa.ListArray.from_arrays(
        lists.offsets.take(row_indices.offsets), lists.values
    )
    return (
        trips.append_column(list_column, concatenated)
        .select(partial_sums.column_names)
        .to_batches()
    )
