"""Data passed to Python workers and the state store scales with the number of trips, not the number of records."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import collect, day, make_input_df, parse_timestamp
from transitloom.streaming import trip_state
from transitloom.streaming.counts import CompleteTrips
from transitloom.workspace import Output


def make_stop_event(trip, stop):
    common = dict(
        agency="metro",
        transit_date=day("09-12"),
        route_id="18",
        overload_id=0,
        disrupted=False,
        boardings=1,
    )
    return dict(
        common,
        trip_id=str(trip),
        stop_sequence=stop,
        received_at=parse_timestamp("2023-09-13"),
    )


def test_completeness_is_checked_per_trip_when_trips_share_state_rows(spark, tmp_path):
    job = CompleteTrips(Output(spark, str(tmp_path / "out")))
    trips = range(500)

    def ingest(trip_stops):
        rows = [
            make_stop_event(trip, trip + stop) | {"record_id": 10 * trip + stop}
            for trip, stop in trip_stops
        ]
        make_input_df(spark, "apc_records", rows).write.parquet(
            str(tmp_path / "apc_records"), mode="append"
        )
        job.catch_up(str(tmp_path))

    ingest((trip, stop) for trip in trips for stop in (1, 3))
    ingest((trip, stop) for trip in trips[::2] for stop in (2, 3))
    complete = [
        row.key("trip_id", "first_sequence", "records", "last_received_at")
        for row in collect(job.result())
    ]
    assert sorted(complete) == sorted(
        (str(trip), trip + 1, 3, parse_timestamp("2023-09-13")) for trip in trips[::2]
    )
    gaps = collect(trip_state.missing_stops(job.states()))
    pending = [
        row.key("trip_id", "first_missing", "records", "last_received_at")
        for row in gaps
    ]
    assert sorted(pending) == sorted(
        (str(trip), trip + 2, 2, parse_timestamp("2023-09-13")) for trip in trips[1::2]
    )
    state_df = spark.read.format("statestore").load(
        job.output.path("progress"), stateVarName="trip"
    )
    assert state_df.count() <= trip_state.SHARDS_PER_DAY


@pytest.mark.parametrize(("held_rows", "rows_per_trip"), [(1000, 1), (25, 1), (10, 5)])
def test_partial_sums_are_merged_without_loss_when_buffer_fills(
    monkeypatch, held_rows, rows_per_trip
):
    monkeypatch.setattr(trip_state, "_HELD_ROWS", held_rows)
    stop_events = [
        make_stop_event(trip, trip + stop if stop else None)
        for stop in range(5)
        for trip in range(10)
    ]
    partial_sums = trip_state._sum_by_trip(
        pa.Table.from_pylist(stop_events).to_batches(10)
    )
    merged_sums = pa.Table.from_batches(
        trip_state._merge_partial_sums(partial_sums)
    ).to_pylist()
    for trip in range(10):
        trip_rows = [row for row in merged_sums if row["trip_id"] == str(trip)]
        assert (len(trip_rows), sum(row["records"] for row in trip_rows)) == (
            rows_per_trip,
            5,
        )
        assert sorted(stop for row in trip_rows for stop in row["stops"]) == [
            *range(trip + 1, trip + 5)
        ]


STOP_NUMBERS = st.integers(-3, 9) | st.sampled_from(
    [-(2**31), 1 - 2**31, 2**31 - 2, 2**31 - 1]
)


@given(st.lists(st.tuples(st.lists(STOP_NUMBERS), st.lists(STOP_NUMBERS)), min_size=1))
def test_stop_runs_in_a_batch_are_merged_per_trip(trips):
    runs = [[] for _ in trips]
    for batch in zip(*trips):
        unmerged = [
            trip_runs + [stop for stop in stops for _ in range(2)]
            for trip_runs, stops in zip(runs, batch)
        ]
        runs = trip_state._merge_runs(
            pa.array(unmerged, pa.list_(pa.int32()))
        ).to_pylist()
    for trip_runs, (early_stops, late_stops) in zip(runs, trips):
        stops = sorted({*early_stops, *late_stops})
        assert trip_runs[::2] == [stop for stop in stops if stop - 1 not in stops]
        assert trip_runs[1::2] == [stop for stop in stops if stop + 1 not in stops]
