"""Streaming jobs count each record exactly once without keeping a state row per record."""

import pytest

from tests.support import collect, day, make_input_df, parse_timestamp
from transitloom.streaming.counts import CompleteTrips, HourlyBoardings, VehicleSessions
from transitloom.streaming.trip_state import SHARDS_PER_DAY
from transitloom.workspace import Output

IDS = [
    -(2**63),
    2**63 - 1,
    *range(-500, 500),
    *(number * 3**30 for number in range(1, 1000)),
]


@pytest.mark.parametrize("kind", [CompleteTrips, HourlyBoardings, VehicleSessions])
def test_large_trip_uses_bounded_state_rows_and_drops_late_duplicates(
    spark, tmp_path, kind
):
    job = kind(Output(spark, str(tmp_path / "out")))
    timestamp = parse_timestamp("2023-09-12")
    trip = dict(
        agency="metro",
        transit_date=day("09-12"),
        route_id="18",
        trip_id="t",
        vehicle_id=1,
        overload_id=0,
    )
    stop_event = dict(
        trip,
        stop_sequence=1,
        boardings=2,
        arrival_time=timestamp,
        received_at=timestamp,
    )

    def ingest_and_count_state_rows(record_ids):
        rows = [dict(stop_event, record_id=record_id) for record_id in record_ids]
        make_input_df(spark, "apc_records", rows).write.parquet(
            str(tmp_path / "apc_records"), mode="append"
        )
        query = job.start(str(tmp_path), availableNow=True)
        query.awaitTermination()
        return max(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    for record_ids in (2 * IDS[::2], IDS):
        assert (
            SHARDS_PER_DAY / 2
            < ingest_and_count_state_rows(record_ids)
            <= SHARDS_PER_DAY
        )
    assert [row.key("records", "boardings") for row in collect(job.result())] == [
        (len(IDS), 2 * len(IDS))
    ]
