"""Following riders from stop to stop, for a whole batch of records at once, as done inside a task.

A ride lasts from one moment at which the bus is empty to the next. All rides of a batch advance together, a
record at a time, and hold one number per stop at which somebody boarded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Flows are added up whenever this many have gathered.
_MAX_PENDING_FLOWS = 1_000_000


def follow_riders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From key columns, ``stop_id``, the ``share`` of riders leaving and the number ``boarding``, in driving order.

    Yields the keys with ``from_stop``, ``to_stop`` and ``riders``. The last record of a key must have share 1.
    Riders who are on board when a batch ends board again, at their own stops, in front of the next batch.
    """
    on_board = []
    for batch in filter(len, batches):
        calls = pa.concat_batches([*on_board, batch])
        keys, stops = (
            calls.drop_columns(["stop_id", "share", "boarding"]),
            calls["stop_id"],
        )
        places = _first_occurrence_indices(
            *(_dictionary_encode(column) for column in (*keys.columns, stops))
        )
        rides = _Rides(places, calls["share"].to_numpy(), calls["boarding"].to_numpy())
        for origins, destinations, riders in rides.flows():
            columns = [
                *keys.take(origins).columns,
                stops.take(origins),
                stops.take(destinations),
                riders,
            ]
            yield pa.record_batch(
                columns, names=[*keys.column_names, "from_stop", "to_stop", "riders"]
            )
        origins, riders = rides.still_on_board()
        columns = [
            *keys.take(origins).columns,
            stops.take(origins),
            np.zeros(len(riders)),
            riders,
        ]
        on_board = [pa.record_batch(columns, schema=batch.schema)]


class _Rides:
    """``places`` names each record's stop by the first record that has the same keys and stop."""

    def __init__(self, places: np.ndarray, shares: np.ndarray, boarding: np.ndarray):
        self._places, self._boarding = places, boarding
        self._shares = np.append(shares, 0.0)
        self._starts = np.union1d(0, np.flatnonzero(shares == 1))
        # A seat holds the riders of one ride who boarded at one stop. Seats are numbered as they first occur.
        first_visits = _first_occurrence_indices(np.cumsum(shares == 1), places)
        opens_seat = first_visits == np.arange(len(places))
        self._newest_seat = np.cumsum(opens_seat) - 1
        self._seat = self._newest_seat[first_visits]
        self._origin = places[opens_seat]
        self._riders = np.zeros(len(self._origin))

    def flows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Drive all rides to their ends, and yield origins, destinations and riders."""
        size = len(self._places)
        now = self._starts
        ends = np.append(self._starts[1:], size)
        first_seats = self._seat[self._starts]
        pairs, riders, pending = [], [], 0
        while len(now):
            self._riders[self._seat[now]] += self._boarding[now]
            counts = (self._newest_seat[now] - first_seats + 1) * (
                self._shares[now + 1] > 0
            )
            seats = np.repeat(
                first_seats + counts - np.cumsum(counts), counts
            ) + np.arange(counts.sum())
            arrival = np.repeat(now + 1, counts)
            pairs.append(self._origin[seats] * size + self._places[arrival])
            riders.append(self._riders[seats] * self._shares[arrival])
            self._riders[seats] *= 1 - self._shares[arrival]
            going_on = now + 1 < ends
            now = now[going_on] + 1
            ends = ends[going_on]
            first_seats = first_seats[going_on]
            if (pending := pending + len(seats)) >= _MAX_PENDING_FLOWS or not len(now):
                distinct = pa.array(np.concatenate(pairs)).dictionary_encode()
                sums = np.bincount(distinct.indices, np.concatenate(riders)).astype(
                    float
                )
                yield *np.divmod(distinct.dictionary.to_numpy()[sums > 0], size), sums[
                    sums > 0
                ]
                pairs, riders, pending = [], [], 0

    def still_on_board(self) -> tuple[np.ndarray, np.ndarray]:
        """Origins and numbers of the riders whose ride `flows` could not finish."""
        return self._origin[self._riders > 0], self._riders[self._riders > 0]


def _dictionary_encode(column: pa.Array) -> np.ndarray:
    return column.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """For each row of integer columns with values up to the number of rows, the first row that equals it."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes = _dictionary_encode(pa.array(codes * (len(codes) + 1) + column)).astype(
            np.int64
        )
    return np.unique(codes, return_index=True)[1][codes]
