"""Brute-force reference implementations for stop time interpolation, the disruption log and the schedule backfill."""

import itertools

from tests.brute_force import counts, feeds, listings
from tests.brute_force.counts import TRIP_KEY
from tests.brute_force.feeds import ARCHIVE_KEY
from tests.brute_force.network import great_circle_distance_m
from tests.support import Tables, group_by_key
from transitloom.plans import counts_sql

TIME_COLUMNS = ("arrival_seconds", "departure_seconds")


def _with_times(call, basis, *times):
    return call.pick(
        *ARCHIVE_KEY,
        "row_no",
        "trip_id",
        "stop_id",
        basis=basis,
        **dict(zip(TIME_COLUMNS, times)),
    )


def _with_given_times(call):
    known_times = [time for time in call.key(*TIME_COLUMNS) if time is not None]
    return (
        _with_times(call, "given", known_times[0], known_times[-1])
        if known_times
        else _with_times(call, "none", None, None)
    )


def interpolated_times(tables):
    coords_by_stop = {
        stop.key(*ARCHIVE_KEY, "stop_id"): stop.key("stop_lat", "stop_lon")
        for stop in feeds.stops(tables)
    }
    for (*_, trip_id), calls in list(feeds.calls_by_trip(tables).items()):
        yield from (
            _with_given_times(call)
            for call in calls
            if None in (trip_id, call.stop_sequence)
        )
        sequenced_calls = (
            call for call in calls if None not in (trip_id, call.stop_sequence)
        )
        rows = list(
            map(
                _with_given_times,
                sorted(
                    sequenced_calls,
                    key=lambda call: call.key("stop_sequence", "row_no"),
                ),
            )
        )
        for first, last in itertools.pairwise(
            [index for index, row in enumerate(rows) if row.basis == "given"]
        ):
            points = [
                coords_by_stop.get(row.key(*ARCHIVE_KEY, "stop_id"), (None,))
                for row in rows[first : last + 1]
            ]
            use_distance = last > first + 1 and None not in itertools.chain(*points)
            weights = (
                [
                    great_circle_distance_m(*src, *dst)
                    for src, dst in itertools.pairwise(points)
                ]
                if use_distance
                else []
            )
            basis, weights = (
                ("distance", weights)
                if sum(weights)
                else ("even", [1] * (last - first))
            )
            start = rows[first].departure_seconds
            end = rows[last].arrival_seconds
            for offset in range(1, last - first):
                time = start + (end - start) * sum(weights[:offset]) / sum(weights)
                rows[first + offset] = _with_times(
                    rows[first + offset], basis, time, time
                )
        yield from rows


def _disruption_onsets(tables):
    disrupted_keys = {
        trip.key(*TRIP_KEY)
        for trip in tables.sql(counts_sql.TRIP_AUDIT)
        if trip.status == "disrupted"
    }
    records_by_trip = group_by_key(tables.sql(counts_sql.DISTINCT_RECORDS), *TRIP_KEY)
    for records in map(records_by_trip.get, disrupted_keys):
        records, riders = (
            sorted(
                records,
                key=lambda r: (r.stop_sequence is None, r.stop_sequence, r.record_id),
            ),
            0,
        )
        for onset in (row for row in records if row.overload_id == 0):
            riders = max(0, riders + (onset.boardings or 0) - (onset.alightings or 0))
            if onset.disrupted:
                break
        overloads = (
            r
            for r in records
            if (r.overload_id or 0) > 0
            and None not in (r.stop_sequence, onset.stop_sequence)
        )
        yield onset.plus(
            riders=riders,
            relief=next(
                (r for r in overloads if r.stop_sequence > onset.stop_sequence), None
            ),
        )


def disruption_log(tables):
    onsets = list(_disruption_onsets(tables))
    for onset, stop, weather in zip(
        onsets,
        counts.schedule_merge(tables, onsets),
        counts.with_weather(tables, onsets),
    ):
        has_arrival_times = (
            onset.relief and onset.relief.arrival_time and onset.arrival_time
        )
        yield onset.pick(
            *TRIP_KEY,
            "stop_id",
            "remark",
            "riders",
            started_at=onset.arrival_time,
            relieved=bool(onset.relief),
            relief_seconds=has_arrival_times
            and (onset.relief.arrival_time - onset.arrival_time).total_seconds(),
            **stop.pick("stop_lat", "stop_lon"),
            **weather.pick("tempf", "precip"),
        )


class _PostDownloadTables(Tables):
    def rows(self, name):
        if name != "feed_archives":
            return super().rows(name)
        stored_files = listings.store_after_downloads(
            Tables(self.folder), overwrite=True
        )
        return [
            file.pick("content", path=f"{file.agency}/{file.gtfs_file}")
            for file in stored_files
        ]


def backfilled_merge(tables):
    updated_tables = _PostDownloadTables(tables.folder)
    old_hashes, new_hashes = (
        {file.key(*ARCHIVE_KEY): file.sha256 for file in feeds.archives(snapshot)}
        for snapshot in (tables, updated_tables)
    )
    for before, after in zip(
        *(
            counts.schedule_merge(snapshot, counts.cleaned(tables))
            for snapshot in (tables, updated_tables)
        )
    ):
        archive_changed = (
            before.gtfs_file,
            old_hashes.get(before.key(*ARCHIVE_KEY)),
        ) != (after.gtfs_file, new_hashes.get(after.key(*ARCHIVE_KEY)))
        yield after.plus(
            previous_file=before.gtfs_file,
            previous_status=before.match_status,
            redone=archive_changed,
        )
