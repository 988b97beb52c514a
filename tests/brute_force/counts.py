"""Reference implementations for joining passenger counts to timetables and weather, and for stop-level flows."""

import bisect
import datetime
import itertools
import zoneinfo
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.brute_force import feeds
from tests.brute_force.feeds import ARCHIVE_KEY
from tests.brute_force.network import great_circle_distance_m
from tests.support import Record, date_range, group_by_key, index_by_key
from transitloom.plans import counts_sql, weather_sql

TRIP_KEY = ("agency", "transit_date", "route_id", "trip_id")


def cleaned(tables):
    return tables.sql(counts_sql.CLEAN_RECORDS)


def boardings(rows):
    return sum(row.boardings or 0 for row in rows)


def get_feed_version(tables, row, policy="forward"):
    return feeds.get_effective_file(tables, row.agency, row.transit_date, policy)


def delivered_versions(tables):
    for row in tables.rows("apc_records"):
        yield row.pick(
            "record_id",
            "agency",
            "transit_date",
            gtfs_file=get_feed_version(tables, row),
        )


def feed_versions(tables):
    for row in tables.sql(counts_sql.DISTINCT_RECORDS):
        files = {
            f"{policy}_file": get_feed_version(tables, row, policy)
            for policy in ("forward", "backward")
        }
        yield row.pick("record_id", "agency", "transit_date", **files)


def schedule_merge(tables, records=None):
    trips = index_by_key(feeds.trips(tables), *ARCHIVE_KEY, "trip_id")
    stops = index_by_key(feeds.stops(tables), *ARCHIVE_KEY, "stop_id")
    sequenced_stop_times = (
        stop_time
        for stop_time in feeds.stop_times(tables)
        if stop_time.stop_sequence is not None
    )
    stop_times = index_by_key(
        sequenced_stop_times, *ARCHIVE_KEY, "trip_id", "stop_sequence"
    )
    for record in cleaned(tables) if records is None else records:
        record_columns = (
            "record_id",
            "agency",
            "transit_date",
            "trip_id",
            "stop_sequence",
            "stop_id",
        )
        row = record.pick(*record_columns, gtfs_file=get_feed_version(tables, record))
        trip, stop = trips.get(row.key(*ARCHIVE_KEY, "trip_id"), {}), stops.get(
            row.key(*ARCHIVE_KEY, "stop_id"), {}
        )
        stop_time = stop_times.get(
            row.key(*ARCHIVE_KEY, "trip_id", "stop_sequence"), {}
        )
        status_conditions = {
            "no_version": not row.gtfs_file,
            "no_trip": not trip,
            "no_stop_time": not stop_time,
            "other_stop": stop_time.get("stop_id")
            and row.stop_id
            and stop_time.stop_id != row.stop_id,
            "matched": True,
        }
        yield row.plus(
            service_id=trip.get("service_id"),
            arrival_seconds=stop_time.get("arrival_seconds"),
            match_status=next(
                status for status, applies in status_conditions.items() if applies
            ),
            **{name: stop.get(name) for name in ("stop_name", "stop_lat", "stop_lon")},
        )


def timetable_agreement(tables):
    timetable_trips = index_by_key(
        feeds.trips(tables), *ARCHIVE_KEY, "trip_id", "route_id"
    )
    for (agency,), trips in group_by_key(
        index_by_key(cleaned(tables), *TRIP_KEY).values(), "agency"
    ).items():
        for policy in ("forward", "backward"):
            row = Record(
                agency=agency,
                policy=policy,
                trips=len(trips),
                with_version=0,
                in_timetable=0,
                running=0,
            )
            for trip in trips:
                gtfs_file = get_feed_version(tables, trip, policy)
                planned_trip = timetable_trips.get(
                    (agency, gtfs_file, trip.trip_id, trip.route_id), {}
                )
                row["with_version"] += bool(gtfs_file)
                row["in_timetable"] += bool(planned_trip)
                row["running"] += (
                    agency,
                    gtfs_file,
                    planned_trip.get("service_id"),
                    trip.transit_date,
                ) in feeds.running(tables)
            yield row


def service_delivered(tables):
    for (agency, date, route), trips in group_by_key(
        tables.sql(counts_sql.TRIP_AUDIT), *TRIP_KEY[:3]
    ).items():
        scheduled = {
            trip.trip_id
            for trip in feeds.scheduled_trips(tables, agency, date)
            if trip.route_id == route
        }
        observed = {trip.trip_id for trip in trips}
        complete = {trip.trip_id for trip in trips if trip.status == "complete"}
        ids_by_status = dict(
            completed=scheduled & complete,
            impaired=scheduled & (observed - complete),
            unseen=scheduled - observed,
            unplanned=observed - scheduled,
        )
        yield trips[0].pick(
            *TRIP_KEY[:3],
            scheduled=len(scheduled),
            **{status: len(ids) for status, ids in ids_by_status.items()},
        )


def version_ridership(tables):
    versioned_rows = [
        row.plus(gtfs_file=get_feed_version(tables, row))
        for row in cleaned(tables)
        if get_feed_version(tables, row)
    ]
    for route_rows in group_by_key(
        sorted(versioned_rows, key=lambda row: row.transit_date), "agency", "route_id"
    ).values():
        previous = {}
        for rows in group_by_key(route_rows, "gtfs_file").values():
            trip_count = len(group_by_key(rows, *TRIP_KEY))
            previous = rows[0].pick(
                *ARCHIVE_KEY,
                "route_id",
                first_date=rows[0].transit_date,
                last_date=rows[-1].transit_date,
                trips=trip_count,
                boardings=boardings(rows),
                boardings_per_trip=boardings(rows) / trip_count,
                previous_file=previous.get("gtfs_file"),
                previous_per_trip=previous.get("boardings_per_trip"),
            )
            yield previous


@cache
def _stations_by_agency(tables):
    return {row.agency: row.location_key for row in tables.rows("agency_directory")}


@cache
def _daily_weather(tables):
    return index_by_key(
        tables.sql(weather_sql.DAILY_WEATHER), "location_key", "local_date"
    )


def get_daily_weather(tables, agency, date):
    return _daily_weather(tables).get(
        (_stations_by_agency(tables).get(agency), date), {}
    )


@cache
def weather_merge(tables):
    return with_weather(tables, cleaned(tables))


def with_weather(tables, records):
    readings = group_by_key(
        tables.sql(weather_sql.LAST_FETCHED_READINGS), "location_key"
    )
    series = {}
    for station in tables.rows("weather_stations"):
        timezone = zoneinfo.ZoneInfo(station.timezone)
        localized_readings = (
            row.plus(
                time=datetime.datetime.fromtimestamp(
                    row.valid_time_gmt, timezone
                ).replace(tzinfo=None)
            )
            for row in readings[station.key("location_key")]
        )
        series[station.location_key] = sorted(
            localized_readings, key=lambda row: row.key("time", "valid_time_gmt")
        )
    merged = []
    for row in records:
        location_key, matched_reading = _stations_by_agency(tables).get(row.agency), {}
        index = row.arrival_time and bisect.bisect(
            series.get(location_key, []),
            row.arrival_time,
            key=lambda reading: reading.time,
        )
        if index and row.arrival_time - series[location_key][
            index - 1
        ].time <= datetime.timedelta(hours=6):
            matched_reading = series[location_key][index - 1]
        weather = {
            name: matched_reading.get(name)
            for name in ("valid_time_gmt", "tempf", "wspd", "precip", "wx_phrase")
        }
        merged.append(
            row.pick(
                "record_id",
                "agency",
                "arrival_time",
                location_key=location_key,
                **weather,
            )
        )
    return merged


def ridership_by_weather(tables):
    def add_day_attributes(trip):
        daily_weather = get_daily_weather(tables, trip.agency, trip.transit_date)
        weather = (
            "unknown"
            if not daily_weather
            else "wet" if daily_weather.precip > 0 else "dry"
        )
        return trip.plus(weekend=trip.transit_date.weekday() > 4, weather=weather)

    records_by_trip = group_by_key(cleaned(tables), *TRIP_KEY)
    for trips in group_by_key(
        map(add_day_attributes, tables.sql(counts_sql.TRIP_AUDIT)),
        "agency",
        "weekend",
        "weather",
    ).values():
        status_counts = Counter(trip.status for trip in trips)
        total_boardings = sum(
            boardings(records_by_trip[trip.key(*TRIP_KEY)]) for trip in trips
        )
        yield trips[0].pick(
            "agency",
            "weekend",
            "weather",
            days=len({trip.transit_date for trip in trips}),
            trips=len(trips),
            disrupted_trips=status_counts["disrupted"],
            complete_trips=status_counts["complete"],
            boardings=total_boardings,
            boardings_per_trip=(
                total_boardings / status_counts["complete"]
                if status_counts["complete"]
                else None
            ),
        )


def daily_counts_with_weather(tables):
    regular_records = (
        row for row in tables.sql(counts_sql.DISTINCT_RECORDS) if row.overload_id == 0
    )
    for key, rows in group_by_key(regular_records, "agency", "transit_date").items():
        weather = {
            name: get_daily_weather(tables, *key).get(name)
            for name in ("readings", "mean_tempf", "precip")
        }
        yield rows[0].pick(
            "agency",
            "transit_date",
            records=len(rows),
            boardings=boardings(rows),
            **weather,
        )


def trip_facts(tables):
    timetable_trips = index_by_key(feeds.trips(tables), *ARCHIVE_KEY, "trip_id")
    weather_by_record = index_by_key(weather_merge(tables), "record_id")
    for rows in group_by_key(cleaned(tables), *TRIP_KEY).values():
        trip = rows[0].pick(*TRIP_KEY, gtfs_file=get_feed_version(tables, rows[0]))
        planned_trip = timetable_trips.get(trip.key(*ARCHIVE_KEY, "trip_id"), {})
        arrivals = sorted(
            row.key("arrival_time", "record_id") for row in rows if row.arrival_time
        )
        start_weather = weather_by_record[arrivals[0][1:]] if arrivals else {}
        yield trip.plus(
            stops=len({row.stop_sequence for row in rows} - {None}),
            boardings=(
                boardings(rows)
                if any(row.boardings is not None for row in rows)
                else None
            ),
            started_at=arrivals[0][0] if arrivals else None,
            run_seconds=(
                int((arrivals[-1][0] - arrivals[0][0]).total_seconds())
                if arrivals
                else None
            ),
            planned_seconds=(
                None
                if planned_trip.get("end_seconds") is None
                else planned_trip.end_seconds - planned_trip.start_seconds
            ),
            tempf=start_weather.get("tempf"),
            precip=start_weather.get("precip"),
        )


def delay_by_weather(tables):
    weather_by_record = index_by_key(weather_merge(tables), "record_id")
    delays = defaultdict(list)
    for row in (
        row for row in cleaned(tables) if row.arrival_time and row.scheduled_time
    ):
        precip = weather_by_record[row.key("record_id")].precip
        weather = "unknown" if precip is None else "wet" if precip > 0 else "dry"
        delays[row.agency, weather].append(
            (row.arrival_time - row.scheduled_time).total_seconds()
        )
    for (agency, weather), delay_seconds in delays.items():
        row = Record(
            agency=agency,
            weather=weather,
            arrivals=len(delay_seconds),
            late=sum(delay > 300 for delay in delay_seconds),
        )
        yield row.plus(median_delay_seconds=np.median(delay_seconds))


def _stop_segments(tables):
    """Yield each trip segment between consecutive stops, with its passenger load."""
    records = index_by_key(cleaned(tables), "record_id")
    trip_loads = sorted(
        tables.sql(counts_sql.TRIP_LOADS),
        key=lambda row: row.key("stop_sequence", "record_id"),
    )
    for rows in group_by_key(
        (row.plus(**records[row.key("record_id")]) for row in trip_loads), *TRIP_KEY
    ).values():
        for row, next_row in itertools.pairwise(rows):
            if (
                row.stop_id
                and next_row.stop_id
                and next_row.stop_sequence == row.stop_sequence + 1
            ):
                yield row.plus(from_stop=row.stop_id, to_stop=next_row.stop_id)


def peak_load_points(tables):
    segment_key = ("agency", "route_id", "direction_id", "from_stop", "to_stop")
    totals = []
    for runs in group_by_key(_stop_segments(tables), *segment_key).values():
        riders = sum(run.on_board for run in runs)
        crowded_runs = sum(bool(run.over_capacity) for run in runs)
        row = runs[0].pick(*segment_key, runs=len(runs), riders=riders)
        totals.append(row.plus(mean_load=riders / len(runs), crowded_runs=crowded_runs))
    return index_by_key(
        sorted(totals, key=lambda row: (-row.riders, row.from_stop, row.to_stop)),
        *segment_key[:3],
    ).values()


def passenger_distance(tables):
    stop_locations = index_by_key(
        (stop for stop in feeds.stops(tables) if stop.stop_lat is not None),
        *ARCHIVE_KEY,
        "stop_id",
    )
    for runs in group_by_key(_stop_segments(tables), *TRIP_KEY[:3]).values():
        row = runs[0].pick(
            *TRIP_KEY[:3],
            runs=len(runs),
            unmeasured_runs=0,
            vehicle_km=0,
            passenger_km=0,
        )
        for run in runs:
            archive_key = run.agency, get_feed_version(tables, run)
            from_stop = stop_locations.get((*archive_key, run.from_stop))
            to_stop = stop_locations.get((*archive_key, run.to_stop))
            km = (
                great_circle_distance_m(
                    from_stop.stop_lat,
                    from_stop.stop_lon,
                    to_stop.stop_lat,
                    to_stop.stop_lon,
                )
                / 1_000
                if from_stop and to_stop
                else 0
            )
            row["unmeasured_runs"] += not (from_stop and to_stop)
            row["vehicle_km"] += km
            row["passenger_km"] += km * run.on_board
        yield row


def origin_destination(tables):
    flows = Counter()
    records_with_stop = (
        row
        for row in cleaned(tables)
        if row.stop_sequence is not None and row.stop_id is not None
    )
    for rows in group_by_key(
        sorted(
            records_with_stop, key=lambda row: row.key("stop_sequence", "record_id")
        ),
        *TRIP_KEY,
    ).values():
        riders_by_origin, load = Counter(), 0
        for row in rows:
            alighting_count = (
                load if row is rows[-1] else min(load, max(row.alightings or 0, 0))
            )
            for origin in riders_by_origin if alighting_count else []:
                flows[row.agency, row.route_id, origin, row.stop_id] += (
                    riders_by_origin[origin] * alighting_count / load
                )
                riders_by_origin[origin] *= (load - alighting_count) / load
            boarding_count = max(row.boardings or 0, 0)
            riders_by_origin[row.stop_id] += boarding_count
            load += boarding_count - alighting_count
    return [
        Record(zip(("agency", "route_id", "from_stop", "to_stop"), key), riders=n)
        for key, n in flows.items()
        if n
    ]


def weather_effects(tables):
    for (agency,), rows in group_by_key(cleaned(tables), "agency").items():
        features, targets = [], []
        for (date,), day_rows in group_by_key(rows, "transit_date").items():
            weather = get_daily_weather(tables, agency, date)
            if weather.get("mean_tempf") is not None:
                features.append(
                    [1.0, weather.precip > 0, weather.mean_tempf, date.weekday() > 4]
                )
                targets.append(
                    boardings(day_rows) / len(group_by_key(day_rows, *TRIP_KEY))
                )
        if features:
            solution, _, rank, _ = np.linalg.lstsq(
                np.array(features), np.array(targets)
            )
            coefficients = solution if rank == 4 and len(features) >= 10 else [None] * 4
            names = ("intercept", "wet_effect", "temp_effect", "weekend_effect")
            yield Record(zip(names, coefficients), agency=agency, days=len(features))


def ridership_expansion(tables):
    records_by_trip = group_by_key(cleaned(tables), *TRIP_KEY)
    boardings_by_trip = {
        key: boardings(rows)
        for key, rows in records_by_trip.items()
        if all(row.boardings is not None for row in rows)
    }
    scheduled_trips = [
        trip.pick(
            "agency",
            "route_id",
            month_start=date.replace(day=1),
            weekend=date.weekday() >= 5,
            boardings=boardings_by_trip.get(
                (agency, date, trip.route_id, trip.trip_id)
            ),
        )
        for (agency,), rows in group_by_key(
            tables.rows("apc_records"), "agency"
        ).items()
        for date in date_range(
            *(agg(row.transit_date for row in rows) for agg in (min, max))
        )
        for trip in feeds.scheduled_trips(tables, agency, date)
    ]
    stratum_key = ("agency", "weekend", "route_id", "month_start")
    counted_trips = [trip for trip in scheduled_trips if trip.boardings is not None]
    key_length_by_basis = {"month": 4, "route": 3, "agency": 2}
    samples = {
        length: group_by_key(counted_trips, *stratum_key[:length])
        for length in key_length_by_basis.values()
    }
    for key, rows in group_by_key(scheduled_trips, *stratum_key).items():
        candidates = [
            (basis, sample)
            for basis, length in key_length_by_basis.items()
            if (sample := samples[length][key[:length]])
        ]
        basis, sample = candidates[0] if candidates else ("none", None)
        yield rows[0].pick(
            *stratum_key,
            scheduled_trips=len(rows),
            counted_trips=len(samples[4][key]),
            counted_boardings=boardings(rows),
            estimated_boardings=sample and len(rows) * boardings(sample) / len(sample),
            basis=basis,
        )
