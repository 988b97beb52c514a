"""Reference implementations for GTFS archives, feed version timelines and timetables."""

import contextlib
import csv
import datetime
import hashlib
import io
import itertools
import re
import statistics
import zipfile
from functools import cache

from tests.support import DAY, Record, date_range, group_by_key, index_by_key

ARCHIVE_KEY = ("agency", "gtfs_file")
VERSION_COLUMNS = (*ARCHIVE_KEY, "gtfs_file_date", "begin_date", "end_date")
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def parse_date(text):
    with contextlib.suppress(ValueError):
        if re.fullmatch("[0-9]{8}", text or ""):
            return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return None


def archive(agency, name, content, **extra_fields):
    date_match = re.search("[0-9]{8}", name)
    return Record(
        agency=agency,
        gtfs_file=name,
        gtfs_file_date=date_match and parse_date(date_match[0]),
        content=content,
        size_bytes=len(content),
        sha256=hashlib.sha256(content).hexdigest(),
        **extra_fields,
    )


@cache
def archives(tables):
    files = [
        archive(*row.path.split("/"), row.content, path=row.path)
        for row in tables.rows("feed_archives")
    ]
    return [
        file
        for file in files
        if file.gtfs_file.endswith(".zip") and not file.gtfs_file.startswith(".")
    ]


@cache
def members(content):
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return {name: zip_file.read(name) for name in zip_file.namelist()}


def lines(file, member, *columns):
    text = members(file.content).get(member, b"").decode("utf-8-sig", "replace")
    return [
        file.pick(
            *ARCHIVE_KEY,
            row_no=row_number,
            **{column: row.get(column) or None for column in columns},
        )
        for row_number, row in enumerate(
            csv.DictReader(io.StringIO(text, newline="")), 1
        )
    ]


def summarise(file):
    if members(file.content) is None:
        return file.plus(begin_date=None, end_date=None, status="unreadable")
    date_strings = [row.date for row in lines(file, "calendar_dates.txt", "date")]
    for row in lines(file, "calendar.txt", "start_date", "end_date"):
        date_strings += [row.start_date, row.end_date]
    dates = list(filter(None, map(parse_date, date_strings)))
    status = "ok" if dates else "no_dates"
    return file.plus(
        begin_date=min(dates, default=None),
        end_date=max(dates, default=None),
        status=status,
    )


@cache
def catalog(tables):
    return list(map(summarise, archives(tables)))


def get_valid_archives(tables):
    return [file for file in catalog(tables) if file.status == "ok"]


def sort_versions_by_date(versions):
    return sorted(
        versions,
        key=lambda v: (
            v.gtfs_file_date or datetime.date.max,
            *v.key(*VERSION_COLUMNS[3:], "gtfs_file"),
        ),
    )


def recency(version):
    return version.gtfs_file_date or datetime.date.min, version.gtfs_file


def deduplicate_windows(windows):
    return list(
        index_by_key(
            reversed(sort_versions_by_date(windows)),
            "agency",
            "begin_date",
            "end_date",
            "real_end_date",
        ).values()
    )


def get_latest_per_date_range(versions):
    return list(
        index_by_key(
            sorted(versions, key=recency, reverse=True),
            "agency",
            "begin_date",
            "end_date",
        ).values()
    )


def drop_contained_versions(versions):
    def supersedes(newer, older):
        published_later = (
            newer.gtfs_file_date
            and older.gtfs_file_date
            and newer.gtfs_file_date > older.gtfs_file_date
        )
        return (
            published_later
            and newer.begin_date <= older.begin_date
            and newer.end_date >= older.end_date
        )

    groups = group_by_key(versions, "agency").values()
    return [
        version
        for group in groups
        for version in group
        if not any(supersedes(other, version) for other in group)
    ]


def forward_rows(files):
    rows = []
    for group in group_by_key(
        (file.pick(*VERSION_COLUMNS) for file in files if file.status == "ok"), "agency"
    ).values():
        sorted_versions = sort_versions_by_date(group)
        with_effective_start = [
            v.plus(real_begin_date=max(v.begin_date, v.gtfs_file_date or v.begin_date))
            for v in sorted_versions
        ]
        raw = [
            version.plus(
                real_end_date=(
                    next_version.real_begin_date - DAY
                    if next_version
                    else version.end_date
                )
            )
            for version, next_version in itertools.zip_longest(
                with_effective_start, with_effective_start[1:]
            )
        ]
        resolved = sort_versions_by_date(
            deduplicate_windows(
                [row for row in raw if row.begin_date < row.real_end_date]
            )
        )
        for output, windows in (("raw", raw), ("resolved", resolved)):
            for position, (row, next_row) in enumerate(
                itertools.zip_longest(windows, windows[1:])
            ):
                gap = next_row and (next_row.begin_date - row.end_date).days
                rows.append(row.plus(output=output, position=position, gap=gap))
    return rows


def backward_rows(files):
    rows = []
    for group in group_by_key(
        (file.pick(*VERSION_COLUMNS) for file in files if file.status == "ok"), "agency"
    ).values():
        raw = sorted(group, key=recency, reverse=True)
        for output, versions in (
            ("raw", raw),
            ("resolved", drop_contained_versions(get_latest_per_date_range(raw))),
        ):
            for position, row in enumerate(versions):
                effective_end = (
                    versions[position - 1].begin_date - DAY
                    if position
                    else row.end_date
                )
                gap = (effective_end - row.end_date).days
                rows.append(
                    row.plus(
                        output=output,
                        position=position,
                        real_end_date=effective_end,
                        gap=gap,
                    )
                )
    return rows


@cache
def timeline(tables, policy, output):
    rows = {"forward": forward_rows, "backward": backward_rows}[policy](catalog(tables))
    return [row for row in rows if row.output == output]


def window_days(row):
    return date_range(row.get("real_begin_date", row.begin_date), row.real_end_date)


@cache
def in_force(tables, policy):
    """Map each (agency, date) to its effective version. Later publications are inserted last, so take precedence."""
    rows = sorted(timeline(tables, policy, "resolved"), key=recency)
    return {(row.agency, date): row for row in rows for date in window_days(row)}


def get_effective_file(tables, agency, date, policy="forward"):
    return in_force(tables, policy).get((agency, date), {}).get("gtfs_file")


def daily_versions(tables):
    for agency, date in in_force(tables, "forward") | in_force(tables, "backward"):
        forward_file, backward_file = (
            get_effective_file(tables, agency, date, policy)
            for policy in ("forward", "backward")
        )
        yield Record(
            agency=agency,
            service_date=date,
            forward_file=forward_file,
            backward_file=backward_file,
            agree=forward_file == backward_file,
        )


def coverage_gaps(tables):
    def classify_gap(agency, date):
        version = in_force(tables, "forward").get((agency, date))
        return (
            "uncovered"
            if version is None
            else "expired" if date > version.end_date else None
        )

    for (agency,), group in group_by_key(get_valid_archives(tables), "agency").items():
        dates = date_range(
            min(v.begin_date for v in group), max(v.end_date for v in group)
        )
        for gap_kind, run in itertools.groupby(
            ((classify_gap(agency, date), date) for date in dates), lambda pair: pair[0]
        ):
            days = [date for _, date in run]
            if gap_kind:
                yield Record(
                    agency=agency,
                    first_date=days[0],
                    last_date=days[-1],
                    days=len(days),
                    kind=gap_kind,
                )


def window_overlaps(tables):
    for policy in ("forward", "backward"):
        for group in group_by_key(
            timeline(tables, policy, "resolved"), "agency"
        ).values():
            for window_a, window_b in itertools.combinations(group, 2):
                if overlap := set(window_days(window_a)) & set(window_days(window_b)):
                    pair = window_a.pick(
                        "agency",
                        policy=policy,
                        file_a=window_a.gtfs_file,
                        file_b=window_b.gtfs_file,
                    )
                    yield pair.plus(
                        first_date=min(overlap),
                        last_date=max(overlap),
                        days=len(overlap),
                    )


def publication_report(tables):
    for (agency,), group in group_by_key(catalog(tables), "agency").items():
        versions = [file for file in group if file.status == "ok"]
        lead_days = [
            (v.begin_date - v.gtfs_file_date).days for v in versions if v.gtfs_file_date
        ]
        publication_dates = sorted({v.gtfs_file_date for v in versions} - {None})
        yield Record(
            agency=agency,
            versions=len(versions),
            rejected=len(group) - len(versions),
            undated=len(versions) - len(lead_days),
            late=sum(lead < 0 for lead in lead_days),
            median_lead_days=statistics.median(lead_days) if lead_days else None,
            longest_silence_days=max(
                ((b - a).days for a, b in itertools.pairwise(publication_dates)),
                default=None,
            ),
            covered_until=max((v.end_date for v in versions), default=None),
        )


def unchanged_versions(tables):
    for group in group_by_key(get_valid_archives(tables), "agency").values():
        for file in group:
            duplicates = sort_versions_by_date(
                other
                for other in group
                if members(other.content) == members(file.content)
            )
            kind = (
                "original"
                if duplicates[0] is file
                else (
                    "byte_copy" if duplicates[0].content == file.content else "repacked"
                )
            )
            yield file.pick(
                *ARCHIVE_KEY,
                original_file=duplicates[0].gtfs_file,
                copies=len(duplicates),
                kind=kind,
            )


def read_member_rows(tables, member, *columns):
    return [
        row
        for file in get_valid_archives(tables)
        for row in lines(file, member, *columns)
    ]


def _parse_seconds(text):
    time_match = re.fullmatch("([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", text or "")
    return time_match and int(time_match[1]) * 3600 + int(time_match[2]) * 60 + int(
        time_match[3]
    )


@cache
def stop_times(tables):
    rows = read_member_rows(
        tables,
        "stop_times.txt",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
    )
    return [
        row.without("arrival_time", "departure_time").plus(
            stop_sequence=(
                int(row.stop_sequence)
                if re.fullmatch("[0-9]{1,9}", row.stop_sequence or "")
                else None
            ),
            arrival_seconds=_parse_seconds(row.arrival_time),
            departure_seconds=_parse_seconds(row.departure_time),
        )
        for row in rows
    ]


@cache
def calls_by_trip(tables):
    return group_by_key(stop_times(tables), *ARCHIVE_KEY, "trip_id")


def _position(row):
    with contextlib.suppress(TypeError, ValueError):
        if abs(float(row.stop_lat)) <= 90 and abs(float(row.stop_lon)) <= 180:
            return {"stop_lat": float(row.stop_lat), "stop_lon": float(row.stop_lon)}
    return {"stop_lat": None, "stop_lon": None}


@cache
def stops(tables):
    rows = index_by_key(
        read_member_rows(
            tables, "stops.txt", "stop_id", "stop_name", "stop_lat", "stop_lon"
        ),
        *ARCHIVE_KEY,
        "stop_id",
    )
    return [
        row.without("row_no").plus(**_position(row))
        for row in rows.values()
        if row.stop_id
    ]


@cache
def trips(tables):
    rows = read_member_rows(
        tables, "trips.txt", "trip_id", "route_id", "service_id", "direction_id"
    )
    result = []
    for key, row in index_by_key(
        (row for row in rows if row.trip_id), *ARCHIVE_KEY, "trip_id"
    ).items():
        trip_stop_times = calls_by_trip(tables)[key]
        times = {
            time
            for stop_time in trip_stop_times
            for time in (stop_time.arrival_seconds, stop_time.departure_seconds)
        } - {None}
        span = {
            "start_seconds": min(times, default=None),
            "end_seconds": max(times, default=None),
        }
        direction = {"0": 0, "1": 1}.get(row.direction_id)
        result.append(
            row.without("row_no").plus(
                direction_id=direction, stop_times=len(trip_stop_times), **span
            )
        )
    return result


@cache
def running(tables):
    """Return the active service dates as a set of (agency, gtfs_file, service_id, date) tuples."""
    added, removed = set(), set()
    for row in read_member_rows(
        tables, "calendar.txt", "service_id", "start_date", "end_date", *WEEKDAYS
    ):
        start_date = parse_date(row.start_date)
        end_date = parse_date(row.end_date)
        for date in date_range(start_date, end_date) if start_date and end_date else []:
            if row[WEEKDAYS[date.weekday()]] == "1":
                added.add((*row.key(*ARCHIVE_KEY, "service_id"), date))
    for row in read_member_rows(
        tables, "calendar_dates.txt", "service_id", "date", "exception_type"
    ):
        target_set = {"1": added, "2": removed}.get(row.exception_type, set())
        target_set.add((*row.key(*ARCHIVE_KEY, "service_id"), parse_date(row.date)))
    return set(filter(all, added - removed))


def service_days(tables):
    return [
        Record(zip((*ARCHIVE_KEY, "service_id", "service_date"), key))
        for key in running(tables)
    ]


@cache
def trips_by_archive(tables):
    return group_by_key(trips(tables), *ARCHIVE_KEY)


def get_active_trips(tables, agency, date):
    gtfs_file = get_effective_file(tables, agency, date)
    return [
        t
        for t in trips_by_archive(tables)[agency, gtfs_file]
        if (agency, gtfs_file, t.service_id, date) in running(tables)
    ]


def get_active_stop_times(tables, date):
    agencies = {file.agency for file in get_valid_archives(tables)}
    active_trips = [
        trip for agency in agencies for trip in get_active_trips(tables, agency, date)
    ]
    return [
        stop_time
        for trip in active_trips
        for stop_time in calls_by_trip(tables)[trip.key(*ARCHIVE_KEY, "trip_id")]
    ]


def stop_frequencies(tables, date):
    departures = [
        stop_time
        for stop_time in get_active_stop_times(tables, date)
        if stop_time.stop_id and stop_time.departure_seconds is not None
    ]
    for group in group_by_key(departures, "agency", "stop_id").values():
        times = sorted(stop_time.departure_seconds for stop_time in group)
        row = group[0].pick(
            "agency",
            "stop_id",
            departures=len(times),
            first_seconds=times[0],
            last_seconds=times[-1],
        )
        yield row.plus(
            longest_wait_seconds=max(
                (b - a for a, b in itertools.pairwise(times) if b > a), default=None
            )
        )


def scheduled_trips(tables, agency, date):
    return [
        trip
        for trip in get_active_trips(tables, agency, date)
        if trip.route_id and trip.start_seconds is not None
    ]


def scheduled_service(tables):
    for agency, date in in_force(tables, "forward"):
        for group in group_by_key(
            scheduled_trips(tables, agency, date), "route_id"
        ).values():
            spans = [trip.key("start_seconds", "end_seconds") for trip in group]
            yield group[0].pick(
                *ARCHIVE_KEY,
                "route_id",
                service_date=date,
                trips=len(group),
                service_seconds=sum(end - start for start, end in spans),
                first_seconds=min(start for start, _ in spans),
                last_seconds=max(end for _, end in spans),
                peak_trips=max(
                    sum(start <= time < end for start, end in spans)
                    for time, _ in spans
                ),
            )


def integrity_check(tables):
    def read_ids(file, member, column):
        return [row[column] for row in lines(file, member, column) if row[column]]

    stop_times_by_archive = group_by_key(stop_times(tables), *ARCHIVE_KEY)
    for file in get_valid_archives(tables):
        stop_ids, trip_ids = read_ids(file, "stops.txt", "stop_id"), read_ids(
            file, "trips.txt", "trip_id"
        )
        route_ids = read_ids(file, "routes.txt", "route_id")
        service_ids = read_ids(file, "calendar.txt", "service_id") + read_ids(
            file, "calendar_dates.txt", "service_id"
        )
        feed_trips, feed_stop_times = (
            trips_by_archive(tables)[file.key(*ARCHIVE_KEY)],
            stop_times_by_archive[file.key(*ARCHIVE_KEY)],
        )
        violations = {
            "repeated_stops": len(stop_ids) - len(set(stop_ids)),
            "repeated_trips": len(trip_ids) - len(set(trip_ids)),
            "unknown_routes": sum(
                trip.route_id not in route_ids for trip in feed_trips
            ),
            "unknown_services": sum(
                trip.service_id not in service_ids for trip in feed_trips
            ),
            "unknown_trips": sum(
                stop_time.trip_id not in trip_ids for stop_time in feed_stop_times
            ),
            "unknown_stops": sum(
                stop_time.stop_id not in stop_ids for stop_time in feed_stop_times
            ),
        }
        yield file.pick(
            *ARCHIVE_KEY,
            stop_times=len(feed_stop_times),
            **violations,
            valid=bool(feed_stop_times) and not any(violations.values()),
        )


def trip_changes(tables):
    def build_trip_snapshot(version):
        stop_time_columns = (
            "stop_sequence",
            "stop_id",
            "arrival_seconds",
            "departure_seconds",
        )
        return {
            trip.trip_id: (
                trip.key("route_id", "service_id", "direction_id"),
                {
                    row.key(*stop_time_columns)
                    for row in calls_by_trip(tables)[trip.key(*ARCHIVE_KEY, "trip_id")]
                },
            )
            for trip in trips_by_archive(tables)[version.key(*ARCHIVE_KEY)]
        }

    for group in group_by_key(timeline(tables, "forward", "raw"), "agency").values():
        for previous_version, version in itertools.pairwise(group):
            old, new = build_trip_snapshot(previous_version), build_trip_snapshot(
                version
            )
            unchanged_flags = [
                old[trip_id] == new[trip_id] for trip_id in old.keys() & new.keys()
            ]
            counts = {
                "added": len(new) - len(unchanged_flags),
                "removed": len(old) - len(unchanged_flags),
                "changed": unchanged_flags.count(False),
            }
            yield version.pick(
                *ARCHIVE_KEY,
                previous_file=previous_version.gtfs_file,
                unchanged=unchanged_flags.count(True),
                **counts,
            )


def stop_history(tables):
    stops_by_archive = group_by_key(stops(tables), *ARCHIVE_KEY)
    history = []
    for group in group_by_key(
        timeline(tables, "forward", "resolved"), "agency"
    ).values():
        open_periods = {}
        for version in group:
            previous_periods, open_periods = open_periods, {}
            for stop in stops_by_archive[version.key(*ARCHIVE_KEY)]:
                attributes = stop.without("gtfs_file")
                period = previous_periods.get(tuple(attributes.values()))
                if period is None:
                    period = attributes.plus(
                        first_file=version.gtfs_file,
                        valid_from=version.real_begin_date,
                        versions=0,
                    )
                    history.append(period)
                period.update(
                    last_file=version.gtfs_file,
                    valid_to=version.real_end_date,
                    versions=period.versions + 1,
                )
                period.update(is_current=version is group[-1])
                open_periods[tuple(attributes.values())] = period
    return history


def merged_trips(tables):
    dates_by_service = {}
    known_stop_keys = {stop.key(*ARCHIVE_KEY, "stop_id") for stop in stops(tables)}
    for agency, gtfs_file, service_id, date in running(tables):
        if get_effective_file(tables, agency, date) == gtfs_file:
            dates_by_service.setdefault((agency, gtfs_file, service_id), []).append(
                date
            )
    for trip in trips(tables):
        if service_dates := dates_by_service.get(trip.key(*ARCHIVE_KEY, "service_id")):
            trip_stop_times = calls_by_trip(tables)[trip.key(*ARCHIVE_KEY, "trip_id")]
            yield trip.pick(
                "agency",
                **{
                    column: trip[column] and f"{trip.gtfs_file}/{trip[column]}"
                    for column in ("trip_id", "route_id", "service_id")
                },
                service_days=len(service_dates),
                first_date=min(service_dates),
                last_date=max(service_dates),
                stop_times=len(trip_stop_times),
                stops=len(
                    {
                        stop_time.key(*ARCHIVE_KEY, "stop_id")
                        for stop_time in trip_stop_times
                    }
                    & known_stop_keys
                ),
            )


def member_directories(tables):
    timetable_members = {
        f"{name}.txt"
        for name in (
            "routes",
            "stops",
            "trips",
            "stop_times",
            "calendar",
            "calendar_dates",
        )
    }
    for file in get_valid_archives(tables):
        for entry in zipfile.ZipFile(io.BytesIO(file.content)).infolist():
            yield file.pick(
                *ARCHIVE_KEY,
                member=entry.filename,
                offset=entry.header_offset,
                compressed_bytes=entry.compress_size,
                size_bytes=entry.file_size,
                lines=(
                    len(lines(file, entry.filename))
                    if entry.filename in timetable_members
                    else None
                ),
            )
