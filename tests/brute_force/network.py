"""Brute-force reference implementations for pairwise distances and graph algorithms."""

import itertools
import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.brute_force import feeds
from tests.support import Record, day, group_by_key
from transitloom.plans import counts_sql

STOP_KEY = ("agency", "stop_id")


def great_circle_distance_m(lat_a, lon_a, lat_b, lon_b):
    """Return the great-circle distance in metres, computed from the chord length."""

    def to_unit_vector(lat, lon):
        lat_rad = math.radians(lat)
        lon_rad = math.radians(lon)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1,
                math.dist(to_unit_vector(lat_a, lon_a), to_unit_vector(lat_b, lon_b))
                / 2,
            )
        )
    )


def filter_latest_archives(tables, rows):
    latest_keys = {
        row.key(*feeds.ARCHIVE_KEY)
        for row in feeds.timeline(tables, "backward", "raw")
        if row.position == 0
    }
    return [row for row in rows if row.key(*feeds.ARCHIVE_KEY) in latest_keys]


def find_stop_pairs_within(stops, max_distance_m):
    stop_locations = sorted(
        stop.key(*STOP_KEY, "stop_lat", "stop_lon")
        for stop in stops
        if stop.stop_lat is not None
    )
    for stop_a, stop_b in itertools.combinations(stop_locations, 2):
        if (
            abs(stop_a[2] - stop_b[2]) < 0.1
            and (distance := great_circle_distance_m(*stop_a[2:], *stop_b[2:]))
            <= max_distance_m
        ):
            yield Record(
                agency_a=stop_a[0],
                stop_id_a=stop_a[1],
                agency_b=stop_b[0],
                stop_id_b=stop_b[1],
                distance_m=distance,
            )


@cache
def transfer_pairs(tables):
    return list(
        find_stop_pairs_within(filter_latest_archives(tables, feeds.stops(tables)), 400)
    )


def find_nearest_stations(stops, stations):
    valid_stations = [s for s in stations if None not in s.key("latitude", "longitude")]
    valid_stations = [
        s for s in valid_stations if abs(s.latitude) <= 90 and abs(s.longitude) <= 180
    ]
    for stop in stops:
        candidates = [
            (
                great_circle_distance_m(
                    stop.stop_lat, stop.stop_lon, station.latitude, station.longitude
                ),
                station.location_key,
            )
            for station in valid_stations
            if stop.stop_lat is not None
        ]
        # Round to micrometres so that equal distances tie despite floating-point error.
        in_range = sorted(
            (round(distance, 6), key, distance)
            for distance, key in candidates
            if distance <= 100_000
        )
        _, key, distance = in_range[0] if in_range else (None, None, None)
        yield stop.pick(*STOP_KEY, location_key=key, distance_m=distance)


def nearest_stations(tables):
    return find_nearest_stations(
        filter_latest_archives(tables, feeds.stops(tables)),
        tables.rows("weather_stations"),
    )


def find_connected_components(nodes, edges):
    neighbours, seen = defaultdict(set), set()
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in nodes:
        if start not in seen:
            component = [start]
            seen.add(start)
            for node in component:
                component += neighbours[node] - seen
                seen |= neighbours[node]
            yield component


def components(tables):
    stops = {
        stop.key(*STOP_KEY)
        for stop in filter_latest_archives(tables, feeds.stops(tables))
    }
    stop_times = [
        row
        for row in filter_latest_archives(tables, feeds.stop_times(tables))
        if row.trip_id and row.key(*STOP_KEY) in stops
    ]
    edges = [
        (pair.key("agency_a", "stop_id_a"), pair.key("agency_b", "stop_id_b"))
        for pair in transfer_pairs(tables)
    ]
    for trip in group_by_key(stop_times, "agency", "trip_id").values():
        edges += itertools.pairwise(row.key(*STOP_KEY) for row in trip)
    for component in find_connected_components(stops, edges):
        summary = Record(
            zip(("root_agency", "root_stop_id"), min(component)),
            stops=len(component),
            agencies=len(dict(component)),
        )
        yield from (
            summary.plus(agency=agency, stop_id=stop) for agency, stop in component
        )


def _relax_until_converged(stop_times, cost_column, initial_cost, cost_fn):
    """Compute each stop's minimum cost from its agency's hub by relaxing all edges until convergence."""
    for (agency,), agency_stop_times in group_by_key(stop_times, "agency").items():
        trip_counts = Counter(
            stop
            for stop, _ in {row.key("stop_id", "trip_id") for row in agency_stop_times}
        )
        hub = min(trip_counts, key=lambda stop: (-trip_counts[stop], stop))
        trips = group_by_key(agency_stop_times, "trip_id").values()
        edges = [
            (a, b)
            for trip in trips
            for a in trip
            for b in trip
            if a.stop_sequence < b.stop_sequence
        ]
        costs, previous_costs = {hub: initial_cost}, None
        while costs != previous_costs:
            previous_costs = dict(costs)
            for src, dst in edges:
                candidate = (
                    cost_fn(costs[src.stop_id], src, dst)
                    if src.stop_id in costs
                    else None
                )
                if candidate is not None:
                    costs[dst.stop_id] = min(
                        candidate, costs.get(dst.stop_id, candidate)
                    )
        yield from (
            Record(
                {cost_column: costs.get(stop)},
                agency=agency,
                stop_id=stop,
                hub_stop_id=hub,
            )
            for stop in trip_counts
        )


def fewest_rides(tables):
    stop_times = filter_latest_archives(tables, feeds.stop_times(tables))
    stop_times = [
        row
        for row in stop_times
        if None not in row.key("trip_id", "stop_id", "stop_sequence")
    ]
    return _relax_until_converged(
        stop_times, "rides", 0, lambda rides, src, dst: rides + 1
    )


def earliest_arrivals(tables):
    def get_feasible_arrival(time, src, dst):
        return (
            dst.arrival_seconds
            if time <= src.departure_seconds <= dst.arrival_seconds
            else None
        )

    stop_times = feeds.get_active_stop_times(tables, day("09-12"))
    return _relax_until_converged(
        [row for row in stop_times if None not in row.values()],
        "earliest_seconds",
        25_200,
        get_feasible_arrival,
    )


def flow_rank(tables):
    """Compute the weighted PageRank of each stop by solving the linear system directly."""
    for (agency,), edges in group_by_key(
        tables.sql(counts_sql.SEGMENT_TIMES), "agency"
    ).items():
        stops = sorted(
            {stop for edge in edges for stop in edge.key("from_stop", "to_stop")}
        )
        weights = np.zeros((len(stops), len(stops)))
        for edge in edges:
            weights[stops.index(edge.to_stop), stops.index(edge.from_stop)] += edge.runs
        weights[:, weights.sum(axis=0) == 0] = 1
        coefficients = np.eye(len(stops)) - 0.85 * weights / weights.sum(axis=0)
        scores = np.linalg.solve(coefficients, np.full(len(stops), 0.15 / len(stops)))
        yield from (
            Record(agency=agency, stop_id=stop, score=score)
            for stop, score in zip(stops, scores)
        )
