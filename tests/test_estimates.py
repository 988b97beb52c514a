"""Tests that sketch-based and sample-based estimates stay within their error bounds."""

import bisect
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.brute_force.counts import TRIP_KEY, boardings, cleaned
from tests.support import assert_rows, collect, group_by_key
from transitloom.jobs import JOBS
from transitloom.operators.count_quality import ride_check_sample
from transitloom.plans import weather_sql
from transitloom.plans.counts import load_cleaned


def assert_quantiles(rows, samples, keys, count_column, quantiles, error):
    assert {row.key(*keys) for row in rows} == set(samples)
    for row in rows:
        values = sorted(samples[row.key(*keys)])
        assert row[count_column] == len(values)
        for name, quantile in quantiles.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = error * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_delay_quantiles_are_within_error_bound(spark, tables):
    delays = defaultdict(list)
    for row in cleaned(tables):
        if row.arrival_time and row.scheduled_time:
            delays[row.key("agency")].append(
                (row.arrival_time - row.scheduled_time).total_seconds()
            )
    rows = collect(JOBS["approx_delay_quantiles"](spark, tables.folder))
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    assert_quantiles(rows, delays, ["agency"], "arrivals", quantiles, error=0.002)


def test_weather_normals_are_within_error_bound(spark, tables):
    month_expr = "month(make_timestamp(valid_time_gmt * 1000000)) AS month"
    readings = tables.sql(
        f"SELECT *, {month_expr} FROM ({weather_sql.LAST_FETCHED_READINGS}) WHERE tempf IS NOT NULL"
    )
    keys = ["location_key", "month"]
    samples = {
        key: [row.tempf for row in rows]
        for key, rows in group_by_key(readings, *keys).items()
    }
    rows = collect(JOBS["approx_weather_normals"](spark, tables.folder))
    assert_quantiles(
        rows,
        samples,
        keys,
        "readings",
        {"p05_tempf": 0.05, "p50_tempf": 0.5, "p95_tempf": 0.95},
        0.01,
    )


def test_distinct_counts_are_within_error_bound(spark, tables):
    distinct_keys = {
        "trips": TRIP_KEY,
        "stops": ("agency", "stop_id"),
        "vehicles": ("agency", "vehicle_id"),
    }
    exact = defaultdict(lambda: defaultdict(set))
    for row in tables.rows("apc_records"):
        month = row.transit_date.replace(day=1)
        for group in (
            ("month", row.agency, month),
            ("agency", row.agency, None),
            ("all", None, None),
        ):
            for name, columns in distinct_keys.items():
                exact[group][name] |= (
                    {row.key(*columns)} if None not in row.key(*columns) else set()
                )
    rows = collect(JOBS["approx_service_counts"](spark, tables.folder))
    assert {row.key("level", "agency", "month_start") for row in rows} == set(exact)
    for row in rows:
        for name, values in exact[row.key("level", "agency", "month_start")].items():
            assert abs(row[name] - len(values)) <= max(2, 0.05 * len(values))


def test_ride_check_samples_five_percent_of_trips_per_route(spark, tables):
    trips = group_by_key(cleaned(tables), *TRIP_KEY)
    sizes = Counter((agency, route) for agency, _, route, _ in trips)
    samples = group_by_key(
        collect(JOBS["apc_ride_check_sample"](spark, tables.folder)),
        "agency",
        "route_id",
    )
    assert {
        route: len(group_by_key(rows, *TRIP_KEY)) for route, rows in samples.items()
    } == {route: math.ceil(size / 20) for route, size in sizes.items()}
    for route, rows in samples.items():
        assert {row.key("route_trips", "weight") for row in rows} == {
            (sizes[route], sizes[route] / len(rows))
        }
        assert all(
            row.boardings == boardings(trips[row.key(*TRIP_KEY)]) for row in rows
        )


def test_sample_is_independent_of_row_order_and_partitioning(spark, built, request):
    records_df = load_cleaned(spark, built.folder)
    expected = collect(ride_check_sample(records_df))
    request.getfixturevalue("tiny_tasks")
    assert_rows(
        ride_check_sample(records_df.orderBy(F.desc("record_id")).repartition(5)),
        expected,
    )


def test_trips_are_sampled_uniformly(spark):
    num_routes, trips_per_route = 3_000, 30
    records_df = spark.range(num_routes * trips_per_route).selectExpr(
        "'metro' AS agency",
        "DATE '2023-09-12' AS transit_date",
        f"string(id DIV {trips_per_route}) AS route_id",
        f"string(id % {trips_per_route}) AS trip_id",
        f"id % {trips_per_route} AS boardings",
    )
    sample_counts = Counter(
        row.trip_id for row in collect(ride_check_sample(records_df))
    )
    mean = num_routes * 2 / trips_per_route
    assert len(sample_counts) == trips_per_route
    assert all(
        abs(count - mean) < 4 * math.sqrt(mean) for count in sample_counts.values()
    )


def test_weighted_sample_estimates_total_boardings(spark, table_set):
    folder = table_set("sf0.1").folder
    sample = collect(JOBS["apc_ride_check_sample"](spark, folder))
    total_boardings = load_cleaned(spark, folder).agg(F.sum("boardings")).first()[0]
    assert len(sample) >= 1_000
    assert math.isclose(
        sum(row.weight * row.boardings for row in sample), total_boardings, rel_tol=0.1
    )
