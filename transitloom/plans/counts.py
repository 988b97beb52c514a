"""Jobs that clean passenger counts and report on them.

Jobs that accept ``bucketed`` can read a copy bucketed by trip from that folder instead of the raw records.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions.clock import midnight
from transitloom.operators import cleaning, count_quality, loads, punctuality, ridership
from transitloom.operators.ordering import BySize
from transitloom.operators.origin_destination import origin_destination
from transitloom.operators.road_lengths import compute_vehicle_distance
from transitloom.partitioning import never_broadcast
from transitloom.sources.tables import read_table
from transitloom.sources.trip_buckets import (
    merge_trip_buckets,
    read_trip_buckets,
    write_trip_buckets,
)
from transitloom.workspace import Output


def load_records(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame | BySize:
    """Load the raw records, or the trip-bucketed copy at ``bucketed`` if given."""
    return (
        read_trip_buckets(spark, bucketed)
        if bucketed
        else read_table(spark, tables, "apc_records")
    )


def load_cleaned(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Load the regular-bus records of complete trips."""
    return cleaning.clean_counts(load_records(spark, tables, bucketed))


def load_clean_trips(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> BySize:
    """Load the cleaned records for operators that process each trip in stop order."""
    return cleaning.clean_trips(load_records(spark, tables, bucketed))


def apc_clean(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    bucketed: str | None = None,
) -> DataFrame:
    """Write ``clean_counts``: regular buses only, excluding disrupted and incomplete trips.

    Reading from the trip-bucketed copy at ``bucketed`` requires one scan and no shuffle.
    """
    return Output(spark, output).write(
        "clean_counts", load_cleaned(spark, tables, bucketed)
    )


def apc_bucketed_clean(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write deduplicated records to ``counts_by_trip``, bucketed and sorted by trip, then clean them.

    Downstream per-trip jobs can take that folder as ``bucketed`` to avoid a shuffle.
    """
    out = Output(spark, output)
    write_trip_buckets(
        read_table(spark, tables, "apc_records"), out.claim("counts_by_trip"), buckets
    )
    return apc_clean(spark, tables, out.folder, out.path("counts_by_trip"))


def apc_bucketed_reload(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    loaded_before: datetime.date = datetime.date(2023, 10, 15),
    reload_from: datetime.date = datetime.date(2023, 10, 12),
    buckets: int | None = None,
) -> DataFrame:
    """Merge new and late records into ``counts_by_trip`` and report each trip's row count and status before and after.

    The initial load covers records received before ``loaded_before``. The reload covers records received on or after
    ``reload_from``, and the two may overlap. ``stored_status`` is null for trips that appear only in the reload. The
    initial audit is persisted in ``trips_before_reload`` so that restarts and reruns produce the same report.
    """
    out = Output(spark, output)
    records = read_table(spark, tables, "apc_records")
    bucketed_path = out.claim("counts_by_trip")

    def audit_stored_trips() -> DataFrame:
        return cleaning.audit_trips(read_trip_buckets(spark, bucketed_path)).select(
            *cleaning.TRIP_KEY, "records", "status"
        )

    def load_and_audit() -> DataFrame:
        write_trip_buckets(
            records.filter(F.col("received_at") < midnight(loaded_before)),
            bucketed_path,
            buckets,
        )
        return audit_stored_trips().withColumnsRenamed(
            {"records": "stored_records", "status": "stored_status"}
        )

    initial_audit = out.write_once("trips_before_reload", load_and_audit)
    merge_trip_buckets(
        records.filter(F.col("received_at") >= midnight(reload_from)), bucketed_path
    )
    return (
        audit_stored_trips()
        .join(never_broadcast(initial_audit), cleaning.TRIP_KEY, "left")
        .fillna({"stored_records": 0})
    )


def apc_trip_audit(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Report whether each counted trip passes cleaning, with the reason for any rejection."""
    return cleaning.audit_trips(load_records(spark, tables, bucketed))


def apc_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Check raw deliveries per agency and day for duplicates, late records and invalid values."""
    return count_quality.delivery_report(read_table(spark, tables, "apc_records"))


def apc_counter_health(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Identify vehicles whose door counters report no data or unbalanced boardings and alightings."""
    return count_quality.counter_health(load_cleaned(spark, tables, bucketed))


def apc_ride_check_sample(
    spark: SparkSession, tables: str, seed: int = 0, bucketed: str | None = None
) -> DataFrame:
    """Sample 5% of each route's trips for manual counter validation."""
    return count_quality.ride_check_sample(
        load_cleaned(spark, tables, bucketed), seed=seed
    )


def apc_ridership_rollup(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Report ridership by route and day, with subtotals per route and agency and a grand total."""
    return ridership.ridership_rollup(load_cleaned(spark, tables, bucketed))


def apc_ridership_trend(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Compare each route's daily ridership with its 7-day trailing mean and the same day of the previous week."""
    return ridership.ridership_trend(load_cleaned(spark, tables, bucketed))


def apc_top_stops(
    spark: SparkSession, tables: str, count: int = 10, bucketed: str | None = None
) -> DataFrame:
    """Rank each agency's busiest stops."""
    return ridership.top_stops(load_cleaned(spark, tables, bucketed), count)


def apc_overload_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Report extra-bus usage per route and the boardings excluded when cleaning drops those buses."""
    return ridership.overload_usage(read_table(spark, tables, "apc_records"))


def approx_service_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct trips, stops and vehicles from ``service_sketches`` stored per agency and month."""
    sketches = ridership.build_service_sketches(
        read_table(spark, tables, "apc_records")
    )
    return ridership.estimate_distinct_counts(
        Output(spark, output).write("service_sketches", sketches)
    )


def apc_trip_loads(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Compute the passenger load after each stop and flag loads over capacity."""
    return loads.trip_loads(load_clean_trips(spark, tables, bucketed))


def apc_peak_load_points(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Find the busiest segment of every route and direction, with its mean load and crowded runs."""
    return loads.peak_load_points(
        loads.segment_loads(load_clean_trips(spark, tables, bucketed))
    )


def apc_road_distance(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Report vehicle kilometres per route and day, measured along the effective route shape."""
    return compute_vehicle_distance(
        load_cleaned(spark, tables, bucketed), read_table(spark, tables, "route_shapes")
    )


def apc_origin_destination(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Estimate origin-destination flows using only boardings and alightings."""
    return origin_destination(load_clean_trips(spark, tables, bucketed))


def apc_on_time(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Measure on-time performance per route and hour of the day."""
    return punctuality.on_time_performance(load_cleaned(spark, tables, bucketed))


def approx_delay_quantiles(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Estimate the distribution of arrival delays per agency."""
    return punctuality.delay_quantiles(load_cleaned(spark, tables, bucketed))


def apc_dwell_times(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Measure dwell times at each stop and estimate the time added per boarding."""
    return punctuality.dwell_times(load_cleaned(spark, tables, bucketed))


def apc_headways(spark: SparkSession, tables: str) -> DataFrame:
    """Measure headways at each stop and count bunching events."""
    return punctuality.headways(read_table(spark, tables, "apc_records"))


def apc_segment_times(
    spark: SparkSession, tables: str, bucketed: str | None = None
) -> DataFrame:
    """Compute median and 90th-percentile running times between consecutive stops."""
    return punctuality.segment_times(
        punctuality.segment_runs(load_clean_trips(spark, tables, bucketed))
    )
