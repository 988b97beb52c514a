"""Ridership reports: totals, trends, top stops, overload buses and distinct counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.operators.cleaning import (
    ROUTE_DAY_KEY,
    TRIP_KEY,
    filled,
    is_regular,
    aggregate_per_trip,
)
from transitloom.workspace import stage

# The entities counted by the sketches, mapped to the key columns that identify them.
SKETCH_KEYS = {
    "trips": TRIP_KEY,
    "stops": ["agency", "stop_id"],
    "vehicles": ["agency", "vehicle_id"],
}

# 2**13 registers: at most 8 KB per sketch and a standard error of about 1.2%.
SKETCH_BITS = 13


def daily_route_ridership(cleaned: DataFrame) -> DataFrame:
    """Aggregate trips, boardings and alightings per agency, day and route."""
    sums = [total(column).alias(column) for column in ("boardings", "alightings")]
    return (
        cleaned.groupBy(*TRIP_KEY)
        .agg(*sums)
        .groupBy(*ROUTE_DAY_KEY)
        .agg(F.count("*").alias("trips"), *sums)
    )


def ridership_rollup(cleaned: DataFrame) -> DataFrame:
    """Roll up ridership per route and day, with subtotals per route and agency and a grand total."""
    keys = ["agency", "route_id", "transit_date"]
    measures = ["trips", "boardings", "alightings"]
    return (
        daily_route_ridership(cleaned)
        .rollup(*keys)
        .agg(
            _rollup_level_name("day", "route", "agency", "all"),
            *(F.sum(column).alias(column) for column in measures),
            F.count_distinct("transit_date").alias("service_days"),
        )
        .select("level", *keys, *measures, "service_days")
    )


def ridership_trend(cleaned: DataFrame) -> DataFrame:
    """Return each route's daily boardings with the trailing 7-day mean and the boardings one week earlier."""
    # The window holds one row per day, however many records a route has.
    route_window = Window.partitionBy("agency", "route_id").orderBy(
        F.unix_date("transit_date")
    )
    return daily_route_ridership(cleaned).select(
        "agency",
        "route_id",
        "transit_date",
        "boardings",
        F.count("*").over(route_window.rangeBetween(-6, 0)).alias("counted_days"),
        F.avg("boardings")
        .over(route_window.rangeBetween(-6, 0))
        .alias("trailing_mean"),
        F.max("boardings").over(route_window.rangeBetween(-7, -7)).alias("week_before"),
    )


def top_stops(cleaned: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each agency's top stops by boardings, with their share of the agency total."""
    by_route = cleaned.filter(filled("stop_id")).groupBy(
        "agency", "stop_id", "route_id"
    )
    stop_totals = stage(
        by_route.agg(F.sum("boardings").alias("boardings"))
        .groupBy("agency", "stop_id")
        .agg(total("boardings").alias("boardings"), F.count("*").alias("routes"))
    )
    rank = F.row_number().over(
        Window.partitionBy("agency").orderBy(F.desc("boardings"), "stop_id")
    )
    busiest_stops = stop_totals.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    return busiest_stops.join(
        stop_totals.groupBy("agency").agg(F.sum("boardings").alias("overall")), "agency"
    ).select(
        "agency",
        "rank",
        "stop_id",
        "boardings",
        "routes",
        F.try_divide("boardings", "overall").alias("share"),
    )


def overload_usage(records: DataFrame) -> DataFrame:
    """Summarize overload (extra) buses per route: trips served, disrupted trips relieved, and boardings."""
    is_overload = F.col("overload_id") > 0
    measures = (
        F.bool_or(is_overload).alias("extra"),
        F.bool_or(is_regular() & F.col("disrupted")).alias("disrupted"),
        F.sum("boardings").alias("boardings"),
        F.sum(F.when(is_overload, F.col("boardings"))).alias("extra_boardings"),
    )
    columns = ["overload_id", "disrupted", "boardings"]
    trips = aggregate_per_trip(
        records, columns, lambda df: df.groupBy(*TRIP_KEY).agg(*measures)
    )
    return trips.groupBy("agency", "route_id").agg(
        F.count("*").alias("trips"),
        F.count_if("extra").alias("extra_trips"),
        F.count_if(F.col("extra") & F.col("disrupted")).alias("relief_trips"),
        total("boardings").alias("boardings"),
        total("extra_boardings").alias("extra_boardings"),
    )


def build_service_sketches(records: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the trips, stops and vehicles per agency and month."""
    return records.groupBy(
        "agency", F.trunc("transit_date", "month").alias("month_start")
    ).agg(
        *(
            F.hll_sketch_agg(
                F.when(filled(*columns), F.xxhash64(*columns)), SKETCH_BITS
            ).alias(name)
            for name, columns in SKETCH_KEYS.items()
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per agency and overall, from the sketches alone."""
    keys = ["agency", "month_start"]
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in SKETCH_KEYS
    )
    rollup = sketches.rollup(*keys).agg(
        _rollup_level_name("month", "agency", "all"), *estimates
    )
    return rollup.select("level", *keys, *SKETCH_KEYS)


def _rollup_level_name(*levels_finest_first: str) -> Column:
    return F.array(*map(F.lit, levels_finest_first))[
        F.bit_count(F.grouping_id())
    ].alias("level")
