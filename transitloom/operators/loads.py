"""Compute passenger loads per stop and per segment, and passenger distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.geo import distance_m
from transitloom.functions.numbers import total
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.cleaning import (
    ROUTE_DAY_KEY,
    TRIP_KEY,
    trip_ordering,
    filled,
)
from transitloom.operators.ordering import BySize, first_per_key


def trip_loads(trips: BySize) -> DataFrame:
    """Return the riders on board after each record, flagging loads that were clamped to zero or exceed capacity."""
    loads = trip_ordering().apply(trips.map(_calls_with_sequence), _with_load)
    return loads.select(
        "record_id",
        *TRIP_KEY,
        "stop_sequence",
        "on_board",
        "corrected",
        "over_capacity",
    )


def segment_loads(trips: BySize) -> DataFrame:
    """Aggregate runs, riders and crowded runs by route, day, direction and pair of consecutive stops."""
    ordering = trip_ordering()
    lead_columns = {
        "to_stop": F.col("stop_id"),
        "next_sequence": F.col("stop_sequence"),
    }
    loads = ordering.apply(
        trips.map(_calls_with_sequence),
        lambda df: ordering.following(_with_load(df), **lead_columns),
    )
    return (
        loads.filter(
            filled("stop_id", "to_stop")
            & (F.col("next_sequence") > F.col("stop_sequence"))
        )
        .groupBy(
            *ROUTE_DAY_KEY,
            "direction_id",
            F.col("stop_id").alias("from_stop"),
            "to_stop",
        )
        .agg(
            F.count("*").alias("runs"),
            F.sum("on_board").alias("riders"),
            F.count_if("over_capacity").alias("crowded"),
        )
    )


def peak_load_points(segments: DataFrame) -> DataFrame:
    """Return the segment with the most riders per route and direction, which sets the required service frequency."""
    direction_key = ["agency", "route_id", "direction_id"]
    totals = segments.groupBy(*direction_key, "from_stop", "to_stop").agg(
        F.sum("runs").alias("runs"),
        F.sum("riders").alias("riders"),
        (F.sum("riders") / F.sum("runs")).alias("mean_load"),
        F.sum("crowded").alias("crowded_runs"),
    )
    return first_per_key(
        totals, direction_key, [F.desc("riders"), "from_stop", "to_stop"]
    )


def passenger_distance(versioned_segments: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute vehicle and passenger kilometres per route and day from straight-line distances between stops.

    Coordinates come from that day's effective feed version. ``unmeasured_runs`` counts runs where a stop has none.
    """
    segments = versioned_segments
    for end in ("from", "to"):
        renames = {
            "stop_id": f"{end}_stop",
            "stop_lat": f"{end}_lat",
            "stop_lon": f"{end}_lon",
        }
        segments = segments.join(
            stops.drop("stop_name").withColumnsRenamed(renames),
            [*ARCHIVE_KEY, f"{end}_stop"],
            "left",
        )
    km = distance_m(*map(F.col, ("from_lat", "from_lon", "to_lat", "to_lon"))) / 1_000
    return segments.groupBy(*ROUTE_DAY_KEY).agg(
        F.sum("runs").alias("runs"),
        total(F.when(km.isNull(), F.col("runs"))).alias("unmeasured_runs"),
        total(km * F.col("runs")).alias("vehicle_km"),
        total(km * F.col("riders")).alias("passenger_km"),
    )


def _calls_with_sequence(records: DataFrame) -> DataFrame:
    change = (
        F.zeroifnull("boardings").cast("long") - F.zeroifnull("alightings")
    ).alias("change")
    columns = [
        "record_id",
        *TRIP_KEY,
        "direction_id",
        "stop_sequence",
        "stop_id",
        "vehicle_capacity",
        change,
    ]
    return records.filter(filled("stop_sequence")).select(*columns)


def _with_load(calls: DataFrame) -> DataFrame:
    """Add the passenger load after each call, clamped at zero.

    A running sum clamped at zero on every step equals the unclamped running sum minus its
    running minimum, so two window functions replace the stop-by-stop recurrence.
    """
    ordering = trip_ordering()
    balance = F.col("balance")
    change = F.col("change")
    min_balance = F.col("lowest_before")
    balances = ordering.running_min(
        ordering.running_sum(calls, "balance", change),
        "lowest_before",
        balance - change,
    )
    on_board = F.greatest(balance - min_balance, F.lit(0))
    return balances.withColumns(
        {
            "on_board": on_board,
            "corrected": balance < min_balance,
            "over_capacity": on_board > F.col("vehicle_capacity"),
        }
    )
