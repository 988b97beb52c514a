"""Data quality checks for passenger counts: deliveries, door counter health and manual ride check sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.operators.cleaning import TRIP_KEY, filled
from transitloom.operators.ordering import BySize, Ordering
from transitloom.workspace import stage, stage_lookup

LATE_AFTER_DAYS = 2

# A counter is flagged as suspect if it has at least this many fully counted runs and an imbalance above 10%.
MIN_COUNTED_RUNS = 10


def delivery_report(records: DataFrame) -> DataFrame:
    """Count delivered rows, distinct records and distinct records with each quality issue, per agency and day."""
    quality_flags = {
        "late": F.datediff(F.col("received_at").cast("date"), "transit_date")
        > LATE_AFTER_DAYS,
        "no_trip_key": ~filled("route_id", "trip_id", "stop_sequence"),
        "no_overload": ~filled("overload_id"),
        "no_counts": ~filled("boardings", "alightings"),
        "negative_counts": F.least("boardings", "alightings") < 0,
        "bad_times": ~filled("arrival_time", "departure_time")
        | (F.col("departure_time") < F.col("arrival_time")),
    }
    day_key = ["agency", "transit_date"]
    deduplicated = (
        records.withColumns(quality_flags)
        .groupBy("record_id", *day_key, *quality_flags)
        .count()
    )
    return deduplicated.groupBy(*day_key).agg(
        F.sum("count").alias("delivered"),
        F.count("*").alias("records"),
        *(F.count_if(flag).alias(flag) for flag in quality_flags),
    )


def counter_health(cleaned: DataFrame) -> DataFrame:
    """Count each vehicle's uncounted and fully counted runs, and flag imbalanced boardings and alightings."""
    runs = (
        cleaned.filter(filled("vehicle_id"))
        .groupBy(*TRIP_KEY, "vehicle_id")
        .agg(
            F.bool_and(filled("boardings", "alightings")).alias("counted"),
            F.sum("boardings").alias("boardings"),
            F.sum("alightings").alias("alightings"),
        )
    )
    boardings = F.col("boardings")
    alightings = F.col("alightings")
    is_counted = F.col("counted")
    vehicles = runs.groupBy("agency", "vehicle_id").agg(
        F.count("*").alias("runs"),
        F.count_if(boardings.isNull() & alightings.isNull()).alias("silent_runs"),
        F.count_if(is_counted).alias("counted_runs"),
        total(F.when(is_counted, boardings)).alias("boardings"),
        total(F.when(is_counted, alightings)).alias("alightings"),
    )
    is_imbalanced = 10 * F.abs(boardings - alightings) > boardings
    return vehicles.withColumn(
        "suspect", (F.col("counted_runs") >= MIN_COUNTED_RUNS) & is_imbalanced
    )


def ride_check_sample(
    cleaned: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_interval`` of each route's trips, rounded up, with equal probability.

    Uses systematic sampling from a random start over trips sorted by boardings. The sample spans the full
    ridership range, so weighted totals have much lower variance than with independent sampling.
    Randomness comes from hashing ids and ``seed``, so the sample is unaffected by row order and retries.
    """
    route_key = ["agency", "route_id"]
    trips = stage(cleaned.groupBy(*TRIP_KEY).agg(total("boardings").alias("boardings")))
    ordering = Ordering(
        route_key,
        ["boardings", F.xxhash64(F.lit(seed), *TRIP_KEY), "transit_date", "trip_id"],
    )
    ranked = ordering.apply(
        BySize.of(trips, route_key), lambda df: ordering.number(df, "place")
    )
    n_trips = F.col("route_trips")
    sample_size = F.ceil(n_trips / sampling_interval)
    random_start = F.pmod(F.xxhash64(F.lit(seed), *route_key), n_trips)
    return (
        ranked.join(
            stage_lookup(
                trips.groupBy(*route_key).agg(F.count("*").alias("route_trips"))
            ),
            route_key,
        )
        .filter(
            (F.col("place").cast("decimal(19, 0)") * sample_size + random_start)
            % n_trips
            < sample_size
        )
        .select(
            *TRIP_KEY, n_trips, (n_trips / sample_size).alias("weight"), "boardings"
        )
    )
