"""Punctuality metrics: delays, headways and running times. All times are in the agency's local wall-clock time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import seconds_between
from transitloom.operators.cleaning import (
    ROUTE_DAY_KEY,
    TRIP_KEY,
    trip_ordering,
    drop_overloads,
    filled,
    plausible_boardings,
)
from transitloom.operators.ordering import BySize, Ordering, first_per_key

# An arrival is on time from one minute early to five minutes late.
ON_TIME_SECONDS = (-60, 300)

SEGMENT_KEY = ["agency", "route_id", "from_stop", "to_stop"]


def arrival_delay() -> Column:
    """Return the delay in seconds from a record's scheduled time to its actual arrival."""
    return seconds_between(F.col("scheduled_time"), F.col("arrival_time"))


def on_time_performance(cleaned: DataFrame) -> DataFrame:
    """Count early, on-time and late arrivals per route and scheduled hour, using each stop visit's first record."""
    timed_records = cleaned.filter(
        filled("stop_sequence", "scheduled_time", "arrival_time")
    )
    arrivals = first_per_key(
        timed_records, [*TRIP_KEY, "stop_sequence"], ["arrival_time", "record_id"]
    )
    delay = F.col("delay")
    min_delay, max_delay = ON_TIME_SECONDS
    return (
        arrivals.withColumn("delay", arrival_delay())
        .groupBy("agency", "route_id", F.hour("scheduled_time").alias("hour"))
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(delay < min_delay).alias("early"),
            F.count_if(delay.between(min_delay, max_delay)).alias("on_time"),
            F.count_if(delay > max_delay).alias("late"),
            F.avg(delay).alias("mean_delay_seconds"),
        )
    )


def delay_quantiles(cleaned: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the approximate p50, p90 and p99 delay per agency, with a rank error of at most 1/accuracy."""
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    quantiles = F.percentile_approx(
        arrival_delay(), list(probabilities.values()), accuracy
    )
    return (
        cleaned.filter(filled("scheduled_time", "arrival_time"))
        .groupBy("agency")
        .agg(
            F.count("*").alias("arrivals"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def delay_by_weather(with_weather: DataFrame) -> DataFrame:
    """Aggregate arrival delays by agency and latest weather reading: 'wet', 'dry' or 'unknown'."""
    weather = (
        F.when(F.col("precip") > 0, "wet")
        .when(filled("precip"), "dry")
        .otherwise("unknown")
    )
    return (
        with_weather.filter(filled("scheduled_time", "arrival_time"))
        .withColumn("delay", arrival_delay())
        .groupBy("agency", weather.alias("weather"))
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(F.col("delay") > ON_TIME_SECONDS[1]).alias("late"),
            F.median("delay").alias("median_delay_seconds"),
        )
    )


def dwell_times(cleaned: DataFrame) -> DataFrame:
    """Compute dwell time percentiles and the seconds added per boarding (least-squares slope) for each stop."""
    dwell = F.col("dwell")
    quantiles = F.percentile(dwell, [0.5, 0.9])
    return (
        cleaned.withColumn(
            "dwell", seconds_between(F.col("arrival_time"), F.col("departure_time"))
        )
        .filter(filled("stop_id") & (dwell >= 0))
        .groupBy("agency", "stop_id")
        .agg(
            F.count("*").alias("calls"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p90_seconds"),
            F.regr_slope(dwell, plausible_boardings()).alias("seconds_per_boarding"),
        )
    )


def headways(records: DataFrame) -> DataFrame:
    """Compute headways of regular buses per route, direction and stop. Under 25% of the scheduled headway is bunched."""
    stop_key = ["direction_id", "stop_id"]
    time_columns = ["scheduled_time", "arrival_time"]
    calls = (
        drop_overloads(records)
        .filter(filled(*TRIP_KEY, *stop_key, *time_columns))
        .select("record_id", *TRIP_KEY, *stop_key, *time_columns)
    )
    ordering = Ordering([*ROUTE_DAY_KEY, *stop_key], ["arrival_time", "record_id"])
    calls_by_stop = BySize.of(calls, ordering.keys).gather(ordering.keys)
    first_calls = calls_by_stop.map(
        lambda df: first_per_key(df, [*ordering.keys, "trip_id"], ordering.order)
    )
    lag_columns = {"came": F.col("arrival_time"), "due": F.col("scheduled_time")}
    pairs = ordering.apply(first_calls, lambda df: ordering.previous(df, **lag_columns))
    headway = seconds_between(F.col("came"), F.col("arrival_time"))
    scheduled_headway = F.abs(seconds_between(F.col("due"), F.col("scheduled_time")))
    return (
        pairs.filter(filled("came"))
        .groupBy("agency", "route_id", *stop_key)
        .agg(
            F.count("*").alias("headways"),
            F.avg(headway).alias("mean_seconds"),
            F.max(headway).alias("max_seconds"),
            F.count_if(4 * headway < scheduled_headway).alias("bunched"),
        )
    )


def segment_runs(trips: BySize) -> DataFrame:
    """Return one row per observed run between consecutive stops, with its running time in ``seconds``."""
    ordering = trip_ordering()
    lag_columns = {
        "from_stop": "stop_id",
        "from_sequence": "stop_sequence",
        "left_at": "departure_time",
    }
    columns = ["record_id", *TRIP_KEY, *lag_columns.values(), "arrival_time"]
    pairs = ordering.apply(
        trips.map(lambda df: df.filter(filled("stop_sequence")).select(*columns)),
        lambda df: ordering.previous(
            df, **{name: F.col(column) for name, column in lag_columns.items()}
        ),
    )
    is_adjacent = F.col("stop_sequence").cast("long") - F.col("from_sequence") == 1
    return (
        pairs.filter(is_adjacent & filled("from_stop", "stop_id"))
        .withColumnRenamed("stop_id", "to_stop")
        .select(
            *SEGMENT_KEY,
            seconds_between(F.col("left_at"), F.col("arrival_time")).alias("seconds"),
        )
        .filter(F.col("seconds") >= 0)
    )


def segment_times(runs: DataFrame) -> DataFrame:
    """Compute the exact median and p90 running time per segment. Spark keeps one counter per distinct duration."""
    quantiles = F.percentile("seconds", [0.5, 0.9])
    return runs.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("runs"),
        quantiles[0].alias("median_seconds"),
        quantiles[1].alias("p90_seconds"),
    )
