"""Join passenger counts with the weather at each agency's station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import HOUR, to_wall_clock_seconds
from transitloom.functions.dates import is_weekend
from transitloom.functions.numbers import total
from transitloom.operators.ordering import Ordering
from transitloom.operators.weather_series import MAX_GAP_SECONDS, with_station_time

JOINED_READING_COLUMNS = ["valid_time_gmt", "tempf", "wspd", "precip", "wx_phrase"]


def with_station(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``location_key`` of each row's agency, or null if there is no match."""
    return df.join(directory.select("agency", "location_key"), "agency", "left")


def build_reading_spans(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build each reading's validity interval in wall-clock time, with one row per clock hour it covers.

    An interval ends at the next reading, or after six hours. Intervals never overlap, even in the
    hour that repeats when daylight saving ends.
    """
    local_readings = with_station_time(readings, stations).select(
        "location_key",
        *JOINED_READING_COLUMNS,
        to_wall_clock_seconds(F.col("local_time")).alias("span_start")
    )
    start = F.col("span_start")
    end = F.col("span_end")
    ordering = Ordering(["location_key"], [start, "valid_time_gmt"])
    spans = ordering.apply(
        local_readings, lambda df: ordering.following(df, span_end=start - 1)
    )
    hours = F.when(start <= end, F.sequence(F.floor(start / HOUR), F.floor(end / HOUR)))
    return spans.withColumn("span_end", F.least(end, start + MAX_GAP_SECONDS)).select(
        F.col("location_key").alias("span_station"),
        F.explode(hours).alias("span_hour"),
        start,
        end,
        *JOINED_READING_COLUMNS
    )


def with_latest_reading(df: DataFrame, time_column: str, spans: DataFrame) -> DataFrame:
    """As-of join: add the latest reading at each row's station as of the wall-clock time in ``time_column``.

    Uses an equi-join on station and hour, which reduces skew by distributing a station's rows by hour.
    """
    wall_clock_seconds = F.col("_second")
    join_condition = (
        (F.col("location_key") == F.col("span_station"))
        & (F.floor(wall_clock_seconds / HOUR) == F.col("span_hour"))
        & wall_clock_seconds.between(F.col("span_start"), F.col("span_end"))
    )
    with_seconds = df.withColumn("_second", to_wall_clock_seconds(F.col(time_column)))
    return with_seconds.join(spans, join_condition, "left").select(
        *df.columns, *JOINED_READING_COLUMNS
    )


def with_daily_weather(
    df: DataFrame, directory: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Add ``readings``, ``mean_tempf`` and ``precip`` for each row's agency and transit date, or nulls if unmatched."""
    station_days = daily_weather.select(
        "location_key",
        F.col("local_date").alias("transit_date"),
        "readings",
        "mean_tempf",
        "precip",
    )
    return (
        with_station(df, directory)
        .join(station_days, ["location_key", "transit_date"], "left")
        .drop("location_key")
    )


def summarize_ridership_by_weather(
    audit: DataFrame, directory: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Aggregate trips, disruptions and boardings by agency, weekday or weekend, and wet, dry or unknown weather.

    ``audit`` is the trip audit with each trip's ``boardings``.
    """
    is_complete = F.col("status") == "complete"
    daily_totals = audit.groupBy("agency", "transit_date").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("status") == "disrupted").alias("disrupted_trips"),
        F.count_if(is_complete).alias("complete_trips"),
        total(F.when(is_complete, F.col("boardings"))).alias("boardings"),
    )
    weather = (
        F.when(F.col("readings").isNull(), "unknown")
        .when(F.col("precip") > 0, "wet")
        .otherwise("dry")
    )
    sums = (
        F.sum(column).alias(column)
        for column in daily_totals.drop("agency", "transit_date").columns
    )
    return (
        with_daily_weather(daily_totals, directory, daily_weather)
        .groupBy(
            "agency",
            is_weekend(F.col("transit_date")).alias("weekend"),
            weather.alias("weather"),
        )
        .agg(F.count("*").alias("days"), *sums)
        .withColumn("boardings_per_trip", F.try_divide("boardings", "complete_trips"))
    )
