"""Trip fact table: observed metrics, scheduled duration, and weather at the start of each trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import seconds_between
from transitloom.operators.cleaning import TRIP_KEY
from transitloom.operators.timetable import SCHEDULED_TRIP_KEY
from transitloom.operators.weather_match import with_latest_reading, with_station


def summarize_observed_trips(cleaned_events: DataFrame) -> DataFrame:
    """Aggregate stop count, boardings, start time and duration per cleaned trip. Assumes contiguous stop sequences."""
    return cleaned_events.groupBy(*TRIP_KEY).agg(
        (F.max("stop_sequence").cast("long") - F.min("stop_sequence") + 1).alias(
            "stops"
        ),
        F.sum("boardings").alias("boardings"),
        F.min("arrival_time").alias("started_at"),
        seconds_between(F.min("arrival_time"), F.max("arrival_time")).alias(
            "run_seconds"
        ),
    )


def build_trip_facts(
    tagged_trips: DataFrame,
    scheduled_trips: DataFrame,
    station_lookup: DataFrame,
    reading_intervals: DataFrame,
) -> DataFrame:
    """Enrich observed trips, already tagged with their schedule version, with scheduled duration and weather."""
    duration = (F.col("end_seconds") - F.col("start_seconds")).alias("planned_seconds")
    with_duration = tagged_trips.join(
        scheduled_trips.select(*SCHEDULED_TRIP_KEY, duration),
        SCHEDULED_TRIP_KEY,
        "left",
    )
    return with_latest_reading(
        with_station(with_duration, station_lookup), "started_at", reading_intervals
    ).select(
        *TRIP_KEY,
        "stops",
        "boardings",
        "started_at",
        "run_seconds",
        "gtfs_file",
        "planned_seconds",
        "tempf",
        "precip"
    )
