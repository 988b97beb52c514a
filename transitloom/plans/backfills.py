"""Jobs that backfill the streaming jobs by replaying the stored tables in several batches (``deliveries``)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions.clock import to_wall_clock_seconds
from transitloom.sources.tables import read_table
from transitloom.streaming.counts import (
    CompleteTrips,
    HourlyBoardings,
    PublishedCounts,
    VehicleSessions,
)
from transitloom.streaming.feeds import LiveTimeline, NewLinks
from transitloom.streaming.replay import replay
from transitloom.streaming.trip_state import missing_stops
from transitloom.streaming.weather import DailyCountsWithWeather, WeatherUpsert
from transitloom.workspace import Output

NUM_DELIVERIES = 3


def stream_apc_publish(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Ingest passenger counts continuously into the deduplicated, partitioned dataset."""
    return replay(
        PublishedCounts(Output(spark, output)),
        tables,
        _counts_arrival_order(),
        deliveries,
    )


def stream_apc_hourly_boardings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Update hourly boardings per route as counts arrive."""
    return replay(
        HourlyBoardings(Output(spark, output)),
        tables,
        _counts_arrival_order(),
        deliveries,
    )


def stream_apc_complete_trips(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain the set of clean trips, adding and retracting trips as late records arrive."""
    return replay(
        CompleteTrips(Output(spark, output)),
        tables,
        _counts_arrival_order(),
        deliveries,
    )


def stream_apc_missing_stops(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Write ``missing_stops``: the stop sequence numbers to re-request for trips that are otherwise complete.

    They are read from the state of the complete-trips stream, whose output folder this job can share.
    """
    job = CompleteTrips(Output(spark, output))
    replay(job, tables, _counts_arrival_order(), deliveries)
    return job.output.write("missing_stops", missing_stops(job.states()))


def stream_vehicle_sessions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Group each vehicle's incoming records into sessions of continuous service."""
    return replay(
        VehicleSessions(Output(spark, output)),
        tables,
        _counts_arrival_order(),
        deliveries,
    )


def stream_weather_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Upsert weather responses into the stored table continuously, handling out-of-order arrival."""
    return replay(
        WeatherUpsert(Output(spark, output)),
        tables,
        {"weather_payloads": F.col("fetch_id")},
        deliveries,
    )


def stream_apc_daily_weather(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Join the passenger-count stream and the weather stream into a live daily table per agency."""
    job = DailyCountsWithWeather(
        Output(spark, output),
        read_table(spark, tables, "agency_directory"),
        read_table(spark, tables, "weather_stations"),
    )
    return replay(
        job,
        tables,
        {**_counts_arrival_order(), "weather_payloads": F.col("fetch_id")},
        deliveries,
    )


def stream_feed_timeline(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Update each agency's resolved schedule timeline as archives arrive."""
    arrival_order = {"feed_archives": to_wall_clock_seconds(F.col("modified_at"))}
    return replay(
        LiveTimeline(Output(spark, output)), tables, arrival_order, deliveries
    )


def stream_listing_new_links(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Emit each dated archive link once, deduplicating across repeated fetches of the listing pages."""
    return replay(
        NewLinks(Output(spark, output)),
        tables,
        {"listing_pages": F.col("fetch_id")},
        deliveries,
    )


def _counts_arrival_order() -> dict[str, Column]:
    return {"apc_records": to_wall_clock_seconds(F.col("received_at"))}
