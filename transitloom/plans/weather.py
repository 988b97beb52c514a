"""Jobs that transform monthly weather responses into histories, exports, a stored table and summaries."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions.clock import midnight
from transitloom.operators import (
    weather,
    weather_fields,
    weather_requests,
    weather_series,
)
from transitloom.operators.weather import FIELDS, READING_KEY
from transitloom.operators.weather_requests import RequestedWeather
from transitloom.sources.tables import read_table
from transitloom.sources.weather_csv import read_exports, write_exports
from transitloom.sources.weather_store import WeatherStore
from transitloom.workspace import Output

DEFAULT_RELOAD_FROM = datetime.date(2023, 11, 1)


def load_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Load readings deduplicated by station and epoch timestamp, keeping the most recently fetched."""
    return weather.deduplicate_readings(
        weather.parse_observations(read_table(spark, tables, "weather_payloads"))
    )


def load_requested_weather(
    spark: SparkSession, tables: str, as_text: bool = False
) -> RequestedWeather:
    """Load and parse the monthly payloads required by the weather requests."""
    return RequestedWeather(
        read_table(spark, tables, "weather_requests"),
        read_table(spark, tables, "weather_payloads"),
        as_text,
    )


def load_split_by_fetch_date(
    spark: SparkSession, tables: str, reload_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split observations into those fetched before ``reload_from`` and those fetched on or after it."""
    payloads = read_table(spark, tables, "weather_payloads")
    is_initial = F.col("fetched_at") < midnight(reload_from)
    return weather.parse_observations(
        payloads.filter(is_initial)
    ), weather.parse_observations(payloads.filter(~is_initial))


def weather_request_manifest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split each valid request into the calendar months to fetch.

    Writes ``weather_manifest``, and ``rejected_weather_requests`` for unknown time zones.
    """
    requests = read_table(spark, tables, "weather_requests")
    written = Output(spark, output).write_all(
        weather_manifest=weather_requests.build_request_manifest(requests),
        rejected_weather_requests=weather_requests.find_rejected_requests(requests),
    )
    return written["weather_manifest"]


def weather_observations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Flatten every payload into typed observations. Payloads that yield none are written to ``rejected_payloads``."""
    observations, rejected_payloads = weather.parse_with_rejects(
        read_table(spark, tables, "weather_payloads")
    )
    Output(spark, output).write("rejected_payloads", rejected_payloads)
    return observations.drop("fetched_at")


def weather_extra_fields(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    fields: str = "obs_id STRING",
) -> DataFrame:
    """Extract fields omitted from the weather tables, given as a DDL schema such as "obs_id STRING, vis DOUBLE".

    Writes ``open_observations``, which stores every field of every observation as a VARIANT for later queries.
    """
    observations = weather_fields.parse_variant_observations(
        read_table(spark, tables, "weather_payloads")
    )
    return weather_fields.extract_typed_fields(
        Output(spark, output).write("open_observations", observations), fields
    )


def weather_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each station's fields: their JSON types, the months they occur in, and which are ignored or lost."""
    return weather_fields.profile_fields(
        weather_fields.parse_variant_observations(
            read_table(spark, tables, "weather_payloads")
        )
    )


def weather_history(
    spark: SparkSession, tables: str, output: str | None = None, as_text: bool = False
) -> DataFrame:
    """Build an ordered weather history in local time for each request.

    Writes ``weather_history``, ``rejected_weather_requests`` and ``empty_months``.
    """
    requested = load_requested_weather(spark, tables, as_text)
    written = Output(spark, output).write_all(
        weather_history=requested.history(),
        rejected_weather_requests=weather_requests.find_rejected_requests(
            read_table(spark, tables, "weather_requests")
        ),
        empty_months=requested.empty_months(),
    )
    return written["weather_history"]


def weather_csv_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export each request's history under ``weather_csv``, with timezone-aware timestamps and measures as text.

    Exports with the same name are overwritten. Other exports from earlier runs stay in the folder but are not returned.
    """
    export_path = Output(spark, output).path("weather_csv")
    requested = load_requested_weather(spark, tables, as_text=True)
    write_exports(requested.export_lines(), export_path)
    return read_exports(spark, export_path, requested.exported_months)


def weather_missing_months(spark: SparkSession, tables: str) -> DataFrame:
    """List the requested station months that have no usable observations and must be refetched."""
    return load_requested_weather(spark, tables).refetch_report()


def weather_upsert_overwrite(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    reload_from: datetime.date = DEFAULT_RELOAD_FROM,
) -> DataFrame:
    """Load the readings fetched before ``reload_from`` into ``weather``, then upsert those from later fetches."""
    store = WeatherStore(spark, Output(spark, output).path("weather"))
    for batch in load_split_by_fetch_date(spark, tables, reload_from):
        store.overwrite(batch)
    return store.read().select(*READING_KEY, "fetch_id", *FIELDS)


def weather_upsert_skip(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    reload_from: datetime.date = DEFAULT_RELOAD_FROM,
) -> DataFrame:
    """Load the readings fetched before ``reload_from`` into ``weather``, then insert only new ones from later fetches.

    Writes the number of skipped duplicates to ``reload_report``.
    """
    out = Output(spark, output)
    store = WeatherStore(spark, out.path("weather"))
    initial_batch, reload_batch = load_split_by_fetch_date(spark, tables, reload_from)
    store.insert_new(initial_batch)
    out.write("reload_report", store.insert_new(reload_batch))
    loaded_by = F.when(
        F.col("fetched_at") < midnight(reload_from), "initial"
    ).otherwise("reload")
    return store.read().select(
        *READING_KEY, "fetch_id", loaded_by.alias("loaded_by"), *FIELDS
    )


def weather_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find the stored weather values that a reload in overwrite mode would change."""
    return weather.find_revisions(
        weather.parse_observations(read_table(spark, tables, "weather_payloads"))
    )


def weather_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate weather readings by station and local date."""
    return weather_series.aggregate_daily_weather(
        load_readings(spark, tables), read_table(spark, tables, "weather_stations")
    )


def weather_hourly_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Resample irregular station temperatures onto an hourly grid, filling short gaps."""
    return weather_series.resample_hourly(load_readings(spark, tables))


def weather_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Detect outages relative to each station's typical reporting interval."""
    return weather_series.find_outages(load_readings(spark, tables))


def weather_wet_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Group readings with precipitation into rain and snow events per station."""
    return weather_series.find_wet_spells(load_readings(spark, tables))


def weather_temperature_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Flag temperature outliers relative to neighbouring readings from the same station."""
    return weather_series.find_temperature_outliers(load_readings(spark, tables))


def approx_weather_normals(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each station's typical temperature range per month of the year."""
    return weather_series.estimate_temperature_normals(load_readings(spark, tables))
