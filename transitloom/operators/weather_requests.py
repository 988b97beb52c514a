"""Process station weather history requests: list the months to fetch, build the history and export it."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.clock import (
    to_wall_clock_seconds,
    is_zone_name,
    epoch_to_local_time,
    format_with_offset,
)
from transitloom.functions.dates import format_compact_date
from transitloom.functions.numbers import to_shortest_notation
from transitloom.operators import weather
from transitloom.operators.ordering import latest_fetches
from transitloom.operators.weather import FIELDS
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.sources.weather_payloads import VERBATIM_FIELDS, STRING_MARKER
from transitloom.workspace import stage, stage_lookup

# Defaults for optional request fields, and the unit system (imperial) used for every API call.
DEFAULT_STATION_NUMBER = 2
DEFAULT_TIMEZONE = "US/Central"
UNITS = "e"

# Export placeholders for a missing value, and for missing or zero gust and precipitation.
MISSING_TEXT = "None"
ZERO_TEXT = {"gust": "0", "precip": "0.0"}

STATION_MONTH_KEY = ["location_key", "month_start"]


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose time zone is not a valid IANA name, each with an error message."""
    return requests.filter(~_has_valid_timezone(requests)).withColumn(
        "error", F.lit("unknown time zone")
    )


def expand_month_windows(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per month whose last day falls in its date range.

    Months are included in full, so a partial first month is extended and a partial last month is dropped.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return (
        requests.filter(_has_valid_timezone(requests))
        .withColumn(
            "month_start",
            F.explode(F.when(start <= end, F.sequence(F.lit(0), month_diff))),
        )
        .withColumn(
            "month_start", F.add_months(F.trunc(start, "month"), F.col("month_start"))
        )
        .withColumn("month_end", F.last_day("month_start"))
        .filter(F.col("month_end") <= end)
    )


def build_request_manifest(requests: DataFrame) -> DataFrame:
    """Return the parameters of every monthly API call the requests need, excluding credentials."""
    station_number = F.coalesce("number", F.lit(DEFAULT_STATION_NUMBER))
    return expand_month_windows(requests).select(
        "request_id",
        "month_start",
        F.concat_ws(":", "station", station_number, "country_code").alias(
            "location_key"
        ),
        format_compact_date(F.col("month_start")).alias("start_text"),
        format_compact_date(F.col("month_end")).alias("end_text"),
        F.lit(UNITS).alias("units"),
        _timezone_or_default().alias("timezone"),
    )


def with_local_time(readings: DataFrame) -> DataFrame:
    """Add the local ``Time`` in each row's ``timezone``, and its ``utc_offset_minutes``."""
    epoch = F.col("valid_time_gmt")
    return readings.withColumn(
        "Time", epoch_to_local_time(epoch, F.col("timezone"))
    ).withColumn(
        "utc_offset_minutes",
        F.round((to_wall_clock_seconds(F.col("Time")) - epoch) / 60).cast("int"),
    )


class RequestedWeather:
    """Monthly weather data for a set of requests. Parsed months are reused across requests.

    ``months`` is the manifest with each month's latest fetch and observation count. Each response body is
    parsed once. With ``as_text``, five of the measures use the export text format.
    """

    def __init__(self, requests: DataFrame, payloads: DataFrame, as_text: bool = False):
        self._requests = requests
        self._payloads = payloads
        self._as_text = as_text
        manifest = build_request_manifest(requests)
        # Salt a month shared by n requests into sqrt(n) buckets (`lanes`), so no single task explodes it for all of them.
        salt_counts = manifest.groupBy(*STATION_MONTH_KEY).agg(
            F.floor(F.sqrt(F.count("*"))).alias("lanes")
        )
        latest = latest_fetches(payloads.drop("body"), STATION_MONTH_KEY).join(
            salt_counts, STATION_MONTH_KEY
        )
        fetches = payloads.join(
            stage_lookup(latest.select("fetch_id", "lanes")), "fetch_id"
        )
        parsed = weather.with_parse_outcome(fetches, as_text).withColumn(
            "entries", _sort_elements_by_time("elements")
        )
        self._parsed = stage(parsed.drop("body", "elements"))
        months = manifest.join(self._parsed.drop("entries"), STATION_MONTH_KEY, "left")
        # Compute row offsets per month, so numbering a request's readings does not need a single partition.
        running_total = F.sum("observations").over(
            Window.partitionBy("request_id").orderBy("month_start")
        )
        self.months = stage(
            months.withColumn("readings_before", running_total - F.col("observations"))
        )

    def history(self) -> DataFrame:
        """Return each request's readings, numbered in order and in its time zone, without deduplication or trimming."""
        return self._history(self.months, "request_id")

    def locations(self) -> DataFrame:
        """Return each request's station name from its last month with observations, sanitized for file names."""
        name = F.max_by("first_name", "month_start")
        location = F.coalesce(F.translate(name, "/", "_"), F.lit(MISSING_TEXT))
        return (
            self.months.filter(F.col("observations") > 0)
            .groupBy("request_id")
            .agg(location.alias("location"))
        )

    @cached_property
    def exported_months(self) -> DataFrame:
        """The months of each export. If requests share an ``export_name``, the highest ``request_id`` is kept."""
        dates = (
            format_compact_date(F.col(bound)) for bound in ("start_date", "end_date")
        )
        name = F.concat_ws("_", "location", "station", "country_code", *dates)
        by_export_name = (
            self.locations()
            .join(self._requests, "request_id")
            .groupBy(name.alias("export_name"))
        )
        return stage(
            self.months.join(
                by_export_name.agg(F.max("request_id").alias("request_id")),
                "request_id",
            )
        )

    def export_lines(self) -> DataFrame:
        """Return the export rows for `exported_months`."""
        formatted_time = format_with_offset(F.col("Time"), F.col("utc_offset_minutes"))
        lines = self._history(self.exported_months, "export_name")
        return lines.select(
            "export_name", "position", formatted_time.alias("Time"), *FIELDS
        )

    def empty_months(self) -> DataFrame:
        """Return the requested months that have no readings, with the reason and the request count."""
        reason = F.coalesce("reason", F.lit("not_fetched")).alias("reason")
        empty = self.months.filter(F.zeroifnull("observations") == 0)
        return empty.groupBy(*STATION_MONTH_KEY, reason).agg(
            F.count("*").alias("requests")
        )

    def refetch_report(self) -> DataFrame:
        """Return `empty_months` with their fetch counts and whether an earlier fetch had observations."""
        empty = stage(self.empty_months())
        outcomes = weather.with_parse_outcome(
            self._payloads.join(empty, STATION_MONTH_KEY, "semi")
        )
        fetch_stats = outcomes.groupBy(*STATION_MONTH_KEY).agg(
            F.count("*").alias("fetches"),
            F.bool_or(F.col("observations") > 0).alias("earlier_usable"),
        )
        return empty.join(fetch_stats, STATION_MONTH_KEY, "left").fillna(
            {"fetches": 0, "earlier_usable": False}
        )

    def _history(self, months: DataFrame, key_column: str) -> DataFrame:
        """Join months to requests as sorted arrays before exploding, to avoid shuffling individual readings."""
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        salted_arrays = self._parsed.select("fetch_id", salt.alias("lane"), "entries")
        salted_months = months.filter(F.col("observations") > 0).withColumn(
            "lane", F.pmod(F.xxhash64(key_column), "lanes")
        )
        readings = (
            never_broadcast(repartition_for_explode(salted_arrays, "fetch_id", "lane"))
            .join(salted_months, ["fetch_id", "lane"])
            .select("*", F.posexplode_outer("entries").alias("rank", "entry"))
            .select("*", "entry.*")
        )
        return with_local_time(readings).select(
            key_column,
            (F.col("readings_before") + F.col("rank") + 1)
            .cast("int")
            .alias("position"),
            "location_key",
            "valid_time_gmt",
            "Time",
            "utc_offset_minutes",
            *map(_exported_column if self._as_text else weather.weather_column, FIELDS),
        )


def _timezone_or_default() -> Column:
    return F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE))


def _has_valid_timezone(requests: DataFrame) -> Column:
    return is_zone_name(requests.sparkSession, _timezone_or_default())


def _sort_elements_by_time(array_column: str) -> Column:
    def with_sort_key(element: Column, pos: Column) -> Column:
        return F.struct(
            element["valid_time_gmt"].alias("valid_time_gmt"),
            pos.alias("pos"),
            element.alias("element"),
        )

    return F.sort_array(
        F.filter(
            F.transform(array_column, with_sort_key),
            lambda entry: entry["valid_time_gmt"].isNotNull(),
        )
    )


def _exported_column(name: str) -> Column:
    """Format a weather column for export, from an array ``element`` that was parsed as text."""
    if FIELDS[name] not in VERBATIM_FIELDS:
        return weather.weather_column(name)
    text = F.col("element")[FIELDS[name]]
    formatted = F.when(
        text.startswith(STRING_MARKER), F.substr(text, F.lit(2))
    ).otherwise(to_shortest_notation(text))
    if name in ZERO_TEXT:
        return (
            F.when(~text.isin("0", "0.0", "-0.0"), formatted)
            .otherwise(ZERO_TEXT[name])
            .alias(name)
        )
    return F.coalesce(formatted, F.lit(MISSING_TEXT)).alias(name)
