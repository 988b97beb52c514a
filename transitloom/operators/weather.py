"""Flatten weather responses into observations and deduplicate them by station and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.operators.ordering import first_per_key
from transitloom.sources.weather_payloads import (
    TEXT_FIELDS,
    is_complete_json,
    with_elements,
)
from transitloom.workspace import stage

# Weather table columns, in output order, mapped to their source fields in the response.
FIELDS = {
    "tempf": "temp",
    "dewPt": "dewPt",
    "rh": "rh",
    "wdir_cardinal": "wdir_cardinal",
    "wspd": "wspd",
    "gust": "gust",
    "pressure": "pressure",
    "precip": "precip_total",
    "wx_phrase": "wx_phrase",
}
ZERO_IF_MISSING = ("gust", "precip")
MEASURE_COLUMNS = [name for name in FIELDS if name not in TEXT_FIELDS]

READING_KEY = ["location_key", "valid_time_gmt"]

# READING_KEY reordered for sorting: putting the epoch first avoids most string comparisons.
_EPOCH_FIRST_KEY = READING_KEY[::-1]


def weather_column(name: str) -> Column:
    """Extract the named weather column from a row's ``element`` struct."""
    value = F.col("element")[FIELDS[name]]
    return (F.coalesce(value, F.lit(0.0)) if name in ZERO_IF_MISSING else value).alias(
        name
    )


def parse_observations(payloads: DataFrame) -> DataFrame:
    """Return one row per array element with an integer epoch, with its fetch metadata and array index ``pos``."""
    return _flatten_observations(with_elements(payloads))


def with_parse_outcome(payloads: DataFrame, as_text: bool = False) -> DataFrame:
    """Apply `with_elements` and add the ``observations`` count, first ``obs_name``, and reject ``reason`` if empty."""
    valid_elements = F.filter(
        "elements", lambda element: element["valid_time_gmt"].isNotNull()
    )
    reject_reason = F.when(is_complete_json(), "no_observations").otherwise(
        "unreadable"
    )
    return (
        with_elements(payloads, as_text)
        .withColumns(
            {
                "observations": F.greatest(F.size(valid_elements), F.lit(0)),
                "first_name": F.get(valid_elements, 0)["obs_name"],
            }
        )
        .withColumn("reason", F.when(F.col("observations") == 0, reject_reason))
    )


def parse_with_rejects(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each body once. Return the `parse_observations` rows and the rejected payloads with their ``reason``."""
    is_rejected = F.col("observations") == 0
    parsed = stage(
        with_parse_outcome(payloads).withColumn(
            "body", F.when(is_rejected, F.col("body"))
        )
    )
    return _flatten_observations(parsed), parsed.filter(is_rejected).select(
        *payloads.columns, "reason"
    )


def _flatten_observations(parsed: DataFrame) -> DataFrame:
    fetch_columns = ["location_key", "month_start", "fetched_at"]
    elements = parsed.select(
        "*", F.posexplode_outer("elements").alias("pos", "element")
    )
    return elements.filter(F.col("element.valid_time_gmt").isNotNull()).select(
        "fetch_id",
        "pos",
        *fetch_columns,
        "element.valid_time_gmt",
        "element.obs_name",
        *map(weather_column, FIELDS),
    )


def deduplicate_readings(observations: DataFrame, overwrite: bool = True) -> DataFrame:
    """Keep the whole row from the latest fetch per station and epoch, or the earliest if ``overwrite`` is false."""
    direction = F.desc if overwrite else F.asc
    return first_per_key(
        observations,
        _EPOCH_FIRST_KEY,
        [direction("fetched_at"), direction("fetch_id"), "pos"],
    )


def deduplicate_within_fetch(observations: DataFrame) -> DataFrame:
    """Deduplicate each response by epoch, keeping the first array element."""
    return first_per_key(observations, ["fetch_id", "valid_time_gmt"], ["pos"])


def get_latest_with_fetch_counts(readings: DataFrame) -> DataFrame:
    """Deduplicate rows from distinct fetches like `deduplicate_readings`, and also sum their ``fetches``."""
    value_columns = readings.drop(
        *READING_KEY, "fetched_at", "fetch_id", "fetches"
    ).columns
    latest = F.max(F.struct("fetched_at", "fetch_id", *value_columns))
    aggregated = readings.groupBy(*_EPOCH_FIRST_KEY).agg(
        latest.alias("latest"), F.sum("fetches").alias("fetches")
    )
    return aggregated.select(*READING_KEY, "latest.*", "fetches")


def find_revisions(observations: DataFrame) -> DataFrame:
    """Return one row per reading and measure whose value differs between the earliest and latest fetch."""
    values = F.struct(*MEASURE_COLUMNS).alias("values")
    first_and_last = observations.groupBy(*_EPOCH_FIRST_KEY).agg(
        F.min(F.struct("fetched_at", "fetch_id", "pos", values)).alias("old"),
        F.max(F.struct("fetched_at", "fetch_id", -F.col("pos"), values)).alias("new"),
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"old.values.{name}").alias("old_value"),
            F.col(f"new.values.{name}").alias("new_value"),
        )
        for name in MEASURE_COLUMNS
    )
    return (
        first_and_last.filter(F.col("old.fetch_id") != F.col("new.fetch_id"))
        .select(
            *READING_KEY,
            F.inline(F.array(*comparisons)),
            F.col("old.fetch_id").alias("old_fetch_id"),
            F.col("new.fetch_id").alias("new_fetch_id"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
