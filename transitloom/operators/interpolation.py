"""Interpolate the missing stop times between a timetable's timed stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.geo import distance_m
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.cleaning import filled
from transitloom.operators.ordering import BySize, Ordering
from transitloom.operators.timetable import SCHEDULED_TRIP_KEY
from transitloom.workspace import stage, stage_lookup

_CALL_COLUMNS = [*ARCHIVE_KEY, "row_no", "trip_id", "stop_id"]
_TIME_COLUMNS = ["arrival_seconds", "departure_seconds"]

# A span (the ``stretch`` column) covers the calls after one timed call, up to and including the next.
_SPAN_KEY = [*SCHEDULED_TRIP_KEY, "stretch"]
_TRIP_ORDERING = Ordering(SCHEDULED_TRIP_KEY, ["stop_sequence", "row_no"])
_SPAN_ORDERING = Ordering(_SPAN_KEY, _TRIP_ORDERING.order)


def coalesce_stop_times(stop_times: DataFrame) -> DataFrame:
    """Fill a null arrival or departure time from the other. ``timed`` is false when both are null."""
    times = {
        name: F.coalesce(name, *_TIME_COLUMNS).cast("double") for name in _TIME_COLUMNS
    }
    return stop_times.withColumns(
        {**times, "timed": F.coalesce(*_TIME_COLUMNS).isNotNull()}
    )


def trips_with_missing_times(calls: DataFrame) -> DataFrame:
    """Return the trips that have an untimed call with a non-null stop sequence."""
    return (
        calls.filter(~F.col("timed") & filled("trip_id", "stop_sequence"))
        .select(*SCHEDULED_TRIP_KEY)
        .distinct()
    )


def interpolate_times(
    calls: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Interpolate missing times in the stored output of `coalesce_stop_times`, returning every call with its ``basis``.

    The basis is 'given' for timed calls. Calls between two timed calls are interpolated by 'distance' along the stops,
    or spaced evenly ('even') if any stop lacks coordinates or all share the same location. All other calls get 'none'.
    Only the calls of ``trips``, the output of `trips_with_missing_times`, are shuffled.
    """
    is_timed = F.col("timed")
    has_sequence = filled("trip_id", "stop_sequence")
    trip_calls = calls.filter(has_sequence).join(trips, SCHEDULED_TRIP_KEY, "semi")
    with_coords = trip_calls.join(
        stops.drop("stop_name"), [*ARCHIVE_KEY, "stop_id"], "left"
    )
    steps = stage(
        _TRIP_ORDERING.apply(
            BySize.of(with_coords, SCHEDULED_TRIP_KEY, counted=trip_calls),
            _interpolation_steps,
        )
    )
    spans = steps.groupBy(*_SPAN_KEY).agg(
        F.max("left_at").alias("start"),
        (F.max("arrival_seconds") - F.max("left_at")).alias("duration"),
        F.count("*").alias("steps"),
        F.when(F.count("metres") == F.count("*"), F.nullifzero(F.max("covered"))).alias(
            "length"
        ),
    )
    fraction = F.coalesce(
        F.col("covered") / F.col("length"), F.col("step") / F.col("steps")
    )
    estimate = F.col("start") + fraction * F.col("duration")
    basis = (
        F.when(estimate.isNull(), "none")
        .when(F.col("length").isNull(), "even")
        .otherwise("distance")
    )
    estimated = (
        steps.filter(~is_timed)
        .join(stage_lookup(spans), _SPAN_KEY)
        .select(*_CALL_COLUMNS, estimate, estimate, basis)
    )
    unchanged = calls.filter(is_timed | ~has_sequence).withColumn(
        "basis", F.when(is_timed, "given").otherwise("none")
    )
    return unchanged.select(*_CALL_COLUMNS, *_TIME_COLUMNS, "basis").union(estimated)


def _interpolation_steps(calls: DataFrame) -> DataFrame:
    """Return the calls in spans with missing times, each with its step number, step length and cumulative distance."""
    lat = F.col("stop_lat")
    lon = F.col("stop_lon")
    is_timed = F.col("timed")
    lagged = _TRIP_ORDERING.previous(
        calls, from_lat=lat, from_lon=lon, left_at=F.col("departure_seconds")
    )
    with_span = _TRIP_ORDERING.running_sum(
        lagged, "stretch", F.col("left_at").isNotNull().cast("int")
    )
    metres = distance_m(F.col("from_lat"), F.col("from_lon"), lat, lon)
    gap_calls = with_span.filter(~is_timed | F.col("left_at").isNull()).withColumn(
        "metres", metres
    )
    with_distance = _SPAN_ORDERING.running_sum(
        gap_calls, "covered", F.zeroifnull("metres")
    )
    return _SPAN_ORDERING.number(with_distance, "step", start=1).drop(
        "stop_lat", "stop_lon", "from_lat", "from_lon"
    )
