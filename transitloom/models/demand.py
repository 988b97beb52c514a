"""Training data and effect definitions for the boarding and disruption rate models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.models.features import with_calendar, with_weather_bands
from transitloom.models.rates import RateModel
from transitloom.operators.cleaning import TRIP_KEY, audit_trips, plausible_boardings
from transitloom.operators.weather_match import with_daily_weather
from transitloom.workspace import Output

_ROUTE = ["agency", "route_id"]

TRIP_EFFECTS = [_ROUTE, ["weekend", "hour"], ["rain", "warmth"], [*_ROUTE, "trip_id"]]
DISRUPTION_EFFECTS = [_ROUTE, ["rain"], ["hour"]]
STOP_EFFECTS = [
    [*_ROUTE, "direction_id", "stop_id"],
    ["weekend", "hour"],
    ["agency", "stop_id", "hour"],
]


def prepare_boarding_trips(cleaned: DataFrame) -> DataFrame:
    """Aggregate ``boardings`` and the number of stops per trip, excluding trips with a missing count."""
    trips = cleaned.groupBy(*TRIP_KEY).agg(
        F.bool_and(F.col("boardings").isNotNull()).alias("counted"),
        F.sum("boardings").alias("boardings"),
        total(plausible_boardings()).alias("plausible"),
        (F.max("stop_sequence").cast("long") - F.min("stop_sequence") + 1).alias(
            "exposure"
        ),
        F.min("scheduled_time").alias("scheduled_time"),
    )
    return trips.filter("counted").drop("counted")


def label_trip_disruptions(records: DataFrame) -> DataFrame:
    """Return one row per trip that has regular-bus records, with a boolean ``disrupted`` label."""
    audit = audit_trips(records, scheduled_time=(F.min, "scheduled_time"))
    return audit.filter(F.col("regular_records") > 0).select(
        *TRIP_KEY,
        "scheduled_time",
        (F.col("status") == "disrupted").alias("disrupted"),
        F.lit(1).alias("exposure")
    )


def with_calendar_and_weather(
    trips: DataFrame, directory: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Add calendar and weather features to trips."""
    return with_weather_bands(
        with_daily_weather(with_calendar(trips), directory, daily_weather)
    )


def fit_trip_boardings(trips: DataFrame, folder: Output) -> RateModel:
    """Fit boardings per stop served, with effects for route, time of week, weather and recurring trip."""
    return RateModel.fit(
        trips.withColumn("actual", F.col("plausible")), TRIP_EFFECTS, folder, prior=30.0
    )


def forecast_trip_boardings(model: RateModel, trips: DataFrame) -> DataFrame:
    """Add each trip's ``predicted`` boardings."""
    return model.score(trips).withColumnRenamed("expected", "predicted")


def fit_disruption_risk(trips: DataFrame, folder: Output) -> RateModel:
    """Fit disruptions per trip, with effects for route, rain and hour."""
    return RateModel.fit(
        trips.withColumn("actual", F.col("disrupted").cast("int")),
        DISRUPTION_EFFECTS,
        folder,
        4.0,
    )


def forecast_disruption_risk(model: RateModel, trips: DataFrame) -> DataFrame:
    """Add each trip's ``risk``: the Poisson probability of at least one disruption at the expected rate."""
    return (
        model.score(trips)
        .withColumn("risk", 1 - F.exp(-F.col("expected")))
        .drop("expected")
    )


def fit_stop_boardings(cleaned: DataFrame, folder: Output) -> RateModel:
    """Fit boardings per stop visit, with effects for stop and direction, time of week and hour at each stop."""
    stop_visits = (
        _with_stop_features(cleaned)
        .withColumn("actual", plausible_boardings())
        .dropna(subset=["actual"])
    )
    return RateModel.fit(stop_visits, STOP_EFFECTS, folder, prior=5.0)


def estimate_stop_boardings(model: RateModel, cleaned: DataFrame) -> DataFrame:
    """Add each record's ``estimate``. It is an expected value, so sums over imputed records stay unbiased."""
    return model.score(_with_stop_features(cleaned)).select(
        *cleaned.columns, F.col("expected").alias("estimate")
    )


def _with_stop_features(cleaned: DataFrame) -> DataFrame:
    return with_calendar(cleaned).withColumn("exposure", F.lit(1))
