"""Predict an in-progress trip's delay at its last stop from its first three stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.models.features import with_calendar
from transitloom.operators.cleaning import TRIP_KEY, trip_ordering, filled
from transitloom.operators.ordering import BySize
from transitloom.operators.punctuality import arrival_delay

OBSERVED_STOPS = 3
MIN_STOPS = 6

# Grouping levels for drift estimates, from coarse to fine, and the shrinkage prior's weight as a number of trips.
LEVELS = [[], ["agency", "route_id"], ["agency", "route_id", "weekend", "hour"]]
PRIOR_TRIPS = 15


def build_delay_features(cleaned: BySize) -> DataFrame:
    """Return the third-stop delay, remaining stop count and final delay of each trip with enough timed stops."""
    ordering = trip_ordering()
    required_cols = ["stop_sequence", "scheduled_time", "arrival_time"]
    columns = [
        "record_id",
        *TRIP_KEY,
        *required_cols[:2],
        arrival_delay().alias("delay"),
    ]
    timed_stops = cleaned.map(
        lambda df: df.filter(filled(*required_cols)).select(*columns)
    )
    numbered_stops = ordering.apply(
        timed_stops, lambda df: ordering.number(df, "place", start=1)
    )
    trips = numbered_stops.groupBy(*TRIP_KEY).agg(
        F.min("scheduled_time").alias("scheduled_time"),
        F.max(F.when(F.col("place") == OBSERVED_STOPS, F.col("delay"))).alias(
            "seen_seconds"
        ),
        (F.count("*") - OBSERVED_STOPS).alias("stops_left"),
        F.max_by("delay", "place").alias("actual_seconds"),
    )
    return with_calendar(
        trips.filter(F.col("stops_left") >= MIN_STOPS - OBSERVED_STOPS)
    )


def fit_drifts(trips: DataFrame) -> DataFrame:
    """Estimate the median drift (added delay per remaining stop) at every grouping level in a single pass."""
    drift = (F.col("actual_seconds") - F.col("seen_seconds")) / F.col("stops_left")
    return trips.groupingSets(LEVELS, *LEVELS[-1]).agg(
        (len(LEVELS[-1]) - F.bit_count(F.grouping_id())).alias("keys"),
        F.percentile_approx(drift, 0.5, 1_000).alias("median"),
        F.count("*").alias("trips"),
    )


def predict_delays(drifts: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``: the observed delay plus the expected drift over the remaining stops.

    Each level's median drift is shrunk toward the estimate from the coarser level before it.
    """
    global_drift = drifts.filter(F.col("keys") == 0).select("median").scalar()
    scored = trips.withColumn("drift", F.coalesce(global_drift, F.lit(0.0)))
    drift = F.col("drift")
    weight = F.col("trips") / (F.col("trips") + PRIOR_TRIPS)
    for join_keys in LEVELS[1:]:
        level_drifts = drifts.filter(F.col("keys") == len(join_keys)).select(
            *join_keys, "median", "trips"
        )
        smoothed_drift = drift + F.zeroifnull((F.col("median") - drift) * weight)
        scored = (
            scored.join(level_drifts, join_keys, "left")
            .withColumn("drift", smoothed_drift)
            .drop("median", "trips")
        )
    return scored.withColumn(
        "predicted_seconds", F.col("seen_seconds") + drift * F.col("stops_left")
    )
