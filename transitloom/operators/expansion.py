"""Estimate total monthly ridership by scaling fully counted trips up to all scheduled trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.dates import is_weekend
from transitloom.functions.numbers import total
from transitloom.operators.cleaning import TRIP_KEY
from transitloom.operators.day_ranges import with_each_day
from transitloom.operators.timetable import SCHEDULED_TRIP_KEY, SERVICE_KEY
from transitloom.operators.timetable_reports import filter_operable_trips
from transitloom.workspace import stage, stage_lookups

STRATUM_KEY = ["agency", "route_id", "month_start", "weekend"]

# A stratum with no counted trips falls back to the mean of the first of these groups that has any.
FALLBACK_KEYS = {
    "route": ["agency", "route_id", "weekend"],
    "agency": ["agency", "weekend"],
}

_TOTAL_COLUMNS = ["scheduled_trips", "counted_trips", "counted_boardings"]


def counting_period(records: DataFrame) -> DataFrame:
    """Return every ``transit_date`` from each agency's first counted day to its last."""
    date = F.col("transit_date")
    ranges = records.groupBy("agency").agg(
        F.min(date).alias("first"), F.max(date).alias("last")
    )
    return with_each_day(
        ranges, F.col("first"), F.col("last"), "transit_date", "agency"
    ).select("agency", date)


def fully_counted_trips(cleaned: DataFrame) -> DataFrame:
    """Return the total ``counted_boardings`` of each trip that has no null boarding counts."""
    is_complete = F.count("boardings") == F.count("*")
    return (
        cleaned.groupBy(*TRIP_KEY)
        .agg(F.when(is_complete, F.sum("boardings")).alias("counted_boardings"))
        .dropna()
    )


def expand_ridership(
    counted: DataFrame, trips: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Return scheduled and counted trips, ``estimated_boardings`` and the ``basis`` of the mean per `STRATUM_KEY`.

    ``counted`` trips carry the effective feed version and are included only if it schedules them on that date.
    Scheduled trips are a service's trip count times its day count, which avoids exploding trips by date.
    """
    trips = filter_operable_trips(trips)
    date = F.col("transit_date")
    service_days = service_days.withColumns(
        {"month_start": F.trunc(date, "month"), "weekend": is_weekend(date)}
    )
    day_counts = service_days.groupBy(*SERVICE_KEY, "month_start", "weekend").agg(
        F.count("*").alias("days")
    )
    per_service = (
        trips.groupBy(*SERVICE_KEY, "route_id").count().join(day_counts, SERVICE_KEY)
    )
    scheduled = per_service.select(
        *STRATUM_KEY, (F.col("count") * F.col("days")).alias("scheduled_trips")
    )
    matched = counted.join(trips, [*SCHEDULED_TRIP_KEY, "route_id"]).join(
        service_days, [*SERVICE_KEY, "transit_date"]
    )
    observed = matched.select(
        *STRATUM_KEY, F.lit(1).alias("counted_trips"), "counted_boardings"
    )
    combined = scheduled.unionByName(observed, allowMissingColumns=True)
    strata = stage(
        combined.groupBy(*STRATUM_KEY).agg(
            *(total(name).alias(name) for name in _TOTAL_COLUMNS)
        )
    )

    pooled_mean = F.try_divide(F.sum("counted_boardings"), F.sum("counted_trips"))
    fallbacks = (
        strata.groupBy(*keys).agg(pooled_mean.alias(f"{name}_mean"))
        for name, keys in FALLBACK_KEYS.items()
    )
    with_means = strata.withColumn(
        "month_mean", F.try_divide("counted_boardings", "counted_trips")
    )
    for keys, fallback in zip(FALLBACK_KEYS.values(), stage_lookups(*fallbacks)):
        with_means = with_means.join(fallback, keys)
    means = {name: F.col(f"{name}_mean") for name in ("month", *FALLBACK_KEYS)}
    basis = F.coalesce(
        *(F.when(mean.isNotNull(), name) for name, mean in means.items()), F.lit("none")
    )
    estimate = F.col("scheduled_trips") * F.coalesce(*means.values())
    return with_means.select(
        *STRATUM_KEY,
        *_TOTAL_COLUMNS,
        estimate.alias("estimated_boardings"),
        basis.alias("basis"),
    )
