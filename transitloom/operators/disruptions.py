"""Analyze the disrupted trips that cleaning drops: disruption onset, riders on board, and time to relief."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import seconds_between
from transitloom.operators.cleaning import TRIP_KEY, filled, is_regular
from transitloom.operators.ordering import Ordering, first_per_key

_TRIP_ORDERING = Ordering(TRIP_KEY, ["place"])


def disruption_onsets(records: DataFrame) -> DataFrame:
    """Return each trip's first disrupted record from its regular bus. The filter is pushed down to the scan."""
    disrupted = records.filter(is_regular() & F.col("disrupted") & filled(*TRIP_KEY))
    onsets = disrupted.select(
        *TRIP_KEY,
        _place(),
        "stop_id",
        "remark",
        F.col("arrival_time").alias("started_at")
    )
    return first_per_key(onsets, TRIP_KEY, ["place"]).withColumnRenamed(
        "place", "onset"
    )


def with_riders_and_relief(onsets: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``riders`` on board after each onset, whether an extra bus ``relieved`` the trip, and the wait time.

    Relief is the first record from an extra bus at a later stop sequence. The load is clamped at zero, so it is
    computed as the running sum of net boardings minus the lowest value that sum has reached. Only the relevant
    records of disrupted trips are sorted.
    """
    position, onset = F.col("place"), F.col("onset")
    affects_load = is_regular() & (position <= onset)
    is_relief = (F.col("overload_id") > 0) & (
        position.stop_sequence > onset.stop_sequence
    )
    change = F.when(
        affects_load,
        F.zeroifnull("boardings").cast("long") - F.zeroifnull("alightings"),
    ).otherwise(0)
    trip_records = (
        records.select(
            *TRIP_KEY,
            _place(),
            "overload_id",
            "boardings",
            "alightings",
            "arrival_time"
        )
        .join(onsets.select(*TRIP_KEY, onset), TRIP_KEY)
        .filter(affects_load | is_relief)
        .select(
            *TRIP_KEY,
            position,
            change.alias("change"),
            F.when(is_relief, F.struct(position, "arrival_time")).alias("relief")
        )
        .distinct()
    )
    balances = _TRIP_ORDERING.apply(
        trip_records,
        lambda df: _TRIP_ORDERING.running_sum(df, "balance", F.col("change")),
    )
    riders = F.sum("change") - F.least(F.min("balance"), F.lit(0))
    outcomes = balances.groupBy(*TRIP_KEY).agg(
        riders.alias("riders"), F.min("relief").alias("relief")
    )
    relief = F.col("relief")
    wait = seconds_between(F.col("started_at"), relief.arrival_time)
    joined = onsets.join(outcomes, TRIP_KEY).withColumns(
        {"relieved": relief.isNotNull(), "relief_seconds": wait}
    )
    return joined.drop("onset", "relief")


def _place() -> Column:
    """Build the sort key for a record within its trip. Null stop sequences sort last."""
    return F.struct(
        F.col("stop_sequence").isNull().alias("unnumbered"),
        "stop_sequence",
        "record_id",
    ).alias("place")
