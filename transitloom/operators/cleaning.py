"""Clean automatic passenger counts, keeping only complete trips made by regular buses."""

import copy
import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.operators.ordering import (
    BySize,
    Ordering,
    Transform,
    first_per_key,
    max_group_rows,
)
from transitloom.partitioning import estimate_input_bytes
from transitloom.workspace import stage, stage_lookup, stage_with_metric

ROUTE_DAY_KEY = ["agency", "transit_date", "route_id"]
TRIP_KEY = [*ROUTE_DAY_KEY, "trip_id"]

# A counter that reports this value has overflowed.
SATURATED_COUNT = 255

_SIZE_RATIO_THRESHOLD = 10

# Maximum number of incoming ids to push down as a filter on the scan of stored records.
_SMALL_ID_COUNT = 256


def trip_ordering() -> Ordering:
    """Return the ordering of each trip's records by stop sequence, with record id as the tie-breaker."""
    return Ordering(TRIP_KEY, ["stop_sequence", "record_id"])


def filled(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def is_regular() -> Column:
    """Return a predicate for records from the scheduled bus rather than an overload (extra) bus; null if unknown."""
    return F.col("overload_id") == 0


def plausible_boardings() -> Column:
    """Return boardings with overflows and negative corrections set to null, as they would bias a fit."""
    return F.when(
        F.col("boardings").between(0, SATURATED_COUNT - 1), F.col("boardings")
    )


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``record_id`` and ``columns``. Rows sharing an id are duplicates, so they combine map-side."""
    return records.select("record_id", *columns).distinct()


def filter_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows whose record id is not yet stored, keeping duplicates within the batch.

    Stored ids are first semi-joined to the incoming ids, so full rows are shuffled only if the overlap is very large.
    For a very small batch, the ids are pushed down to the scan, where Parquet Bloom filters skip non-matching row groups.
    """
    stored_ids = stored.select("record_id")
    incoming_ids = incoming.select("record_id").distinct()
    if (
        estimate_input_bytes(stored)
        > _SIZE_RATIO_THRESHOLD * estimate_input_bytes(incoming)
        and len(id_rows := incoming_ids.take(_SMALL_ID_COUNT + 1)) <= _SMALL_ID_COUNT
    ):
        stored_ids = stored_ids.filter(
            F.col("record_id").isin([record_id for (record_id,) in id_rows])
        )
    return incoming.join(
        stage_lookup(stored_ids.join(incoming_ids, "record_id", "semi")),
        "record_id",
        "anti",
    )


def drop_overloads(records: DataFrame) -> DataFrame:
    """Keep only records from regular buses."""
    return records.filter(is_regular())


def complete_trips(
    records: DataFrame | BySize,
    trip_keys: Sequence[str] = tuple(TRIP_KEY),
    sequence: str = "stop_sequence",
    disrupted: str = "disrupted",
) -> BySize:
    """Return the deduplicated records of trips with no disruption and no gap in their stop sequence.

    Normal-sized trips need one shuffle and one sort, with duplicates and gaps detected from adjacent rows.
    Oversized trips, caused for example by a placeholder id or a repeatedly sent record, are validated by
    aggregation instead, so a skewed key never sends all its rows to one task.
    """

    def filter_by_window(df: DataFrame) -> DataFrame:
        trip_window = Window.partitionBy(*trip_keys).orderBy(sequence, "record_id")
        unbounded_window = trip_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sequence_diff = F.col(sequence).cast("long") - F.lag(sequence).over(trip_window)
        # Null for records without a stop sequence, so a trip with only such records is not treated as valid.
        is_valid = F.when(F.col(disrupted) | (sequence_diff > 1), False).when(
            F.col(sequence).isNotNull(), True
        )
        is_duplicate = (
            F.lag("record_id").over(trip_window).eqNullSafe(F.col("record_id"))
        )
        flagged = df.withColumns({"_sound": is_valid, "_copy": is_duplicate})
        validated = flagged.withColumn(
            "_sound", F.bool_and("_sound").over(unbounded_window)
        )
        return validated.filter(F.col("_sound") & ~F.col("_copy")).drop(
            "_sound", "_copy"
        )

    def filter_by_aggregation(df: DataFrame) -> DataFrame:
        classified = _classify_trips(
            df, trip_keys, F.lit(True), F.col(sequence), F.col(disrupted), {}
        )
        complete_keys = stage(
            classified.filter(F.col("status") == "complete").select(*trip_keys)
        )
        return first_per_key(
            df.join(complete_keys, list(trip_keys), "semi"), ["record_id"], [sequence]
        )

    return _split_by_trip_size(records, trip_keys).map(
        filter_by_window, filter_by_aggregation
    )


def clean_trips(records: DataFrame | BySize) -> BySize:
    """Drop overload buses, then incomplete trips. Oversized trips stay separate for later stop-ordered operations.

    The order matters: a disrupted overload bus does not invalidate its trip, but an intermediate stop
    served only by an overload bus leaves a gap in the stop sequence.
    """
    return complete_trips(
        records.map(drop_overloads)
        if isinstance(records, BySize)
        else drop_overloads(records)
    )


def clean_counts(records: DataFrame | BySize) -> DataFrame:
    """Return the output of `clean_trips` as a single DataFrame."""
    return clean_trips(records).together()


class CountedTrips:
    """Regular-bus ``trips`` with their row ``count``, staged from a single scan of the trip key columns.

    Dates, agencies and oversized trips can all be derived from these counts, so a job needs only one more
    scan of the records.
    """

    def __init__(self, records: DataFrame):
        regular_records = drop_overloads(records).filter(filled(*TRIP_KEY))
        is_oversized = F.col("count") > max_group_rows(records.sparkSession)
        self.trips, n_oversized = stage_with_metric(
            regular_records.groupBy(*TRIP_KEY).count(), F.count_if(is_oversized)
        )
        self._records = (
            BySize.apart(regular_records, TRIP_KEY, self.trips.filter(is_oversized))
            if n_oversized
            else BySize(regular_records)
        )

    def only(self, trip_filter: Transform) -> "CountedTrips":
        """Return the trips that ``trip_filter`` selects by `TRIP_KEY` columns, without recounting their records."""
        subset = copy.copy(self)
        records = self._records.map(trip_filter)
        is_oversized = F.col("count") > max_group_rows(self.trips.sparkSession)
        subset.trips, n_oversized = stage_with_metric(
            trip_filter(self.trips), F.count_if(is_oversized)
        )
        subset._records = records if n_oversized else BySize(records.short)
        return subset

    def cleaned(self) -> DataFrame:
        """Return the records that `clean_trips` keeps."""
        return clean_counts(self._records)


def aggregate_per_trip(
    records: DataFrame | BySize, columns: Collection[str], aggregate: Transform
) -> DataFrame:
    """Deduplicate each trip's records and aggregate ``columns``, in a single shuffle for normal-sized trips.

    Each task holds its distinct records in memory, so the partition count scales with the record count.
    """
    trips = _split_by_trip_size(records, TRIP_KEY).map(
        lambda df: df.select("record_id", *TRIP_KEY, *columns)
    )
    partitioned = trips if isinstance(records, BySize) else trips.gather(TRIP_KEY)
    return partitioned.map(lambda df: aggregate(df.distinct())).together()


def audit_trips(records: DataFrame | BySize, **measures: tuple) -> DataFrame:
    """Return one row per trip with a ``status`` of 'complete' or the reason cleaning rejects it.

    Each of ``measures`` pairs ``F.sum``, ``F.min`` or ``F.max`` with a column name, and adds that
    aggregate over the trip's regular records.
    """
    required_cols = dict.fromkeys(
        [
            "overload_id",
            "stop_sequence",
            "disrupted",
            *(column for _, column in measures.values()),
        ]
    )
    status_inputs = (is_regular(), F.col("stop_sequence"), F.col("disrupted"))
    return aggregate_per_trip(
        records,
        required_cols,
        lambda df: _classify_trips(df, TRIP_KEY, *status_inputs, measures),
    )


def _split_by_trip_size(
    records: DataFrame | BySize, trip_keys: Sequence[str]
) -> BySize:
    """Drop records with a null trip key and split out oversized trips, unless the input is already split."""
    if isinstance(records, BySize):
        return records.map(lambda df: df.filter(filled(*trip_keys)))
    return BySize.of(records.filter(filled(*trip_keys)), trip_keys)


def _classify_trips(
    df: DataFrame,
    trip_keys: Sequence[str],
    regular: Column,
    sequence: Column,
    disrupted: Column,
    measures: dict,
) -> DataFrame:
    """Assign each trip a status, counting distinct stop sequences in 64-bit bitmaps to shuffle about one row per trip."""
    sequence = F.when(regular, sequence)
    bitmaps = df.groupBy(*trip_keys, F.shiftright(sequence, 6)).agg(
        F.count("*").alias("records"),
        F.count_if(regular).alias("regular_records"),
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), sequence.bitwiseAND(63))
        ).alias("seen"),
        F.min(sequence).alias("lowest"),
        F.max(sequence).alias("highest"),
        F.bool_or(regular & disrupted).alias("spoilt"),
        *(
            agg_func(F.when(regular, F.col(column))).alias(name)
            for name, (agg_func, column) in measures.items()
        ),
    )
    missing_stops = (
        F.max("highest").cast("long") - F.min("lowest") + 1 - F.sum(F.bit_count("seen"))
    )
    status = (
        F.when(F.sum("regular_records") == 0, "no_regular")
        .when(F.bool_or("spoilt"), "disrupted")
        .when(missing_stops.isNull(), "no_sequence")
        .when(missing_stops > 0, "hole")
        .otherwise("complete")
    )
    return bitmaps.groupBy(*trip_keys).agg(
        F.sum("records").alias("records"),
        F.sum("regular_records").alias("regular_records"),
        missing_stops.alias("missing_stops"),
        status.alias("status"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
    )
