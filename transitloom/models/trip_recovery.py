"""Match passenger-count records with a missing trip or route id to scheduled trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import seconds_between
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.cleaning import TRIP_KEY, deduplicate_records, filled
from transitloom.operators.ordering import first_per_key
from transitloom.operators.timetable import SCHEDULED_TRIP_KEY, SERVICE_KEY
from transitloom.partitioning import never_broadcast

MAX_OFFSET_SECONDS = 900


def unassigned_records(records: DataFrame) -> DataFrame:
    """Return distinct records missing a trip or route, with their scheduled or observed ``second`` of the service day."""
    event_time = F.coalesce("scheduled_time", "arrival_time", "departure_time")
    second = seconds_between(
        F.col("transit_date").cast("timestamp_ntz"), event_time
    ).alias("second")
    return deduplicate_records(
        records.filter(~filled(*TRIP_KEY)),
        *TRIP_KEY,
        "direction_id",
        "stop_id",
        "stop_sequence",
        second
    )


def recover_trips(
    records: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    active_services: DataFrame,
) -> DataFrame:
    """Recover route and trip ids for unassigned records that are tagged with their schedule version.

    A trip matches if it serves the record's stop within 15 minutes and has the same route and direction,
    where those are known. Records without a stop id fall back to the stop sequence. Candidates are ranked
    by absolute time offset, with ties going to trips active that day. Inactive trips remain eligible
    because calendars often expire while service continues.

    ``method`` is 'trip_id' if only the route was missing, 'stop_time' for a match that is active that day,
    'off_calendar' for a match that is not, and otherwise 'no_version' or 'no_match'.
    """
    scheduled = trips.withColumnsRenamed(
        {"route_id": "recovered_route_id", "direction_id": "planned_direction"}
    )
    recovered_cols = ["record_id", "recovered_route_id", "recovered_trip_id"]
    id_matches = records.join(scheduled, SCHEDULED_TRIP_KEY).withColumnRenamed(
        "trip_id", "recovered_trip_id"
    )

    stop_keys = [
        F.concat(F.lit("stop "), "stop_id"),
        F.concat(F.lit("number "), "stop_sequence"),
    ]
    planned_seconds = F.coalesce("arrival_seconds", "departure_seconds")
    stop_visits = stop_times.select(
        *SCHEDULED_TRIP_KEY,
        planned_seconds.alias("planned"),
        F.explode(F.array(*stop_keys)).alias("place")
    )
    scheduled_visits = (
        never_broadcast(stop_visits)
        .join(scheduled, SCHEDULED_TRIP_KEY)
        .withColumnRenamed("trip_id", "recovered_trip_id")
    )
    bucket = _time_bucket(F.col("second"))
    bucketed_records = records.filter(F.col("trip_id").isNull()).select(
        "*",
        F.coalesce(*stop_keys).alias("place"),
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot"),
    )
    candidates = (
        never_broadcast(
            scheduled_visits.withColumn("slot", _time_bucket(F.col("planned")))
        )
        .join(bucketed_records, [*ARCHIVE_KEY, "place", "slot"])
        .withColumn("offset_seconds", F.col("second") - F.col("planned"))
        .filter(F.abs("offset_seconds") <= MAX_OFFSET_SECONDS)
        .filter(
            _equal_or_null("route_id", "recovered_route_id")
            & _equal_or_null("direction_id", "planned_direction")
        )
        .join(
            active_services.withColumn("method", F.lit("stop_time")),
            [*SERVICE_KEY, "transit_date"],
            "left",
        )
    )
    order_by = [F.abs("offset_seconds"), F.col("method").isNull(), "recovered_trip_id"]
    time_matches = first_per_key(candidates, ["record_id"], order_by).fillna(
        {"method": "off_calendar"}
    )

    matches = time_matches.select(
        *recovered_cols, "offset_seconds", "method"
    ).unionByName(
        id_matches.select(*recovered_cols, F.lit("trip_id").alias("method")),
        allowMissingColumns=True,
    )
    failure_reason = F.when(F.col("gtfs_file").isNull(), "no_version").otherwise(
        "no_match"
    )
    results = records.select("record_id", *TRIP_KEY, "gtfs_file").join(
        matches, "record_id", "left"
    )
    return results.withColumn("method", F.coalesce("method", failure_reason))


def _time_bucket(seconds: Column) -> Column:
    return F.floor(seconds / MAX_OFFSET_SECONDS)


def _equal_or_null(left_col: str, right_col: str) -> Column:
    return F.coalesce(F.col(left_col) == F.col(right_col), F.lit(True))
