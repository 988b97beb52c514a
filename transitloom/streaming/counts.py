"""Streaming jobs for incoming passenger count records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.clock import (
    to_wall_clock_seconds,
    truncate_to_hour,
    seconds_between,
)
from transitloom.functions.dates import is_in_dates
from transitloom.functions.numbers import total
from transitloom.operators.cleaning import TRIP_KEY, drop_overloads, filled
from transitloom.operators.ordering import first_per_key
from transitloom.sources.count_dataset import CountDataset
from transitloom.streaming.copies import deduplicate_stream
from transitloom.streaming.job import SMALL_ROW_SETTINGS, StreamJob
from transitloom.streaming.trip_state import (
    TRIP_CHANGES_SCHEMA,
    TRIP_TOTALS_SCHEMA,
    read_trip_states,
    trip_changes,
)
from transitloom.workspace import Output

SESSION_GAP_SECONDS = 30 * 60

_VEHICLE_KEY = ["agency", "vehicle_id"]


class PublishedCounts(StreamJob):
    """Ingests records into the deduplicated ``counts`` dataset."""

    inputs = {"apc_records": ["*"]}

    def __init__(self, output: Output):
        super().__init__(output)
        self.dataset = CountDataset(self.spark, output.path("counts"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.dataset.merge(batch_df)

    def result(self) -> DataFrame:
        return self.dataset.read()


class HourlyBoardings(StreamJob):
    """Maintains ``hourly_boardings``: each batch's record count, boardings and alightings per route and hour."""

    inputs = {
        "apc_records": [
            "record_id",
            "agency",
            "route_id",
            "arrival_time",
            "boardings",
            "alightings",
            "overload_id",
        ]
    }
    settings = SMALL_ROW_SETTINGS

    def __init__(self, output: Output):
        super().__init__(output)
        schema = """
            agency STRING, route_id STRING, hour_start TIMESTAMP_NTZ,
            records BIGINT, boardings BIGINT, alightings BIGINT
        """
        self.hours = self.batch_table("hourly_boardings", schema)

    def source(self, landing_path: str) -> DataFrame:
        valid_df = drop_overloads(super().source(landing_path)).filter(
            filled("route_id", "arrival_time")
        )
        return deduplicate_stream(valid_df, "arrival_time")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = batch_df.withColumns(
            {"hour_start": truncate_to_hour(F.col("arrival_time")), "records": F.lit(1)}
        )
        self.hours.append(_aggregate_hourly(hourly_df), batch_id)

    def result(self) -> DataFrame:
        return _aggregate_hourly(self.hours.read())


class CompleteTrips(StreamJob):
    """Maintains ``complete_trips``. A late record can complete a trip by filling a gap, or invalidate and remove it.

    Trips are classified from their state, so records are never reread. ``trip_changes`` logs what each batch changed
    and why, and the affected date partitions are rebuilt from that change log.
    """

    inputs = {
        "apc_records": [
            "record_id",
            *TRIP_KEY,
            "stop_sequence",
            "disrupted",
            "boardings",
            "received_at",
            "overload_id",
        ]
    }
    settings = SMALL_ROW_SETTINGS

    def __init__(self, output: Output):
        super().__init__(output)
        self.changes = self.batch_table("trip_changes", TRIP_CHANGES_SCHEMA)
        self.trips = self.partitioned_table(
            "complete_trips", TRIP_TOTALS_SCHEMA, "transit_date"
        )

    def source(self, landing_path: str) -> DataFrame:
        return trip_changes(
            drop_overloads(super().source(landing_path)).filter(filled(*TRIP_KEY))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        date = F.col("transit_date")
        changes_df = self.changes.append(batch_df.sortWithinPartitions(date), batch_id)
        dates = changes_df.agg(F.collect_set(date.cast("string"))).first()[0]
        latest_df = first_per_key(
            self.changes.read().filter(is_in_dates(date, dates)),
            TRIP_KEY,
            [F.desc("batch_id")],
        )
        self.trips.replace(latest_df.filter(F.col("status") == "complete"), dates)

    def result(self) -> DataFrame:
        return self.trips.read()

    def states(self) -> DataFrame:
        """Return the checkpointed state of every trip, including incomplete ones."""
        return read_trip_states(self.spark, self.output.path("progress"))


class VehicleSessions(StreamJob):
    """Maintains ``vehicle_sessions``: each vehicle's service periods, split at gaps longer than 30 minutes.

    Each batch sessionizes its own records, however late they are, without reading the stored sessions.
    Overlapping or adjacent sessions from different batches are merged on read.
    """

    inputs = {"apc_records": ["record_id", *_VEHICLE_KEY, "arrival_time", "boardings"]}
    settings = SMALL_ROW_SETTINGS

    def __init__(self, output: Output):
        super().__init__(output)
        schema = """
            agency STRING, vehicle_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ,
            records BIGINT, boardings BIGINT
        """
        self.sessions = self.batch_table("vehicle_sessions", schema)

    def source(self, landing_path: str) -> DataFrame:
        return deduplicate_stream(
            super().source(landing_path).filter(filled("vehicle_id", "arrival_time")),
            "arrival_time",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival = F.col("arrival_time")
        events_df = batch_df.withColumns(
            {"session_start": arrival, "session_end": arrival, "records": F.lit(1)}
        )
        self.sessions.append(merge_sessions(events_df), batch_id)

    def result(self) -> DataFrame:
        return merge_sessions(self.sessions.read())


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each vehicle's sessions that overlap or are separated by at most the session gap.

    Sessions that start in the same 30-minute bucket always merge, so they are pre-aggregated. This limits the
    window input to 48 rows per vehicle and day, even when the data is heavily skewed toward one vehicle ID.
    """
    start = F.col("session_start")
    agg_exprs = (
        F.min(start).alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("records").alias("records"),
        total("boardings").alias("boardings"),
    )
    buckets_df = sessions_df.groupBy(
        *_VEHICLE_KEY, F.floor(to_wall_clock_seconds(start) / SESSION_GAP_SECONDS)
    ).agg(*agg_exprs)
    vehicle_window = Window.partitionBy(*_VEHICLE_KEY).orderBy(start)
    max_previous_end = F.max("session_end").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        seconds_between(max_previous_end, start) <= SESSION_GAP_SECONDS, 0
    ).otherwise(1)
    numbered_df = buckets_df.withColumn("opens", is_new_session).withColumn(
        "session", F.sum("opens").over(vehicle_window)
    )
    return numbered_df.groupBy(*_VEHICLE_KEY, "session").agg(*agg_exprs).drop("session")


def _aggregate_hourly(df: DataFrame) -> DataFrame:
    agg_exprs = (
        total(column).alias(column) for column in ("records", "boardings", "alightings")
    )
    return df.groupBy("agency", "route_id", "hour_start").agg(*agg_exprs)
