"""Match passenger counts to the timetable that was in effect when they were recorded."""

import copy
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.operators import catalog, timetable, versions
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.cleaning import ROUTE_DAY_KEY, TRIP_KEY, CountedTrips
from transitloom.operators.ordering import first_per_key
from transitloom.operators.timetable import SCHEDULED_TRIP_KEY, SERVICE_KEY
from transitloom.operators.timetable_reports import filter_operable_trips
from transitloom.operators.versions import POLICIES
from transitloom.partitioning import never_broadcast
from transitloom.workspace import stage, stage_lookup, stage_lookups

COUNTED_DAY_KEY = ["agency", "transit_date"]


class CountedDays:
    """The ``days`` with passenger counts and each agency's date ``ranges``, staged for reuse across schedules."""

    def __init__(self, records: DataFrame):
        self.days = stage(
            records.select(
                "agency", F.col("transit_date").alias("service_date")
            ).distinct()
        )
        self.ranges = versions.stage_date_ranges(self.days)


class CountedSchedules:
    """The schedule versions that apply to a table of passenger counts.

    Only archives of agencies with counts are summarized, and only those in effect on an observed day are
    extracted. ``daily`` has one row per observed day with a version, so joining it causes no fan-out.
    Pass ``windows`` to skip summarizing if the archives' validity windows have already been resolved.
    """

    def __init__(
        self,
        records: DataFrame | CountedDays,
        archives: DataFrame,
        policies: tuple[str, ...] = ("forward",),
        windows: DataFrame | None = None,
    ):
        observed_days = (
            records if isinstance(records, CountedDays) else CountedDays(records)
        )
        if windows is None:
            summaries = catalog.build_catalog(
                archives.join(observed_days.ranges, "agency", "semi")
            )
            windows = versions.build_policy_windows(
                stage(catalog.usable_versions(summaries)), policies
            )
        self._archives = archives
        daily_versions = versions.get_versions_for_days(
            observed_days.days, observed_days.ranges, windows
        )
        self.daily = stage_lookup(
            daily_versions.withColumnRenamed("service_date", "transit_date")
        )

    def on(self, days: DataFrame) -> "CountedSchedules":
        """Return a copy restricted to the given days, so that fewer archives are extracted."""
        subset = copy.copy(self)
        subset.daily = self.daily.join(days, COUNTED_DAY_KEY, "semi")
        vars(subset).pop("archives", None)
        return subset

    def in_force(self) -> DataFrame:
        """Return one row per observed day and ``policy`` that has a version, identified by ``gtfs_file``."""
        return _unpivot_policies(self.daily).filter(F.col("gtfs_file").isNotNull())

    @cached_property
    def archives(self) -> DataFrame:
        """The archives in effect on an observed day, staged to avoid rescanning the others for each member file."""
        return stage(
            catalog.select_archives(
                self._archives,
                stage_lookup(self.in_force().select(*ARCHIVE_KEY).distinct()),
            )
        )

    def running_services(self) -> DataFrame:
        """Return the services active on each observed day, according to the archives in effect on that day."""
        days = self.in_force().select(
            *ARCHIVE_KEY, F.col("transit_date").alias("service_date")
        )
        return timetable.expand_service_days(self.archives, days).withColumnRenamed(
            "service_date", "transit_date"
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the forward policy's ``gtfs_file``, or null, to rows with an agency and a transit date."""
        return df.join(
            self.daily.select(
                *COUNTED_DAY_KEY, F.col("forward_file").alias("gtfs_file")
            ),
            COUNTED_DAY_KEY,
            "left",
        )


def join_with_timetable(
    observed_trips: CountedTrips, schedules: CountedSchedules
) -> DataFrame:
    """Enrich each cleaned record with its version, service, scheduled arrival, stop details and match status.

    Version and service are looked up once per trip. The cleaned records are already partitioned by trip,
    so that join does not shuffle them.
    """
    archives = schedules.archives
    stop_time_key = [*SCHEDULED_TRIP_KEY, "stop_sequence"]
    declared_trips = timetable.read_declared_trips(archives).select(
        *SCHEDULED_TRIP_KEY, "service_id", F.lit(True).alias("declared")
    )
    trips, stop_times, stops = stage_lookups(
        schedules.tag(observed_trips.trips.select(*TRIP_KEY)).join(
            never_broadcast(declared_trips), SCHEDULED_TRIP_KEY, "left"
        ),
        first_per_key(timetable.stop_times(archives), stop_time_key, ["row_no"]).select(
            *stop_time_key,
            "row_no",
            "arrival_seconds",
            F.col("stop_id").alias("planned_stop"),
        ),
        timetable.stops(archives),
    )
    status = (
        F.when(F.col("gtfs_file").isNull(), "no_version")
        .when(F.col("declared").isNull(), "no_trip")
        .when(F.col("row_no").isNull(), "no_stop_time")
        .when(F.col("planned_stop") != F.col("stop_id"), "other_stop")
        .otherwise("matched")
    )
    record_columns = [
        "record_id",
        *COUNTED_DAY_KEY,
        "trip_id",
        "stop_sequence",
        "stop_id",
        "gtfs_file",
    ]
    lookup_columns = [
        "service_id",
        "arrival_seconds",
        "stop_name",
        "stop_lat",
        "stop_lon",
    ]
    return (
        observed_trips.cleaned()
        .join(trips, TRIP_KEY, "left")
        .join(stop_times, stop_time_key, "left")
        .join(stops, [*ARCHIVE_KEY, "stop_id"], "left")
        .select(*record_columns, *lookup_columns, status.alias("match_status"))
    )


def summarize_timetable_matches(
    observed_trips: DataFrame,
    daily_versions: DataFrame,
    trips: DataFrame,
    active_services: DataFrame,
) -> DataFrame:
    """Count, per agency and policy, the observed trips that have a version, appear in it, and are scheduled that day."""
    timetable_trips = trips.select(
        *SCHEDULED_TRIP_KEY, "route_id", "service_id", F.lit(True).alias("listed")
    )
    return (
        _unpivot_policies(observed_trips.join(daily_versions, COUNTED_DAY_KEY, "left"))
        .join(timetable_trips, [*SCHEDULED_TRIP_KEY, "route_id"], "left")
        .join(
            active_services.withColumn("runs", F.lit(True)),
            [*SERVICE_KEY, "transit_date"],
            "left",
        )
        .groupBy("agency", "policy")
        .agg(
            F.count("*").alias("trips"),
            F.count("gtfs_file").alias("with_version"),
            F.count("listed").alias("in_timetable"),
            F.count("runs").alias("running"),
        )
    )


def reconcile_delivered_service(
    audit: DataFrame, trips: DataFrame, active_services: DataFrame
) -> DataFrame:
    """Reconcile scheduled and observed trips for every route and day that has passenger counts."""
    audited_route_days = audit.select(*ROUTE_DAY_KEY).distinct()
    scheduled_trips = (
        filter_operable_trips(trips)
        .join(active_services, SERVICE_KEY)
        .join(audited_route_days, ROUTE_DAY_KEY, "semi")
    )
    joined = audit.select(*TRIP_KEY, "status").join(
        scheduled_trips.select(*TRIP_KEY, F.lit(True).alias("due")), TRIP_KEY, "full"
    )
    is_scheduled = F.col("due")
    status = F.col("status")
    return joined.groupBy(*ROUTE_DAY_KEY).agg(
        F.count(is_scheduled).alias("scheduled"),
        F.count_if(is_scheduled & (status == "complete")).alias("completed"),
        F.count_if(is_scheduled & (status != "complete")).alias("impaired"),
        F.count_if(status.isNull()).alias("unseen"),
        F.count_if(is_scheduled.isNull()).alias("unplanned"),
    )


def compare_ridership_by_version(tagged_route_days: DataFrame) -> DataFrame:
    """Compare each route's boardings per trip under each schedule version with the previous version."""
    periods = (
        tagged_route_days.filter(F.col("gtfs_file").isNotNull())
        .groupBy("agency", "route_id", "gtfs_file")
        .agg(
            F.min("transit_date").alias("first_date"),
            F.max("transit_date").alias("last_date"),
            F.sum("trips").alias("trips"),
            total("boardings").alias("boardings"),
        )
        .withColumn("boardings_per_trip", F.col("boardings") / F.col("trips"))
    )
    # Only one version is in effect per day, so a route's window partition has at most one row per day.
    route_window = Window.partitionBy("agency", "route_id").orderBy("first_date")
    return periods.withColumns(
        {
            "previous_file": F.lag("gtfs_file").over(route_window),
            "previous_per_trip": F.lag("boardings_per_trip").over(route_window),
        }
    )


def _unpivot_policies(df: DataFrame) -> DataFrame:
    policy_structs = (
        F.struct(
            F.lit(policy).alias("policy"), F.col(f"{policy}_file").alias("gtfs_file")
        )
        for policy in POLICIES
    )
    return df.select("*", F.inline(F.array(*policy_structs))).drop(
        *(f"{policy}_file" for policy in POLICIES)
    )
