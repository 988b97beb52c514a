"""Timetable reports: integrity checks, diffs between schedule versions, and scheduled service summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.operators import timetable
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.ordering import BySize, Ordering
from transitloom.operators.timetable import (
    CALENDAR_FILES,
    SCHEDULED_TRIP_KEY,
    SERVICE_KEY,
)
from transitloom.partitioning import never_broadcast
from transitloom.workspace import stage_lookup

_ID_COLUMNS = ("stop_id", "trip_id", "route_id", "service_id")
_VIOLATION_COLUMNS = [
    "repeated_stops",
    "repeated_trips",
    "unknown_routes",
    "unknown_services",
    "unknown_trips",
    "unknown_stops",
]


def check_integrity(archives: DataFrame) -> DataFrame:
    """Count duplicate IDs and foreign key violations in each archive.

    All ID definitions and references are counted in one aggregation to avoid a join per rule.
    """
    member = F.col("member")

    def build_occurrence(
        kind: str, is_definition: Column, is_reference: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("id"),
            is_definition.alias("defines"),
            is_reference.alias("uses"),
        )

    never = F.lit(False)
    always = F.lit(True)
    is_stop_time = member == "stop_times.txt"
    row_occurrences = F.array(
        build_occurrence("stop", member == "stops.txt", is_stop_time),
        build_occurrence("trip", member == "trips.txt", is_stop_time),
        build_occurrence("route", member == "routes.txt", never),
        build_occurrence("service", member.isin(*CALENDAR_FILES), never),
    )
    trip_references = F.array(
        build_occurrence("route", never, always),
        build_occurrence("service", never, always),
    )
    member_rows = timetable.unpack(
        archives, *timetable.MEMBER_COLUMNS, only=_ID_COLUMNS
    )
    occurrences = member_rows.select(
        *ARCHIVE_KEY, F.inline(row_occurrences)
    ).unionByName(
        timetable.read_declared_trips(archives).select(
            *ARCHIVE_KEY, F.inline(trip_references)
        )
    )
    id_counts = (
        occurrences.filter(F.col("defines") | F.col("uses"))
        .groupBy(*ARCHIVE_KEY, "kind", "id")
        .agg(
            F.count_if(F.col("defines") & F.col("id").isNotNull()).alias("definitions"),
            F.count_if("uses").alias("uses"),
        )
    )
    kind = F.col("kind")
    definition_count = F.col("definitions")
    reference_count = F.col("uses")
    archive_counts = id_counts.groupBy(*ARCHIVE_KEY).agg(
        total(F.when(kind == "trip", reference_count)).alias("stop_times"),
        *(
            total(
                F.when((kind == name) & (definition_count > 1), definition_count - 1)
            ).alias(f"repeated_{name}s")
            for name in ("stop", "trip")
        ),
        *(
            total(
                F.when((kind == name) & (definition_count == 0), reference_count)
            ).alias(f"unknown_{name}s")
            for name in ("route", "service", "trip", "stop")
        ),
    )
    return archive_counts.withColumn(
        "valid", (F.col("stop_times") > 0) & (F.greatest(*_VIOLATION_COLUMNS) == 0)
    )


def count_trip_changes(raw_timeline: DataFrame, archives: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged trips between consecutive versions of a raw timeline."""
    position_key = ["agency", "position"]
    versions = raw_timeline.select(*ARCHIVE_KEY, "position")
    # A trip is compared twice: as the new side of its own version and the old side of the next.
    comparison_rows = (
        _trip_fingerprints(archives)
        .join(versions, ARCHIVE_KEY)
        .withColumn("age", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("position", F.col("position") + F.col("age"))
    )
    trip_diffs = comparison_rows.groupBy(*position_key, "trip_id").agg(
        (F.min("age") == 0).alias("in_new"),
        (F.max("age") == 1).alias("in_old"),
        ((F.bit_xor("print_0") == 0) & (F.bit_xor("print_1") == 0)).alias("same"),
    )
    in_both = F.col("in_new") & F.col("in_old")
    counts = trip_diffs.groupBy(*position_key).agg(
        F.count_if(~F.col("in_old")).alias("added"),
        F.count_if(~F.col("in_new")).alias("removed"),
        F.count_if(in_both & ~F.col("same")).alias("changed"),
        F.count_if(in_both & F.col("same")).alias("unchanged"),
    )
    previous_versions = versions.select(
        "agency",
        (F.col("position") + 1).alias("position"),
        F.col("gtfs_file").alias("previous_file"),
    )
    return (
        versions.join(previous_versions, position_key)
        .join(counts, position_key, "left")
        .drop("position")
        .fillna(0)
    )


def build_stop_history(resolved_timeline: DataFrame, stops: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per stop and run of consecutive versions with the same name and location."""
    last_positions = resolved_timeline.groupBy("agency").agg(
        F.max("position").alias("last_position")
    )
    windows = resolved_timeline.select(
        *ARCHIVE_KEY, "position", "real_begin_date", "real_end_date"
    )
    versions = windows.join(stage_lookup(last_positions), "agency")
    tracked_columns = ["stop_name", "stop_lat", "stop_lon"]
    ordering = Ordering(["agency", "stop_id", *tracked_columns], ["position"])
    # A stop occurs once per version, so only agencies with very many versions produce large groups.
    stop_versions = BySize.of(
        never_broadcast(stops).join(versions, ARCHIVE_KEY),
        ["agency"],
        counted=resolved_timeline,
    )
    ranked = ordering.apply(stop_versions, lambda df: ordering.number(df, "rank"))
    history = ranked.groupBy(*ordering.keys, F.col("position") - F.col("rank")).agg(
        F.min_by("gtfs_file", "position").alias("first_file"),
        F.max_by("gtfs_file", "position").alias("last_file"),
        F.count("*").alias("versions"),
        F.min_by("real_begin_date", "position").alias("valid_from"),
        F.max_by("real_end_date", "position").alias("valid_to"),
        F.bool_or(F.col("position") == F.col("last_position")).alias("is_current"),
    )
    validity_columns = ["first_file", "last_file", "versions", "valid_from", "valid_to"]
    return history.select(
        "agency", "stop_id", *validity_columns, *tracked_columns, "is_current"
    )


def filter_operable_trips(trips: DataFrame) -> DataFrame:
    """Keep the trips that count as scheduled service: those with a route and at least one scheduled time."""
    return trips.filter(
        F.col("route_id").isNotNull() & F.col("start_seconds").isNotNull()
    )


def summarize_scheduled_service(trips: DataFrame, service_days: DataFrame) -> DataFrame:
    """Aggregate trip count, service time and peak vehicles per route and date in ``service_days``.

    Most days of a version run the same set of services. Each distinct set is aggregated once, for the first
    date on which it occurs, so the cost does not scale with trips times days.
    """
    day_key = [*ARCHIVE_KEY, "service_date"]
    service_sets = service_days.groupBy(*day_key).agg(
        *_set_fingerprint(F.col("service_id"))
    )
    representative_day = F.min("service_date").over(
        Window.partitionBy(*ARCHIVE_KEY, "print_0", "print_1")
    )
    day_lookup = stage_lookup(
        service_sets.select(*day_key, representative_day.alias("model_day"))
    )
    representative_services = service_days.join(
        day_lookup.filter(F.col("service_date") == F.col("model_day")), day_key
    )

    def build_event(time_column: str, delta: int) -> Column:
        return F.struct(
            F.col(time_column).alias("second"), F.lit(delta).alias("change")
        )

    route_day_key = [*ARCHIVE_KEY, "model_day", "route_id"]
    events_by_second = (
        filter_operable_trips(trips)
        .join(representative_services, SERVICE_KEY)
        .select(
            *route_day_key,
            F.inline(
                F.array(build_event("start_seconds", 1), build_event("end_seconds", -1))
            ),
        )
        .groupBy(*route_day_key, "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    active_trip_count = F.sum("change").over(
        Window.partitionBy(*route_day_key).orderBy("second")
    )
    route_stats = (
        events_by_second.withColumn("under_way", active_trip_count)
        .groupBy(*route_day_key)
        .agg(
            F.sum("starts").alias("trips"),
            (-F.sum(F.col("change") * F.col("second"))).alias("service_seconds"),
            F.min("second").alias("first_seconds"),
            F.max("second").alias("last_seconds"),
            F.max("under_way").alias("peak_trips"),
        )
    )
    return route_stats.join(day_lookup, [*ARCHIVE_KEY, "model_day"]).select(
        "agency",
        "service_date",
        "route_id",
        "gtfs_file",
        *route_stats.drop(*route_day_key).columns,
    )


def compute_stop_frequencies(stop_times: DataFrame) -> DataFrame:
    """Compute each stop's departure count, first and last departure, and maximum headway from one day's stop times."""
    stop_key = ["agency", "stop_id"]
    departure = F.col("departure_seconds")
    # Pre-aggregate so each window partition has at most one row per second, even at a busy hub.
    departure_counts = (
        stop_times.dropna(subset=["stop_id", "departure_seconds"])
        .groupBy(*stop_key, departure)
        .count()
    )
    headway = departure - F.lag(departure).over(
        Window.partitionBy(*stop_key).orderBy(departure)
    )
    return (
        departure_counts.withColumn("wait", headway)
        .groupBy(*stop_key)
        .agg(
            F.sum("count").alias("departures"),
            F.min(departure).alias("first_seconds"),
            F.max(departure).alias("last_seconds"),
            F.max("wait").alias("longest_wait_seconds"),
        )
    )


def _null_safe_hashes(*columns: Column) -> list[Column]:
    """Return two independent 64-bit hashes. Spark's hash skips nulls, so each column is hashed with a null flag."""
    hash_inputs = [part for column in columns for part in (column.isNull(), column)]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2)]


def _set_fingerprint(*columns: Column) -> list[Column]:
    """Return aggregate expressions for an order-independent 128-bit fingerprint of a set of distinct rows."""
    return [
        F.bit_xor(row_hash).alias(f"print_{i}")
        for i, row_hash in enumerate(_null_safe_hashes(*columns))
    ]


def _trip_fingerprints(archives: DataFrame) -> DataFrame:
    stop_time_columns = [
        "stop_sequence",
        "stop_id",
        "arrival_seconds",
        "departure_seconds",
    ]
    stop_times = (
        timetable.stop_times(archives)
        .select(*SCHEDULED_TRIP_KEY, *stop_time_columns)
        .distinct()
    )
    stop_time_hashes = stop_times.groupBy(*SCHEDULED_TRIP_KEY).agg(
        *_set_fingerprint(*map(F.col, stop_time_columns))
    )
    hash_inputs = map(
        F.col, ["route_id", "service_id", "direction_id", "print_0", "print_1"]
    )
    return (
        timetable.read_declared_trips(archives)
        .join(never_broadcast(stop_time_hashes), SCHEDULED_TRIP_KEY, "left")
        .select(
            *SCHEDULED_TRIP_KEY,
            *(
                row_hash.alias(f"print_{i}")
                for i, row_hash in enumerate(_null_safe_hashes(*hash_inputs))
            ),
        )
    )
