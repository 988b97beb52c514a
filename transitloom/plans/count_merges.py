"""Jobs that join passenger counts with the effective timetable and weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import (
    cleaning,
    disruptions,
    expansion,
    loads,
    punctuality,
    ridership,
    schedule_match,
    timetable,
    trip_facts,
    weather_match,
)
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.cleaning import TRIP_KEY, CountedTrips
from transitloom.operators.schedule_match import COUNTED_DAY_KEY, CountedSchedules
from transitloom.operators.versions import POLICIES
from transitloom.operators.weather import parse_observations, deduplicate_readings
from transitloom.operators.weather_series import aggregate_daily_weather
from transitloom.plans.archives import load_archives
from transitloom.plans.counts import load_clean_trips, load_cleaned
from transitloom.sources.tables import read_table
from transitloom.workspace import (
    Output,
    run_concurrently,
    stage,
    stage_lookup,
    stage_lookups,
)


def load_schedules(
    spark: SparkSession, tables: str, policies: tuple[str, ...] = ("forward",)
) -> CountedSchedules:
    """Load the effective schedule versions for dates with passenger counts."""
    return CountedSchedules(
        read_table(spark, tables, "apc_records"), load_archives(spark, tables), policies
    )


def load_counted_readings(
    spark: SparkSession, tables: str, counted: DataFrame | None = None
) -> DataFrame:
    """Load deduplicated weather readings for the agencies in ``counted`` (default: ``apc_records``).

    Payloads for other stations are filtered out before parsing.
    """
    agencies = (
        (read_table(spark, tables, "apc_records") if counted is None else counted)
        .select("agency")
        .distinct()
    )
    stations = read_table(spark, tables, "agency_directory").join(
        agencies, "agency", "semi"
    )
    payloads = read_table(spark, tables, "weather_payloads").join(
        stations, "location_key", "semi"
    )
    return deduplicate_readings(parse_observations(payloads))


def load_reading_spans(
    spark: SparkSession, tables: str, counted: DataFrame | None = None
) -> DataFrame:
    """Build and stage the validity intervals of the readings from ``load_counted_readings``."""
    stations = read_table(spark, tables, "weather_stations")
    return stage_lookup(
        weather_match.build_reading_spans(
            load_counted_readings(spark, tables, counted), stations
        )
    )


def load_cleaned_with_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Load cleaned records with their weather station and its latest reading as of the arrival time."""
    counted_trips = CountedTrips(read_table(spark, tables, "apc_records"))
    with_station = weather_match.with_station(
        counted_trips.cleaned(), read_table(spark, tables, "agency_directory")
    )
    return weather_match.with_latest_reading(
        with_station,
        "arrival_time",
        load_reading_spans(spark, tables, counted_trips.trips),
    )


def load_daily_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate and stage daily weather for the stations of agencies with passenger counts."""
    stations = read_table(spark, tables, "weather_stations")
    return stage_lookup(
        aggregate_daily_weather(load_counted_readings(spark, tables), stations)
    )


def apc_feed_version(spark: SparkSession, tables: str) -> DataFrame:
    """Tag each record with the schedule version effective on its date, under both timeline policies."""
    records = cleaning.deduplicate_records(
        read_table(spark, tables, "apc_records"), *COUNTED_DAY_KEY
    )
    with_versions = records.join(
        load_schedules(spark, tables, POLICIES).daily, COUNTED_DAY_KEY, "left"
    )
    return with_versions.select(*records.columns, "forward_file", "backward_file")


def apc_schedule_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``counts_with_schedule``: cleaned counts with service, scheduled arrival, stop name and location."""
    counted_trips = CountedTrips(read_table(spark, tables, "apc_records"))
    joined = schedule_match.join_with_timetable(
        counted_trips,
        CountedSchedules(counted_trips.trips, load_archives(spark, tables)),
    )
    return Output(spark, output).write("counts_with_schedule", joined)


def apc_disruption_log(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``disruptions``: the location, cause, weather and relief wait time for each disrupted trip."""
    records = read_table(spark, tables, "apc_records")
    onsets = stage_lookup(disruptions.disruption_onsets(records))

    def load_schedules_and_stops() -> tuple[CountedSchedules, DataFrame]:
        schedules = CountedSchedules(onsets, load_archives(spark, tables))
        return schedules, stage_lookup(timetable.stops(schedules.archives))

    (schedules, stops), reading_spans, outcomes = run_concurrently(
        spark,
        load_schedules_and_stops,
        lambda: load_reading_spans(spark, tables, onsets),
        lambda: disruptions.with_riders_and_relief(onsets, records),
    )
    with_stop = schedules.tag(outcomes).join(stops, [*ARCHIVE_KEY, "stop_id"], "left")
    with_station = weather_match.with_station(
        with_stop, read_table(spark, tables, "agency_directory")
    )
    onset_columns = [
        "stop_id",
        "remark",
        "started_at",
        "stop_lat",
        "stop_lon",
        "tempf",
        "precip",
    ]
    log_df = weather_match.with_latest_reading(
        with_station, "started_at", reading_spans
    )
    return Output(spark, output).write(
        "disruptions",
        log_df.select(
            *TRIP_KEY, *onset_columns, "riders", "relieved", "relief_seconds"
        ),
    )


def apc_timetable_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how well the schedule selected by each timeline policy matches the observed trips."""
    schedules = load_schedules(spark, tables, POLICIES)
    trips, active_services = stage_lookups(
        timetable.read_declared_trips(schedules.archives), schedules.running_services()
    )
    counted_trips = load_cleaned(spark, tables).select(*TRIP_KEY).distinct()
    return schedule_match.summarize_timetable_matches(
        counted_trips, schedules.daily, trips, active_services
    )


def apc_service_delivered(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile scheduled trips with counted trips per route and day."""
    schedules, audit = run_concurrently(
        spark,
        lambda: load_schedules(spark, tables),
        lambda: stage(cleaning.audit_trips(read_table(spark, tables, "apc_records"))),
    )
    trips, active_services = stage_lookups(
        timetable.trips(schedules.archives), schedules.running_services()
    )
    return schedule_match.reconcile_delivered_service(audit, trips, active_services)


def apc_ridership_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate total monthly ridership per route by scaling fully counted trips to all scheduled trips."""
    period = expansion.counting_period(read_table(spark, tables, "apc_records"))
    schedules = CountedSchedules(period, load_archives(spark, tables))
    counted_trips = schedules.tag(
        expansion.fully_counted_trips(load_cleaned(spark, tables))
    )
    return expansion.expand_ridership(
        *stage_lookups(
            counted_trips,
            timetable.trips(schedules.archives),
            schedules.running_services(),
        )
    )


def apc_version_ridership(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each route's ridership before and after schedule changes."""
    daily_ridership = ridership.daily_route_ridership(load_cleaned(spark, tables))
    return schedule_match.compare_ridership_by_version(
        load_schedules(spark, tables).tag(daily_ridership)
    )


def apc_passenger_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Report vehicle and passenger kilometres per route and day, using loads and the effective schedule's stops."""
    schedules = load_schedules(spark, tables)
    segments = schedules.tag(loads.segment_loads(load_clean_trips(spark, tables)))
    return loads.passenger_distance(
        segments, stage_lookup(timetable.stops(schedules.archives))
    )


def apc_weather_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``counts_with_weather``: each cleaned record with the latest reading at its agency's station."""
    columns = [
        "record_id",
        "agency",
        "arrival_time",
        "location_key",
        *weather_match.JOINED_READING_COLUMNS,
    ]
    return Output(spark, output).write(
        "counts_with_weather", load_cleaned_with_weather(spark, tables).select(*columns)
    )


def apc_delay_by_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each agency's arrival delays in rainy and dry weather."""
    return punctuality.delay_by_weather(load_cleaned_with_weather(spark, tables))


def apc_ridership_by_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Compare ridership and disruptions on wet and dry days, per agency and day type."""
    audit = cleaning.audit_trips(
        read_table(spark, tables, "apc_records"), boardings=(F.sum, "boardings")
    )
    agency_directory = read_table(spark, tables, "agency_directory")
    return weather_match.summarize_ridership_by_weather(
        audit, agency_directory, load_daily_weather(spark, tables)
    )


def apc_trip_facts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``trip_facts`` partitioned by date: one row per cleaned trip with its counts, schedule and weather."""

    def load_schedules_and_trips() -> tuple[CountedSchedules, DataFrame]:
        schedules = load_schedules(spark, tables)
        return schedules, stage_lookup(timetable.trips(schedules.archives))

    (schedules, scheduled_trips), reading_spans = run_concurrently(
        spark, load_schedules_and_trips, lambda: load_reading_spans(spark, tables)
    )
    observed_trips = schedules.tag(
        trip_facts.summarize_observed_trips(load_cleaned(spark, tables))
    )
    facts = trip_facts.build_trip_facts(
        observed_trips,
        scheduled_trips,
        read_table(spark, tables, "agency_directory"),
        reading_spans,
    )
    return Output(spark, output).write(
        "trip_facts", facts, partition_by=["transit_date"]
    )
