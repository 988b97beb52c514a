"""Parse GTFS archives into typed timetable tables: stops, trips, stop times and service days."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import parse_gtfs_time
from transitloom.functions.dates import parse_compact_date
from transitloom.functions.numbers import parse_decimal
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.day_ranges import DATE_BUCKET, with_each_day
from transitloom.operators.ordering import first_per_key
from transitloom.partitioning import never_broadcast
from transitloom.sources.zip_members import read_members

# The weekday columns of calendar.txt, starting with Monday.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The GTFS members and columns that the jobs use.
MEMBER_COLUMNS = {
    "routes.txt": ("route_id", "route_short_name", "route_long_name", "route_type"),
    "stops.txt": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "trips.txt": ("trip_id", "route_id", "service_id", "direction_id"),
    "stop_times.txt": (
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
    ),
    "calendar.txt": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "calendar_dates.txt": ("service_id", "date", "exception_type"),
}
CALENDAR_FILES = ("calendar.txt", "calendar_dates.txt")

SERVICE_KEY = [*ARCHIVE_KEY, "service_id"]
SCHEDULED_TRIP_KEY = [*ARCHIVE_KEY, "trip_id"]


def unpack(
    archives: DataFrame, *members: str, only: Collection[str] | None = None
) -> DataFrame:
    """Read the given members of every usable archive as strings; ``only`` selects a subset of columns.

    Each reader below unpacks its own members, because rereading the compressed archives is cheaper than
    materializing the extracted rows.
    """
    columns = {
        name: [
            column for column in MEMBER_COLUMNS[name] if only is None or column in only
        ]
        for name in members
    }
    return read_members(archives, columns)


def stop_times(archives: DataFrame) -> DataFrame:
    """Every line of stop_times.txt, with times as seconds after the service day's midnight."""
    sequence = F.col("stop_sequence")
    return unpack(archives, "stop_times.txt").select(
        *ARCHIVE_KEY,
        "row_no",
        "trip_id",
        "stop_id",
        F.when(sequence.rlike(r"\A[0-9]{1,9}\z"), sequence.try_cast("int")).alias(
            "stop_sequence"
        ),
        parse_gtfs_time(F.col("arrival_time")).alias("arrival_seconds"),
        parse_gtfs_time(F.col("departure_time")).alias("departure_seconds"),
    )


def stops(archives: DataFrame) -> DataFrame:
    """Read stops.txt, keeping the first row per stop ID. Both coordinates are null if either is invalid."""
    latitude = parse_decimal(F.col("stop_lat"))
    longitude = parse_decimal(F.col("stop_lon"))
    has_valid_coords = latitude.between(-90, 90) & longitude.between(-180, 180)
    return _read_deduplicated_member(archives, "stops.txt", "stop_id").withColumns(
        {
            "stop_lat": F.when(has_valid_coords, latitude),
            "stop_lon": F.when(has_valid_coords, longitude),
        }
    )


def read_routes(archives: DataFrame) -> DataFrame:
    """Read routes.txt, keeping the first row per route ID."""
    return _read_deduplicated_member(archives, "routes.txt", "route_id")


def read_declared_trips(archives: DataFrame) -> DataFrame:
    """Read trips.txt, keeping the first row per trip ID."""
    direction = F.col("direction_id")
    return _read_deduplicated_member(archives, "trips.txt", "trip_id").withColumn(
        "direction_id", F.when(direction == "0", 0).when(direction == "1", 1)
    )


def trips(archives: DataFrame) -> DataFrame:
    """Return the declared trips with their stop time count and their start and end times in seconds."""
    time_columns = ("arrival_seconds", "departure_seconds")
    trip_stats = (
        stop_times(archives)
        .groupBy(*SCHEDULED_TRIP_KEY)
        .agg(
            F.count("*").alias("stop_times"),
            F.min(F.least(*time_columns)).alias("start_seconds"),
            F.max(F.greatest(*time_columns)).alias("end_seconds"),
        )
    )
    return (
        read_declared_trips(archives)
        .join(never_broadcast(trip_stats), SCHEDULED_TRIP_KEY, "left")
        .fillna(0, ["stop_times"])
    )


def expand_service_days(
    archives: DataFrame, date_filter: DataFrame | None = None
) -> DataFrame:
    """Return the dates on which each service runs: its weekly pattern plus added dates, minus removed dates.

    ``date_filter`` limits the result to its ``agency``, ``gtfs_file`` and ``service_date`` rows, and avoids
    expanding multi-year calendars beyond the requested date range.
    """
    is_weekly = F.col("member") == "calendar.txt"
    exception_type = F.col("exception_type")
    calendar_rows = unpack(archives, *CALENDAR_FILES)
    rules = calendar_rows.filter(
        F.col("service_id").isNotNull() & (is_weekly | exception_type.isin("1", "2"))
    ).select(
        *SERVICE_KEY,
        parse_compact_date(F.coalesce("start_date", "date")).alias("first_date"),
        parse_compact_date(F.coalesce("end_date", "date")).alias("last_date"),
        F.array(*(~is_weekly | (F.col(day) == "1") for day in WEEKDAYS)).alias(
            "weekdays"
        ),
        exception_type.eqNullSafe("2").alias("removes"),
    )
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    if date_filter is not None:
        date_ranges = date_filter.groupBy(*ARCHIVE_KEY).agg(
            F.min("service_date").alias("wanted_from"),
            F.max("service_date").alias("wanted_to"),
        )
        rules = rules.filter(first_date <= last_date).join(date_ranges, ARCHIVE_KEY)
        first_date = F.greatest(first_date, "wanted_from")
        last_date = F.least(last_date, "wanted_to")
    service_days = (
        with_each_day(rules, first_date, last_date, "service_date", *SERVICE_KEY)
        .filter(F.col("weekdays")[F.weekday("service_date")])
        .groupBy(*SERVICE_KEY, DATE_BUCKET, "service_date")
        .agg(F.bool_or("removes").alias("removed"))
        .filter(~F.col("removed"))
    )
    if date_filter is not None:
        service_days = service_days.join(
            never_broadcast(date_filter), [*ARCHIVE_KEY, "service_date"], "semi"
        )
    return service_days.select(*SERVICE_KEY, "service_date")


def _read_deduplicated_member(
    archives: DataFrame, member: str, id_column: str
) -> DataFrame:
    rows_with_id = unpack(archives, member).filter(F.col(id_column).isNotNull())
    return first_per_key(rows_with_id, [*ARCHIVE_KEY, id_column], ["row_no"]).drop(
        "member", "row_no"
    )
