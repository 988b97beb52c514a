"""Column expressions for wall-clock times, epoch seconds and time zones.

Wall-clock values are ``TIMESTAMP_NTZ``. Built-ins such as ``date_trunc``, ``date_format`` and
``timestampdiff`` convert them through the session time zone, which shifts times that fall in a
daylight saving gap, so this module uses interval arithmetic instead.
"""

import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400

# Epoch seconds of 0001-01-02 and 9999-12-31. Within this range, the year fits four digits in every time zone.
EPOCH_SECONDS_RANGE = (-62_135_510_400, 253_402_214_400)

# IANA aliases missing from Java's available zone IDs. Spark resolves all of them except ROC.
UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST", "ROC")


def midnight(date: datetime.date) -> Column:
    """Return the start of the given date as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(date.isoformat()).cast("timestamp_ntz")


def _origin() -> Column:
    return midnight(datetime.date(1970, 1, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a wall-clock time to seconds since 1970-01-01 00:00, without time zone conversion."""
    return seconds_between(_origin(), timestamp)


def from_wall_clock_seconds(seconds: Column) -> Column:
    """Invert `to_wall_clock_seconds`, returning null for values outside `EPOCH_SECONDS_RANGE`."""
    return F.when(
        seconds.between(*EPOCH_SECONDS_RANGE),
        _origin() + F.expr("INTERVAL 1 SECOND") * seconds,
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a wall-clock time to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 HOUR"
    ) * F.hour(timestamp)


def epoch_to_local_time(epoch_seconds: Column, zone: Column) -> Column:
    """Convert epoch seconds to wall-clock time in the given IANA time zone."""
    normalized_zone = F.when(zone == "ROC", "Asia/Taipei").otherwise(zone)
    return F.convert_timezone(
        F.lit("UTC"), normalized_zone, from_wall_clock_seconds(epoch_seconds)
    )


def format_with_offset(timestamp: Column, offset_minutes: Column) -> Column:
    """Write a local time with its offset, as in ``2019-01-31 18:00:00-06:00``."""
    abs_offset = F.abs(offset_minutes)
    return F.concat(
        timestamp.cast("string"),
        F.when(offset_minutes < 0, "-").otherwise("+"),
        F.lpad(F.floor(abs_offset / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((abs_offset % 60).cast("string"), 2, "0"),
    )


def is_zone_name(spark: SparkSession, text: Column) -> Column:
    """Check whether the text exactly matches an IANA zone name or alias, as opposed to an offset or abbreviation."""
    java_zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_names = sorted(
        {name for name in java_zone_ids if not name.startswith("SystemV/")}.union(
            UNLISTED_ZONES
        )
    )
    return F.array_contains(F.split(F.lit(" ".join(zone_names)), " "), text)


def parse_gtfs_time(text: Column) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` into seconds since midnight of the service day. Hours may exceed 23."""
    is_valid = text.rlike(r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z")
    hhmmss = F.when(is_valid, F.replace(text, F.lit(":")).try_cast("int"))
    return (
        (hhmmss / 10_000).cast("int") * HOUR
        + (hhmmss / 100).cast("int") % 100 * 60
        + hhmmss % 100
    )
