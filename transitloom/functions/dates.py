"""Column expressions for parsing, formatting and filtering calendar dates."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, in calendar order.
MONTHS = "january february march april may june july august september october november december".split()


def date_literal(date: datetime.date) -> Column:
    """Build a date literal from an ISO string, as ``F.lit(date)`` uses Java's legacy calendar and rejects early years."""
    return F.lit(date.isoformat()).cast("date")


def is_in_dates(date: Column, date_strings: Iterable[str]) -> Column:
    """Check whether a date is in ``date_strings``, using a predicate that allows partition and row group pruning."""
    return date.isin([F.lit(date_string).cast("date") for date_string in date_strings])


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from a four-digit year, a month and a day, returning null if the date is invalid."""
    text = F.concat(
        year.cast("string"),
        F.lit("-"),
        month.cast("string"),
        F.lit("-"),
        day.cast("string"),
    )
    return F.when(year.try_cast("int") > 0, text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a strict ``yyyyMMdd`` date, returning null for invalid input."""
    date = try_make_date(text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A[0-9]{8}\z"), date)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def date_in_name(name: Column) -> Column:
    """Parse the first eight consecutive digits of a file name as ``yyyyMMdd``, returning null if absent or invalid."""
    return parse_compact_date(F.regexp_extract(name, "[0-9]{8}", 0))


def any_date_in_name(name: Column) -> Column:
    """Try `date_in_name`, falling back to the first ``yyyy-MM-dd``, ``yyyy_MM_dd`` or ``yyyy.MM.dd`` match if valid."""
    separated = F.regexp_extract(name, r"[0-9]{4}([-_.])[0-9]{2}\1[0-9]{2}", 0)
    return F.coalesce(
        date_in_name(name), parse_iso_date(F.translate(separated, "_.", "--"))
    )


def parse_month_name_date(text: Column) -> Column:
    """Parse dates like ``5-Oct-2023`` or ``october_5 2023``: day and English month in either order, then the year."""
    pattern = r"\A(?:([0-9]{1,2})[-_ ]([A-Za-z]+)|([A-Za-z]+)[-_ ]([0-9]{1,2}))[-_ ]([0-9]{4})\z"
    day, month, year = (
        F.regexp_replace(text, pattern, groups) for groups in ("$1$4", "$2$3", "$5")
    )
    month_numbers = {
        alias: number
        for number, name in enumerate(MONTHS, 1)
        for alias in (name, name[:3])
    }
    month_map = F.str_to_map(
        F.lit(",".join(f"{name}:{number}" for name, number in month_numbers.items()))
    )
    return F.when(
        text.rlike(pattern), try_make_date(year, month_map[F.lower(month)], day)
    )


def publication_date(
    name: Column, separated: bool = False, worded: bool = False
) -> Column:
    """Extract the publication date from a file name using `date_in_name`.

    If ``separated`` is set, fall back to `any_date_in_name`. If ``worded`` is set, finally try
    `parse_month_name_date` on the whole name without its ``.zip`` extension.
    """
    date = any_date_in_name(name) if separated else date_in_name(name)
    return (
        F.coalesce(date, parse_month_name_date(F.regexp_replace(name, r"\.zip\z", "")))
        if worded
        else date
    )


def parse_display_date(text: Column) -> Column:
    """Parse ``5 October 2023``, ``5 Oct 2023``, ``October 5, 2023`` or ``2023-10-05``, ignoring case."""

    def parse_pattern(
        pattern: str, day_group: int, month_group: int, month_names: list[str]
    ) -> Column:
        month_array = F.split(F.lit(" ".join(month_names)), " ")
        month = F.array_position(
            month_array, F.lower(F.regexp_extract(text, pattern, month_group))
        )
        return try_make_date(
            F.regexp_extract(text, pattern, 3),
            month,
            F.regexp_extract(text, pattern, day_group),
        )

    day_first = r"\A([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z"
    month_first = r"\A([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
    return F.coalesce(
        parse_pattern(day_first, 1, 2, MONTHS),
        parse_pattern(day_first, 1, 2, [name[:3] for name in MONTHS]),
        parse_pattern(month_first, 2, 1, MONTHS),
        parse_iso_date(text),
    )


def format_compact_date(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.translate(date.cast("string"), "-", "")


def is_weekend(date: Column) -> Column:
    """Check whether a date falls on a Saturday or Sunday."""
    return F.weekday(date) >= 5


def epoch_week(date: Column) -> Column:
    """Return the whole weeks from 1970-01-01 to a date or wall-clock time, used to partition stored tables."""
    return F.floor(F.unix_date(date.cast("date")) / 7)
