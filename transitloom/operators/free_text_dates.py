"""Parse link text dates that the four fixed formats miss: other languages, other field orders, and relative dates."""

import functools
import itertools
import string
import unicodedata
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions.dates import (
    parse_compact_date,
    try_make_date,
    parse_display_date,
)
from transitloom.operators.listings import LINK_KEY, classify_links, link_anchors

# Languages whose month and weekday names come from Java's locale data. Earlier ones take precedence on conflict.
LANGUAGES = "en fr de es it pt nl sv da nb fi pl cs sk hu ro tr el ru uk bg id ar he fa hi".split()

# In these languages, month names also match without accents or by any unambiguous prefix of three or more letters.
ABBREVIATING_LANGUAGES = LANGUAGES[:4]

# The German abbreviation of March and a Spanish spelling of September, which prefix matching does not cover.
EXTRA_MONTH_NAMES = {"mrz": 3, "setiembre": 9}

# Code points of the Arabic, Persian, Devanagari and full-width digit zero.
UNICODE_ZERO_CODE_POINTS = (0x0660, 0x06F0, 0x0966, 0xFF10)

# Relative day patterns in English, French, German and Spanish, keyed by days before the fetch date.
DAYS_BACK = {
    0: "today|aujourd.hui|heute|hoy",
    1: "yesterday|hier|gestern|ayer",
    2: "(?:the )?day before yesterday|avant.hier|vorgestern|anteayer",
}

# Unit patterns for phrases like "3 weeks ago" in the same languages, keyed by duration as (months, days).
UNITS = {
    (0, 1): "days?|jours?|tag(?:en)?|d[ií]as?",
    (0, 7): "weeks?|semaines?|wochen?|semanas?",
    (1, 0): "months?|mois|monat(?:en)?|mes(?:es)?",
    (12, 0): "years?|ans?|jahr(?:en)?|años?",
}
AGO_PREFIX_PATTERN = "il y a|vor|hace"
ONE_PATTERN = "an?|one|une?|una|eine[mr]"

# Words that may precede a date, besides weekdays. Any other leading word marks the text as a name or a sentence.
LEAD_WORDS = "the on le den am el".split()

# Two-digit years resolve to the 100-year window starting at this year.
TWO_DIGIT_YEAR_START = 1969

_DAY = r"([0-9]{1,2})(?:st|nd|rd|th|er|re|ème|e|\.?[º°o])?"
_MONTH = r"([\p{L}\p{M}]+)"
_YEAR = r"(?:del? )?'?([0-9]{4}|[0-9]{2})"
_SEPARATOR = "[-/., ]"

# Full-match patterns for dates with a month name, mapped to their (year, month, day) capture groups.
_NAMED_MONTH = {
    rf"\A{_DAY}{_SEPARATOR}+(?:of |de )?{_MONTH}{_SEPARATOR}*{_YEAR}\z": (3, 2, 1),
    rf"\A([0-9]{{1,2}}){_MONTH}{_SEPARATOR}*{_YEAR}\z": (3, 2, 1),
    rf"\A{_MONTH}{_SEPARATOR}*(?:the )?{_DAY}{_SEPARATOR}+{_YEAR}\z": (3, 1, 2),
    rf"\A([0-9]{{4}}){_SEPARATOR}+{_MONTH}{_SEPARATOR}+{_DAY}\z": (1, 2, 3),
}
_YEAR_FIRST = r"\A([0-9]{4}) ?[-/.年년] ?([0-9]{1,2}) ?[-/.月월] ?([0-9]{1,2})[日일]?\z"
_YEAR_LAST = r"\A([0-9]{1,2}) ?[-/.] ?([0-9]{1,2}) ?[-/.] ?([0-9]{4}|[0-9]{2})\z"
_COMPACT = r"\A(?:19|20)[0-9]{6}\z"
_ANY_DATE = "|".join([_YEAR_LAST, _YEAR_FIRST, _COMPACT, *_NAMED_MONTH])
_LEAD_WORD = r"\A([\p{L}\p{M}-]+)[.,:]* (?:(?:the|on|le|den) )?(.*)"
_TIME_OF_DAY = r"(?:t|,? (?:(?:at|à|um|a las) )?)[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?(?: ?(?:[ap]m|uhr|utc|gmt|z))?"
_DATE_SUFFIX = rf"(?: [гrр])?\.?(?:{_TIME_OF_DAY})?\z"


def free_text_date_links(anchors: DataFrame) -> DataFrame:
    """Return the download links whose entire text is a date in a format other than the four fixed ones.

    Numeric dates are parsed year-first if they start with four digits, otherwise month-first with a day-first
    fallback. Relative dates are resolved against ``fetched_at``. Text that only contains a date, or that describes a
    period such as "last 30 days", does not match.
    """
    spark, text = anchors.sparkSession, F.col("words")
    links = link_anchors(anchors).filter(
        ~F.col("is_page") & parse_display_date(F.col("text")).isNull()
    )
    date = F.coalesce(
        _parse_year_first(text),
        _parse_year_last(text),
        _parse_named_month(text, _month_numbers(spark)),
        _parse_relative_date(text, F.col("fetched_at").cast("date")),
    )
    normalized = links.withColumn("words", _normalize_text(F.col("text"))).withColumn(
        "words", _strip_lead_word(spark, text)
    )
    # The generator blocks predicate pushdown, which would duplicate all the parsing expressions in the filter.
    link_date = F.explode_outer(F.array(date)).alias("link_date")
    return normalized.select(
        "url", "pos", "agency", "text", link_date, "link_url"
    ).filter(F.col("link_date").isNotNull())


def classify_links_with_free_text_dates(anchors: DataFrame) -> DataFrame:
    """Apply `classify_links` and append all `free_text_date_links` as additional downloads."""
    columns = ["url", "pos", "agency", "kind", *LINK_KEY]
    downloads = free_text_date_links(anchors).withColumn("kind", F.lit("download"))
    return classify_links(anchors).select(*columns).union(downloads.select(*columns))


def _normalize_text(text: Column) -> Column:
    unicode_digits = "".join(
        chr(zero + digit) for zero in UNICODE_ZERO_CODE_POINTS for digit in range(10)
    )
    normalized = F.translate(
        F.lower(text), unicode_digits, string.digits * len(UNICODE_ZERO_CODE_POINTS)
    )
    return F.regexp_replace(
        F.trim(F.regexp_replace(normalized, r"(?U)\s+", " ")), _DATE_SUFFIX, ""
    )


def _strip_lead_word(spark: SparkSession, text: Column) -> Column:
    """Strip a leading weekday or article only if a full date follows, since a short weekday can look like a month."""
    word, rest = (F.regexp_extract(text, _LEAD_WORD, group) for group in (1, 2))
    is_weekday = _weekday_numbers(spark)[word].isNotNull()
    return F.when(
        rest.rlike(_ANY_DATE) & (word.isin(LEAD_WORDS) | is_weekday), rest
    ).otherwise(text)


def _full_year(digits: Column) -> Column:
    year = TWO_DIGIT_YEAR_START + F.pmod(
        digits.try_cast("int") - TWO_DIGIT_YEAR_START, F.lit(100)
    )
    return F.when(F.length(digits) == 2, year.cast("string")).otherwise(digits)


def _parse_year_last(text: Column) -> Column:
    first, second, year = (
        F.regexp_extract(text, _YEAR_LAST, group) for group in (1, 2, 3)
    )
    return F.coalesce(
        try_make_date(_full_year(year), first, second),
        try_make_date(_full_year(year), second, first),
    )


def _parse_year_first(text: Column) -> Column:
    delimited_date = try_make_date(
        *(F.regexp_extract(text, _YEAR_FIRST, group) for group in (1, 2, 3))
    )
    return F.coalesce(
        delimited_date, parse_compact_date(F.regexp_extract(text, _COMPACT, 0))
    )


def _parse_named_month(text: Column, month_numbers: Column) -> Column:
    def parse_pattern(pattern: str, groups: tuple[int, ...]) -> Column:
        year, month, day = (F.regexp_extract(text, pattern, group) for group in groups)
        return F.when(
            text.rlike(pattern),
            try_make_date(_full_year(year), month_numbers[month], day),
        )

    return F.coalesce(*itertools.starmap(parse_pattern, _NAMED_MONTH.items()))


def _parse_relative_date(text: Column, today: Column) -> Column:
    def parse_time_ago(unit: tuple[int, int], unit_pattern: str) -> Column:
        duration = rf"([0-9]{{1,6}}|{ONE_PATTERN}) (?:{unit_pattern})"
        pattern = rf"\A(?:(?:{AGO_PREFIX_PATTERN}) {duration}|{duration} ago)\z"
        amount = F.coalesce(
            F.regexp_replace(text, pattern, "$1$2").try_cast("int"), F.lit(1)
        )
        date = F.date_sub(F.add_months(today, -amount * unit[0]), amount * unit[1])
        return F.when(text.rlike(pattern), F.when(F.year(date) > 0, date))

    named_days = (
        F.when(text.rlike(rf"\A(?:{words})\z"), F.date_sub(today, days))
        for days, words in DAYS_BACK.items()
    )
    return F.coalesce(*named_days, *itertools.starmap(parse_time_ago, UNITS.items()))


@functools.lru_cache(maxsize=1)
def _month_numbers(spark: SparkSession) -> Column:
    months_by_prefix = defaultdict(set)
    for name, number in _calendar_names(
        spark, ABBREVIATING_LANGUAGES, "getMonths"
    ).items():
        for variant in (
            name,
            unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode(),
        ):
            for length in range(3, len(variant) + 1):
                months_by_prefix[variant[:length]].add(number)
    abbreviations = {
        name: min(numbers)
        for name, numbers in months_by_prefix.items()
        if len(numbers) == 1
    }
    return _as_map(
        abbreviations
        | _calendar_names(spark, LANGUAGES, "getMonths", "getShortMonths")
        | EXTRA_MONTH_NAMES
    )


@functools.lru_cache(maxsize=1)
def _weekday_numbers(spark: SparkSession) -> Column:
    return _as_map(_calendar_names(spark, LANGUAGES, "getWeekdays", "getShortWeekdays"))


def _calendar_names(
    spark: SparkSession, languages: list[str], *getters: str
) -> dict[str, int]:
    """Map the lowercased month or weekday names from Java's ``DateFormatSymbols`` getters to 1-based positions."""
    java = spark._jvm.java
    locale_class = java.util.Locale
    symbols_class = java.text.DateFormatSymbols
    numbers: dict[str, int] = {}
    for symbols in (symbols_class(locale_class(language)) for language in languages):
        for names in (getattr(symbols, getter)() for getter in getters):
            numbers = {
                name.lower().rstrip("."): number
                for number, name in enumerate(names, 1)
                if name
            } | numbers
    return numbers


def _as_map(numbers: dict[str, int]) -> Column:
    return F.str_to_map(
        F.lit(",".join(f"{name}:{number}" for name, number in numbers.items()))
    )
