"""Column expressions for parsing and formatting numbers in dirty text, and for null-safe sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept NaN, Infinity, hexadecimal and type suffixes such as 5d.
_DECIMAL = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Magnitudes in [0.0001, 1e16) are formatted without an exponent.
_PLAIN_EXPONENTS = (-4, 15)


def parse_decimal(text: Column) -> Column:
    """Parse a number in decimal notation as a double, returning null for any other input."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_shortest_notation(text: Column) -> Column:
    """Reformat a numeric string from Spark's JSON reader, e.g. ``1.0E-4`` as 0.0001 and ``1.0E-5`` as 1e-05."""
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.to_char(
        text.try_cast("decimal(38, 22)"), F.lit(f"MI{'9' * 15}0.{'0' * 22}")
    )
    mantissa = F.regexp_replace(text, r"(\.0)?E.*", "")
    return (
        F.when(~text.contains("E") | exponent.isNull(), text)
        .when(
            exponent.between(*_PLAIN_EXPONENTS),
            F.regexp_replace(padded, r" |(?<!\.)0+\z", ""),
        )
        .when(text.isNotNull(), F.format_string("%se%+03d", mantissa, exponent))
    )


def total(column: Column | str) -> Column:
    """Sum a column, ignoring nulls and returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
