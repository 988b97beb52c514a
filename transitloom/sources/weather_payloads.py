"""Parse monthly weather responses, which are JSON bodies with an ``observations`` array."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.partitioning import repartition_for_parsing

# Observation fields to parse, in addition to the epoch timestamp ``valid_time_gmt``.
TEXT_FIELDS = ("obs_name", "wdir_cardinal", "wx_phrase")
MEASURE_FIELDS = ("temp", "dewPt", "rh", "wspd", "gust", "pressure", "precip_total")

# Measures that are exported as they appear in the response.
VERBATIM_FIELDS = ("dewPt", "rh", "gust", "pressure", "precip_total")

# JSON numbers and strings are indistinguishable when read as text. Where that matters, strings get this prefix.
STRING_MARKER = "'"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_elements(payloads: DataFrame, as_text: bool = False) -> DataFrame:
    """Add ``elements``: each body's observations array parsed with a fixed schema, or null if there is none.

    Numeric fields accept only JSON numbers. A value of the wrong type becomes null without affecting other values.
    With ``as_text``, `VERBATIM_FIELDS` are read as strings, which distinguishes 30 from 30.0 and preserves
    non-numeric values such as "T".
    """
    string_fields = {*TEXT_FIELDS, *(VERBATIM_FIELDS if as_text else ())}
    fields = [
        f"{name}: {'STRING' if name in string_fields else 'DOUBLE'}"
        for name in (*TEXT_FIELDS, *MEASURE_FIELDS)
    ]
    elements = _parse_elements(f"STRUCT<valid_time_gmt: BIGINT, {', '.join(fields)}>")
    parsed = repartition_for_parsing(payloads).select(
        "*", _evaluate_once(elements).alias("elements")
    )
    if not as_text:
        return parsed
    marked_elements = F.when(
        _has_ambiguous_strings(), _with_marked_strings()
    ).otherwise(F.col("elements"))
    return parsed.select(
        *payloads.columns, _evaluate_once(marked_elements).alias("elements")
    )


def with_variant_elements(payloads: DataFrame) -> DataFrame:
    """Add ``elements`` like `with_elements`, but parse each element as a map of field names to VARIANT values.

    A VARIANT cannot hold an object with duplicate keys. Such a value is kept as a string, and the types of the
    element's other values are inferred from their text.
    """

    def parse_via_string_map(element: Column) -> Column:
        string_map = F.from_json(element, "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS)
        return F.transform_values(
            string_map,
            lambda _, text: F.coalesce(F.try_parse_json(text), text.cast("variant")),
        )

    return repartition_for_parsing(payloads).select(
        "*",
        _evaluate_once(
            _parse_elements("MAP<STRING, VARIANT>", parse_via_string_map)
        ).alias("elements"),
    )


def is_complete_json() -> Column:
    """Check whether ``body`` is exactly one JSON document."""
    return _parse_with_sentinel(
        F.col("body"), "STRING", lambda last: last == _end_sentinel()
    ).isNotNull()


def _parse_elements(
    element_type: str, *fallbacks: Callable[[Column], Column]
) -> Column:
    """Parse the observations array in ``body``.

    A single non-object element fails the whole array. Per-element parsing is used only as a fallback.
    """

    def parse_element(element: Column) -> Column:
        return F.coalesce(
            F.from_json(element, element_type, _STRICT_JSON_OPTIONS),
            *(fallback(element) for fallback in fallbacks),
        )

    return F.coalesce(
        _parse_observation_array(element_type),
        F.transform(_parse_observation_array("STRING"), parse_element),
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator, since Spark would inline a projection into every later filter."""
    return F.explode_outer(F.array(expr))


def _has_ambiguous_strings() -> Column:
    """Check whether a string in ``elements`` could be mistaken for zero, scientific notation or a marked string.

    Any other text is exported unchanged. A quoted zero ends in ``0"``, even if its digit is escaped.
    """
    verbatim_text = F.concat_ws(
        "", *(F.col("elements")[name] for name in VERBATIM_FIELDS)
    )
    return F.col("body").contains('0"') | verbatim_text.rlike(f"[E{STRING_MARKER}]")


def _with_marked_strings() -> Column:
    """Return ``elements`` with `STRING_MARKER` prepended to the JSON strings in `VERBATIM_FIELDS`.

    A second parse as VARIANT supplies the types. Its values are not used, because VARIANT would lose -0.0.
    """

    def mark_field(name: str, element: Column, variants: Column) -> Column:
        if name not in VERBATIM_FIELDS:
            return element[name]
        is_string = F.schema_of_variant(variants[name]) == "STRING"
        return F.when(
            is_string, F.concat(F.lit(STRING_MARKER), element[name])
        ).otherwise(element[name])

    def mark_element(element: Column, variants: Column) -> Column:
        field_names = ("valid_time_gmt", *TEXT_FIELDS, *MEASURE_FIELDS)
        return F.struct(
            *(mark_field(name, element, variants).alias(name) for name in field_names)
        )

    fields = ", ".join(f"{name}: VARIANT" for name in VERBATIM_FIELDS)
    return F.zip_with("elements", _parse_elements(f"STRUCT<{fields}>"), mark_element)


def _parse_observation_array(element_type: str) -> Column:
    document_type = f"STRUCT<observations: ARRAY<{element_type}>, end_of_body: BIGINT>"
    documents = _parse_with_sentinel(
        F.col("body"),
        document_type,
        lambda last: last["end_of_body"] == F.octet_length("body"),
    )
    return F.get(documents, 0)["observations"]


def _end_sentinel() -> Column:
    return F.concat(
        F.lit('{"end_of_body":'), F.octet_length("body").cast("string"), F.lit("}")
    )


def _parse_with_sentinel(
    body: Column, document_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse ``[body, sentinel]`` as a two-element JSON array, or return null if the sentinel is not reached.

    Spark ignores trailing content after a JSON document, so only reaching the sentinel proves there is none.
    """
    json_text = F.concat(F.lit("["), body, F.lit(","), _end_sentinel(), F.lit("]"))
    parsed = F.array(
        F.from_json(json_text, f"ARRAY<{document_type}>", _STRICT_JSON_OPTIONS)
    )
    return F.get(
        F.filter(
            parsed,
            lambda documents: (F.size(documents) == 2)
            & is_sentinel(F.get(documents, 1)),
        ),
        0,
    )
