"""Extract and profile all weather response fields, including those outside the fixed schema.

Providers add fields and change types without notice, and the fixed schema then silently reads nulls. Storing each
value as a VARIANT exposes data lost to schema drift, and lets any field be read later without reparsing the body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitloom.sources.weather_payloads import (
    MEASURE_FIELDS,
    TEXT_FIELDS,
    with_variant_elements,
)

OBSERVATION_COLUMNS = [
    "fetch_id",
    "pos",
    "location_key",
    "month_start",
    "valid_time_gmt",
]

# Maps each non-numeric VARIANT type to its JSON type.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_variant_observations(payloads: DataFrame) -> DataFrame:
    """Return one row per array element with an integer epoch, with all its ``fields`` as a map from name to VARIANT."""
    elements = with_variant_elements(payloads).select(
        "*", F.posexplode_outer("elements").alias("pos", "fields")
    )
    epoch = _get_field("valid_time_gmt")
    observations = elements.filter(F.schema_of_variant(epoch) == "BIGINT").withColumn(
        "valid_time_gmt", epoch.try_cast("long")
    )
    return observations.select(*OBSERVATION_COLUMNS, "fields")


def extract_typed_fields(observations: DataFrame, schema_ddl: str) -> DataFrame:
    """`open_observations` with one column for each of ``fields``, given as in ``"obs_id STRING, vis DOUBLE"``.

    A field that is absent or cannot be cast to its type is null. Of a name that one element repeats, the last counts.
    """
    schema = StructType.fromDDL(schema_ddl)
    if conflicting_names := [
        name for name in schema.names if name.lower() in OBSERVATION_COLUMNS
    ]:
        raise ValueError(
            f"these fields have the name of a column that identifies an observation: {conflicting_names}"
        )
    return observations.select(
        *OBSERVATION_COLUMNS,
        *(
            _get_field(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
    )


def profile_fields(observations: DataFrame) -> DataFrame:
    """Per station, ``field`` and ``json_type`` of `open_observations`: its ``occurrences`` and first and last month.

    ``status`` says what the fixed schema does with such values. They are 'read', 'ignored' because it lacks the field,
    or 'lost' because it wants a number.
    """
    values = observations.select(
        "location_key", "month_start", F.explode_outer("fields").alias("field", "value")
    )
    profile = values.groupBy(
        "location_key", "field", _json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("occurrences"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
    )
    status = (
        F.when(
            ~F.col("field").isin("valid_time_gmt", *TEXT_FIELDS, *MEASURE_FIELDS),
            "ignored",
        )
        .when(
            F.col("field").isin(*MEASURE_FIELDS)
            & ~F.col("json_type").isin("number", "null"),
            "lost",
        )
        .otherwise("read")
    )
    return profile.withColumn("status", status)


def _get_field(name: str) -> Column:
    return F.try_element_at(
        F.map_values(F.map_filter("fields", lambda key, _: key == name)), F.lit(-1)
    )


def _json_type(value: Column) -> Column:
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))
