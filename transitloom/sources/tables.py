"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transitloom import storage

SCHEMAS = {
    "apc_records": """
        record_id BIGINT, agency STRING, transit_date DATE, year INT, month INT, day INT,
        route_id STRING, trip_id STRING, direction_id INT, stop_sequence INT, stop_id STRING,
        vehicle_id BIGINT, vehicle_capacity INT, overload_id INT, disrupted BOOLEAN, remark STRING,
        scheduled_time TIMESTAMP_NTZ, arrival_time TIMESTAMP_NTZ, departure_time TIMESTAMP_NTZ,
        boardings INT, alightings INT, received_at TIMESTAMP_NTZ
    """,
    "feed_archives": "path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "feed_registry": "company STRING, base_url STRING, listing_url STRING",
    "download_requests": "request_id BIGINT, company STRING, start_date DATE, end_date DATE",
    "listing_pages": "fetch_id BIGINT, agency STRING, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "agency_pages": "fetch_id BIGINT, agency STRING, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "download_responses": """
        fetch_id BIGINT, download_url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, content BINARY
    """,
    "weather_requests": """
        request_id BIGINT, station STRING, country_code STRING, number INT,
        start_date DATE, end_date DATE, timezone STRING
    """,
    "weather_payloads": """
        fetch_id BIGINT, location_key STRING, month_start DATE, fetched_at TIMESTAMP_NTZ, body STRING
    """,
    "weather_stations": "location_key STRING, timezone STRING, latitude DOUBLE, longitude DOUBLE",
    "agency_directory": "agency STRING, agency_name STRING, location_key STRING",
    "route_shapes": """
        shape_id BIGINT, agency STRING, route_id STRING, direction_id INT, valid_from DATE,
        points ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>
    """,
}


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def has_table(spark: SparkSession, tables_dir: str, table_name: str) -> bool:
    """Return whether the table exists in ``tables_dir``."""
    return storage.exists(spark, f"{tables_dir}/{table_name}.parquet")


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str, batch_bytes: int = 2**38
) -> DataFrame:
    """Stream Parquet files from anywhere under ``landing_dir`` using the named table's schema.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(landing_dir)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)
