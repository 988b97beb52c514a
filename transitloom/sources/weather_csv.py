"""Read and write weather exports as ordered CSV, with one ``export_name=<name>`` partition per export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom import storage
from transitloom.operators.ordering import BySize, Ordering, max_group_rows
from transitloom.partitioning import get_parallelism
from transitloom.sources.folder_names import from_folder_value, to_folder_value
from transitloom.storage import CSV_DIALECT

_SCHEMA = """
    Time STRING, tempf DOUBLE, dewPt STRING, rh STRING, wdir_cardinal STRING, wspd DOUBLE,
    gust STRING, pressure STRING, precip STRING, wx_phrase STRING, export_name STRING
"""

# Lower bound on line size, so only large files need to be scanned to find oversized exports.
_LINE_BYTES = 32


def write_exports(lines: DataFrame, root: str, lines_per_file: int = 1_000_000) -> None:
    """Write the exports using dynamic partition overwrite, leaving exports with other names untouched.

    An export is a single file unless it exceeds ``lines_per_file``. Larger exports are written by several tasks,
    and sorting their files by name gives the original line order.
    """
    parallelism = get_parallelism(lines)
    # File names contain the partition ID, so an export's later chunks are assigned increasing partition IDs.
    chunk_index = F.floor((F.col("position") - 1) / lines_per_file)
    first_partition_id = F.pmod(F.hash("export_name"), F.lit(parallelism))
    partition_id = (
        F.when(chunk_index == 0, first_partition_id)
        .otherwise(parallelism - 1 + F.least(chunk_index, F.lit(parallelism)))
        .cast("int")
    )
    encoded = lines.withColumn(
        "export_name", to_folder_value(lines.sparkSession, root, F.col("export_name"))
    )
    ordered = encoded.repartitionById(
        2 * parallelism, partition_id
    ).sortWithinPartitions("export_name", "position")
    writer = storage.writer(ordered.drop("position")).partitionBy("export_name")
    writer.options(**CSV_DIALECT, emptyValue="", partitionOverwriteMode="dynamic").csv(
        root, mode="overwrite"
    )


def read_exports(
    spark: SparkSession, root: str, export_names: DataFrame | None = None
) -> DataFrame:
    """Read all exports, or only those in ``export_names``. ``position`` is the line number within each export."""
    # Files are never split in multiLine mode, so the IDs increase in line order within each file.
    lines = (
        spark.read.schema(_SCHEMA)
        .options(**CSV_DIALECT, multiLine=True, lineSep="\n")
        .csv(root)
    )
    indexed_lines = lines.select(
        "*", "_metadata.file_name", F.monotonically_increasing_id().alias("line")
    )
    if export_names is not None:
        partition_values = export_names.select(
            to_folder_value(spark, root, F.col("export_name")).alias("export_name")
        )
        indexed_lines = indexed_lines.join(partition_values, "export_name", "semi")
    ordering = Ordering(["export_name"], ["file_name", "line"])
    large_file_lines = lines.filter(
        F.col("_metadata.file_size") > _LINE_BYTES * max_group_rows(spark)
    )
    exports = BySize.of(indexed_lines, ordering.keys, counted=large_file_lines)
    numbered = ordering.apply(
        exports, lambda df: ordering.number(df, "position", start=1)
    )
    export_name = from_folder_value(F.col("export_name")).alias("export_name")
    return numbered.select(
        export_name, F.col("position").cast("int"), *lines.drop("export_name").columns
    )
