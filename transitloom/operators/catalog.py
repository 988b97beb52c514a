"""Catalog of schedule archives with their publication dates and service date ranges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.dates import date_in_name
from transitloom.sources.archive_folder import file_checksum
from transitloom.sources.zip_members import (
    get_body_column,
    find_corruption,
    repartition_archives,
    summarise_archives,
)
from transitloom.workspace import stage_lookup

ARCHIVE_KEY = ["agency", "gtfs_file"]
VERSION_COLUMNS = [*ARCHIVE_KEY, "gtfs_file_date", "begin_date", "end_date"]


def identify_archives(files: DataFrame, hidden: bool = False) -> DataFrame:
    """Filter to ``*.zip`` files and derive ``agency``, ``gtfs_file`` and ``gtfs_file_date`` from the path.

    Dotfiles are included only if ``hidden`` is true.
    """
    file_name = F.substring_index("path", "/", -1)
    return files.filter(
        file_name.endswith(".zip") & (F.lit(hidden) | ~file_name.startswith("."))
    ).withColumns(
        {
            "agency": F.split_part("path", F.lit("/"), F.lit(-2)),
            "gtfs_file": file_name,
            "gtfs_file_date": date_in_name(file_name),
        }
    )


def select_archives(archives: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the key and body of the archives in ``selected_keys``, so that no others are opened."""
    return archives.select(*ARCHIVE_KEY, get_body_column(archives)).join(
        selected_keys.select(*ARCHIVE_KEY), ARCHIVE_KEY, "semi"
    )


def with_checksum(archives: DataFrame) -> DataFrame:
    """Add each archive's SHA-256 checksum, and its size in bytes if the content is inline."""
    if get_body_column(archives) == "uri":
        return repartition_archives(archives).withColumn("sha256", file_checksum("uri"))
    return archives.withColumns(
        {
            "size_bytes": F.octet_length("content").cast("long"),
            "sha256": F.sha2("content", 256),
        }
    )


def build_catalog(
    archives: DataFrame, parse_file_date: Callable[[Column], Column] = date_in_name
) -> DataFrame:
    """Return one row per archive with its service date range and status: 'ok', 'unreadable' or 'no_dates'."""
    publish_date = parse_file_date(F.col("gtfs_file")).alias("gtfs_file_date")
    return summarise_archives(
        archives.select(*ARCHIVE_KEY, publish_date, get_body_column(archives))
    )


def usable_versions(catalog: DataFrame) -> DataFrame:
    """Return the archives with status 'ok', which are eligible for a version timeline."""
    return catalog.filter(F.col("status") == "ok").select(*VERSION_COLUMNS)


def rejected_archives(catalog: DataFrame) -> DataFrame:
    """Return the unusable archives, with the rejection reason in ``status``."""
    return catalog.filter(F.col("status") != "ok").select(
        *ARCHIVE_KEY, "gtfs_file_date", "status"
    )


def skipped_archives(archives: DataFrame, *members: str) -> DataFrame:
    """Return `rejected_archives` plus a row with ``member`` and ``reason`` for each of ``members`` that is corrupt."""
    publish_date = date_in_name(F.col("gtfs_file")).alias("gtfs_file_date")
    return find_corruption(
        archives.select(*ARCHIVE_KEY, publish_date, get_body_column(archives)), members
    )


def publication_report(catalog: DataFrame) -> DataFrame:
    """Summarise each agency's version counts, lead time, longest publication gap and last covered date."""
    is_usable = F.col("status") == "ok"
    publish_date = F.col("gtfs_file_date")
    totals = catalog.groupBy("agency").agg(
        F.count_if(is_usable).alias("versions"),
        F.count_if(~is_usable).alias("rejected"),
        F.count_if(is_usable & publish_date.isNull()).alias("undated"),
        F.count_if(publish_date > F.col("begin_date")).alias("late"),
        F.median(F.datediff("begin_date", publish_date)).alias("median_lead_days"),
        F.max("end_date").alias("covered_until"),
    )
    # Deduplicate so each window partition has one row per publication date, however many files an agency has.
    distinct_dates = (
        catalog.filter(is_usable & publish_date.isNotNull())
        .select("agency", publish_date)
        .distinct()
    )
    gap_days = F.datediff(
        publish_date,
        F.lag(publish_date).over(Window.partitionBy("agency").orderBy(publish_date)),
    )
    gaps_by_agency = distinct_dates.withColumn("silence", gap_days).groupBy("agency")
    max_gaps = gaps_by_agency.agg(F.max("silence").alias("longest_silence_days"))
    return totals.join(max_gaps, "agency", "left").select(
        *totals.drop("covered_until").columns, "longest_silence_days", "covered_until"
    )


def content_fingerprints(archives: DataFrame) -> DataFrame:
    """Return the usable versions with a checksum of the whole file and a digest of its ZIP members."""
    files = with_checksum(archives).select(
        *ARCHIVE_KEY, "gtfs_file_date", "sha256", get_body_column(archives)
    )
    return (
        summarise_archives(files, digest=True)
        .filter(F.col("status") == "ok")
        .drop("status")
    )


def republished_versions(fingerprints: DataFrame) -> DataFrame:
    """Map each version to the agency's earliest one with identical members, and classify the type of duplicate."""
    publish_date = F.col("gtfs_file_date")
    sort_key = F.struct(
        publish_date.isNull(),
        publish_date,
        "begin_date",
        "end_date",
        "gtfs_file",
        "sha256",
    )
    content_key = ["agency", "members_digest"]
    originals = fingerprints.groupBy(*content_key).agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )
    kind = (
        F.when(F.col("gtfs_file") == F.col("original.gtfs_file"), "original")
        .when(F.col("sha256") == F.col("original.sha256"), "byte_copy")
        .otherwise("repacked")
    )
    return fingerprints.join(stage_lookup(originals), content_key).select(
        *ARCHIVE_KEY,
        F.col("original.gtfs_file").alias("original_file"),
        "copies",
        kind.alias("kind")
    )
