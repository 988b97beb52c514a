"""Jobs that catalog and report on the schedule archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from transitloom import storage
from transitloom.operators import catalog
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.sources.archive_folder import list_archive_folder, write_archive_folder
from transitloom.sources.tables import read_table
from transitloom.workspace import Output, stage


def load_archives(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Load archives from ``<folder>/<agency>/*.zip``, or from the archive table if no folder is given."""
    if folder is None:
        return catalog.identify_archives(read_table(spark, tables, "feed_archives"))
    return catalog.identify_archives(list_archive_folder(spark, folder))


def ensure_archive_folder(output: Output, tables: str) -> str:
    """Return ``<output>/archives``, seeding it from the archive table on first use only."""
    folder = output.claim("archives")
    success_marker = output.path("_tables/archives/finished")
    if not storage.exists(output.spark, success_marker):
        write_archive_folder(read_table(output.spark, tables, "feed_archives"), folder)
        storage.make_folder(output.spark, success_marker)
    return folder


def stage_versions(archives: DataFrame) -> DataFrame:
    """Stage the usable versions so that later steps need not reopen an archive to find its date range."""
    return stage(catalog.usable_versions(catalog.build_catalog(archives)))


def feed_archive_scan(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folder: str | None = None,
    agencies: Sequence[str] = (),
) -> DataFrame:
    """List the archives in every agency folder with their publication date, size and checksum.

    Without a ``folder``, the archive table is first written as files under ``<output>/archives``. If
    ``agencies`` is given, only their folders are listed.
    """
    if folder is None:
        folder = Output(spark, output).path("archives")
        write_archive_folder(read_table(spark, tables, "feed_archives"), folder)
    archives = catalog.with_checksum(
        catalog.identify_archives(list_archive_folder(spark, folder, agencies))
    )
    return archives.select(*ARCHIVE_KEY, "gtfs_file_date", "size_bytes", "sha256")


def feed_catalog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Summarize every archive by its first and last service date, and reject unusable ones.

    Writes ``catalog`` and ``rejected_archives``.
    """
    summaries = stage(catalog.build_catalog(load_archives(spark, tables, folder)))
    Output(spark, output).write_all(
        catalog=catalog.usable_versions(summaries),
        rejected_archives=catalog.rejected_archives(summaries),
    )
    return summaries


def feed_publication_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report schedule publication frequency, delay and expiry per agency."""
    return catalog.publication_report(
        stage(catalog.build_catalog(load_archives(spark, tables)))
    )


def feed_unchanged_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Find archives that duplicate an earlier version, either byte for byte or re-zipped."""
    return catalog.republished_versions(
        stage(catalog.content_fingerprints(load_archives(spark, tables)))
    )
