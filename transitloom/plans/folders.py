"""Jobs that process zip files in the ``<folder>/<agency>/<name>.zip`` layout used by other schedule tools.

If ``folder`` is omitted, each job initialises one under ``<output>/archives`` from the archive table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import catalog, downloads, timetable
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.plans.archives import load_archives, ensure_archive_folder
from transitloom.plans.downloads import feed_download_plan
from transitloom.plans.timelines import join_file_placements, write_timeline
from transitloom.sources.archive_folder import list_archive_folder
from transitloom.sources.stored_tables import BatchTable
from transitloom.sources.tables import read_table
from transitloom.sources.zip_members import list_members, read_listed_members
from transitloom.streaming.feeds import FolderTimeline
from transitloom.workspace import Output, run_concurrently, stage


def download_into_folder(
    output: Output,
    tables: str,
    folder: str,
    overwrite: bool,
    free_text_dates: bool,
    worded_links: bool,
) -> DataFrame:
    """Save the fetched downloads as files in the folder, and return them with their names and actions.

    Names and actions are logged to ``saved_downloads`` before any file is written, so restarts and reruns reuse them.
    """
    plan = feed_download_plan(
        output.spark, tables, output.folder, free_text_dates, worded_links
    )
    download_log = BatchTable(
        output.spark, output.claim("saved_downloads"), downloads.SAVED_DOWNLOADS_SCHEMA
    )
    responses = read_table(output.spark, tables, "download_responses")
    return downloads.save_downloads_as_files(
        plan, responses, folder, download_log, overwrite
    )


def feed_folder_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folder: str | None = None,
    worded_links: bool = True,
    worded_names: bool = True,
) -> DataFrame:
    """Download into an archive folder in overwrite mode, then rebuild the forward timeline from its contents.

    The folder is the only archive store, so manual additions, changes and deletions are picked up. Other files in it
    are left untouched. With ``worded_links``, a link that ends in a date such as 5-Oct-2023 is saved as 20231005.zip.
    With ``worded_names``, such a date in a file name is used as the publication date. Returns one row per archive,
    with its validity window if it is on the resolved timeline.
    """
    out = Output(spark, output)
    folder = folder or ensure_archive_folder(out, tables)
    saved_downloads = download_into_folder(
        out,
        tables,
        folder,
        overwrite=True,
        free_text_dates=False,
        worded_links=worded_links,
    )
    archives = load_archives(spark, tables, folder)
    timelines, checksums = run_concurrently(
        spark,
        lambda: write_timeline(archives, "forward", out, worded_names=worded_names),
        lambda: stage(catalog.with_checksum(archives).select(*ARCHIVE_KEY, "sha256")),
    )
    placements = join_file_placements(
        timelines, out, "position", "real_begin_date", "real_end_date", "gap"
    )
    files = checksums.join(
        saved_downloads.select(*ARCHIVE_KEY, "action"), ARCHIVE_KEY, "left"
    ).fillna({"action": "kept"})
    return files.select(*ARCHIVE_KEY, "action", "sha256").join(placements, ARCHIVE_KEY)


def feed_folder_unpack(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folder: str | None = None,
    agencies: Sequence[str] = (),
) -> DataFrame:
    """Extract the timetables in an archive folder into ``member_lines`` as text, partitioned by member.

    Archives are never fully loaded into memory, so they can be any size: one task reads the central directory, and
    other tasks fetch and decompress members. ``agencies`` limits the job to those agencies' folders. Returns one row
    per member of every usable archive, with its position and sizes in the zip, plus a ``lines`` count for timetable
    members. Unusable archives and corrupt members are reported in ``rejected_archives``.
    """
    out = Output(spark, output)
    members = timetable.MEMBER_COLUMNS
    archives = catalog.identify_archives(
        list_archive_folder(
            spark, folder or ensure_archive_folder(out, tables), agencies
        )
    )
    zip_entries = stage(list_members(archives))
    lines, _ = run_concurrently(
        spark,
        lambda: out.write(
            "member_lines",
            read_listed_members(zip_entries, members),
            partition_by=["member"],
        ),
        lambda: out.write(
            "rejected_archives", catalog.skipped_archives(archives, *members)
        ),
    )
    with_counts = zip_entries.drop("uri").join(
        lines.groupBy(*ARCHIVE_KEY, "member").count(), [*ARCHIVE_KEY, "member"], "left"
    )
    return with_counts.withColumn(
        "lines", F.when(F.col("member").isin(*members), F.zeroifnull("count"))
    ).drop("count")


def stream_folder_timeline(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Update the stored forward timeline with zip files added to or modified in a folder since the last run."""
    job = FolderTimeline(Output(spark, output))
    job.catch_up(folder or ensure_archive_folder(job.output, tables))
    return job.result()
