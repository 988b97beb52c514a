"""Jobs that plan archive downloads and merge the response bodies into the archive store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import catalog, downloads, listings
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.plans.archives import load_archives
from transitloom.plans.listings import (
    listing_anchors,
    listing_links,
    load_free_text_date_links,
)
from transitloom.plans.timelines import join_file_placements, write_timeline
from transitloom.sources.archive_folder import list_archive_folder, write_archive_folder
from transitloom.sources.archive_store import ArchiveStore
from transitloom.sources.tables import read_table
from transitloom.sources.timeline_store import TimelineStore
from transitloom.sources.zip_members import summarise_archives
from transitloom.workspace import Output, run_concurrently, stage, stage_lookup

_STORE_REPORT_COLUMNS = [*ARCHIVE_KEY, "action", "link_url", "size_bytes", "sha256"]


def load_resolved_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Load the download requests and resolve each one's listing and agency."""
    return downloads.resolve_requests(
        read_table(spark, tables, "download_requests"),
        read_table(spark, tables, "feed_registry"),
    )


def load_download_plan(
    spark: SparkSession,
    tables: str,
    free_text_dates: bool = False,
    worded_links: bool = False,
) -> DataFrame:
    """Return the archives to fetch for the download requests."""
    return downloads.plan_downloads(
        read_table(spark, tables, "download_requests"),
        read_table(spark, tables, "feed_registry"),
        stage(
            load_free_text_date_links(spark, tables)
            if free_text_dates
            else listing_links(spark, tables)
        ),
        worded_links,
    )


def feed_download_plan(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    free_text_dates: bool = False,
    worded_links: bool = False,
) -> DataFrame:
    """Determine the distinct archives to fetch and their file names.

    Writes ``download_plan``, and ``rejected_download_requests`` for unknown companies. With ``free_text_dates``,
    link text may be a free-form date as well as one of the four fixed formats. With ``worded_links``,
    a link that ends in a date such as 5-Oct-2023 is saved as 20231005.zip.
    """
    rejected_requests = downloads.rejected_requests(
        read_table(spark, tables, "download_requests"),
        read_table(spark, tables, "feed_registry"),
    )
    out = Output(spark, output)
    plan, _ = run_concurrently(
        spark,
        lambda: out.write(
            "download_plan",
            load_download_plan(spark, tables, free_text_dates, worded_links),
        ),
        lambda: out.write("rejected_download_requests", rejected_requests),
    )
    return plan


def download_into_store(
    output: Output,
    tables: str,
    overwrite: bool,
    free_text_dates: bool = False,
    worded_links: bool = False,
) -> ArchiveStore:
    """Merge the saved archives and fetched downloads into ``archive_store``.

    Downloads already in the store are skipped, so an interrupted run can be restarted.
    """
    spark = output.spark
    store = ArchiveStore(spark, output.path("archive_store"))
    plan, _ = run_concurrently(
        spark,
        lambda: feed_download_plan(
            spark, tables, output.folder, free_text_dates, worded_links
        ),
        lambda: store.adopt(load_archives(spark, tables)),
    )
    downloads.save_downloads(
        plan, read_table(spark, tables, "download_responses"), store, overwrite
    )
    return store


def feed_download_overwrite(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the download job, overwriting stored files with the same name."""
    return (
        download_into_store(Output(spark, output), tables, overwrite=True)
        .index()
        .select(*_STORE_REPORT_COLUMNS)
    )


def feed_download_keep_existing(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the download job, saving each download under an unused name to preserve existing files."""
    return (
        download_into_store(Output(spark, output), tables, overwrite=False)
        .index()
        .select(*_STORE_REPORT_COLUMNS)
    )


def feed_archive_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Download in overwrite mode, then export the entire store as ``archive_export/<agency>/<name>.zip``.

    Reads back every file and returns its checksum and catalog row, including empty bodies and error pages.
    """
    out = Output(spark, output)
    stored_archives = download_into_store(out, tables, overwrite=True).archives()
    folder = out.claim("archive_export")
    write_archive_folder(
        stored_archives.select(F.concat_ws("/", *ARCHIVE_KEY).alias("path"), "content"),
        folder,
    )
    files = catalog.identify_archives(list_archive_folder(spark, folder), hidden=True)
    file_metadata = catalog.with_checksum(files).select(
        *ARCHIVE_KEY, "size_bytes", "sha256", "gtfs_file_date", "uri"
    )
    return summarise_archives(file_metadata)


def feed_catch_up(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    overwrite: bool = False,
    policy: str = "backward",
) -> DataFrame:
    """Download versions, including those the fixed date formats miss, and build the timeline from all stored files.

    Link text may be a free-form date, and dates in file names may be separated by dashes, underscores or dots.
    ``free_text`` flags downloads missing from the default plan. ``position`` and ``real_end_date`` are
    null for files that are not on the resolved timeline.
    """
    out = Output(spark, output)
    store, default_plan = run_concurrently(
        spark,
        lambda: download_into_store(out, tables, overwrite, free_text_dates=True),
        lambda: stage_lookup(
            load_download_plan(spark, tables).select(
                *downloads.DOWNLOAD_KEY, F.lit(True).alias("ordinary")
            )
        ),
    )
    timelines = write_timeline(store.archives(), policy, out, more_name_dates=True)
    is_free_text = (F.col("link_url").isNotNull() & F.col("ordinary").isNull()).alias(
        "free_text"
    )
    return (
        store.index()
        .join(
            join_file_placements(timelines, out, "position", "real_end_date"),
            ARCHIVE_KEY,
        )
        .join(default_plan, downloads.DOWNLOAD_KEY, "left")
        .select(
            *ARCHIVE_KEY,
            "action",
            "link_url",
            is_free_text,
            "gtfs_file_date",
            "status",
            "position",
            "real_end_date"
        )
    )


def download_request_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the outcome of each download request: its agency, pages read or missing, and archives found."""
    anchors = stage(listing_anchors(spark, tables))
    links = stage(listings.classify_links(anchors))
    return downloads.request_report(
        load_resolved_requests(spark, tables), anchors, links
    )


def feed_download_failures(spark: SparkSession, tables: str) -> DataFrame:
    """List the planned downloads that returned no usable archive and should be retried."""
    plan = stage(load_download_plan(spark, tables))
    return downloads.failed_downloads(
        plan, read_table(spark, tables, "download_responses")
    )


def feed_timeline_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored timeline with downloads in overwrite mode and report the changed windows.

    The first run initialises ``catalog`` and ``timeline`` from the saved archives. Every run then
    compares saved archive checksums and download fetch IDs with the stored catalog, and
    opens only new or replaced archives. The resulting timeline is identical to a full rebuild.
    """
    store = TimelineStore(Output(spark, output))
    responses = read_table(spark, tables, "download_responses")
    saved_df = load_archives(spark, tables).select(
        *ARCHIVE_KEY, "content", F.sha2("content", 256).alias("origin")
    )

    def ensure_store_built() -> None:
        if not store.is_built:
            store.add(saved_df)

    def stage_downloads() -> DataFrame:
        downloads_df = downloads.deduplicate_by_name(
            downloads.fetched_downloads(load_download_plan(spark, tables), responses)
        )
        return stage_lookup(
            downloads_df.select(
                *ARCHIVE_KEY,
                "fetch_id",
                F.concat(F.lit("fetch "), "fetch_id").alias("origin")
            )
        )

    _, downloads_df = run_concurrently(spark, ensure_store_built, stage_downloads)
    current_df = (
        saved_df.drop("content")
        .join(downloads_df, ARCHIVE_KEY, "anti")
        .unionByName(downloads_df, allowMissingColumns=True)
    )
    changed_df = stage_lookup(
        current_df.join(store.catalog(), [*ARCHIVE_KEY, "origin"], "anti")
    )
    changed_saved_df = saved_df.drop("origin").join(
        changed_df.filter(F.col("fetch_id").isNull()), ARCHIVE_KEY
    )
    return store.synchronise(
        changed_saved_df.unionByName(downloads.with_bodies(changed_df, responses)),
        current_df.select(*ARCHIVE_KEY),
    )
