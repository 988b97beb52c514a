"""Individual steps of the larger jobs, each run over the full tables.

They expose intermediate results for debugging why a version, link or reading is missing.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import (
    catalog,
    cleaning,
    downloads,
    listings,
    timeline,
    weather,
    weather_requests,
)
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.ordering import BySize, Ordering, Transform
from transitloom.operators.versions import tag_with_version
from transitloom.operators.weather import FIELDS, READING_KEY
from transitloom.plans.archives import load_archives, stage_versions
from transitloom.plans.count_datasets import (
    DEFAULT_SLICE_DAY,
    DEFAULT_SLICE_ROUTES,
    publish_counts,
)
from transitloom.plans.downloads import load_download_plan, load_resolved_requests
from transitloom.plans.listings import listing_links
from transitloom.plans.timetables import write_unpacked
from transitloom.plans.weather import (
    DEFAULT_RELOAD_FROM,
    load_split_by_fetch_date,
    load_requested_weather,
)
from transitloom.sources.archive_store import ArchiveStore
from transitloom.sources.count_dataset import CountDataset, select_slice
from transitloom.sources.tables import read_table
from transitloom.sources.zip_members import read_members
from transitloom.workspace import Output, stage


def feed_file_identity(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the agency, file name and publication date from each archive's path."""
    return load_archives(spark, tables).select("path", *ARCHIVE_KEY, "gtfs_file_date")


def feed_table_read(
    spark: SparkSession,
    tables: str,
    member: str = "routes.txt",
    columns: Sequence[str] = (
        "route_id",
        "route_short_name",
        "route_long_name",
        "route_type",
    ),
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read ``columns`` as strings from ``member`` in every usable archive. Writes ``member_lines``."""
    archives = load_archives(spark, tables, folder)
    member_rows = read_members(archives, {member: columns}).drop("member")
    return write_unpacked(
        Output(spark, output), "member_lines", member_rows, archives, member
    )


def feed_service_span(spark: SparkSession, tables: str) -> DataFrame:
    """Find each usable archive's first and last service date in its calendars."""
    return catalog.usable_versions(
        catalog.build_catalog(load_archives(spark, tables))
    ).drop("gtfs_file_date")


def feed_catalog_order(
    spark: SparkSession, tables: str, newest_first: bool = False
) -> DataFrame:
    """Number each agency's usable versions in order of publication."""
    ordering = (
        timeline.newest_first_ordering()
        if newest_first
        else timeline.oldest_first_ordering()
    )
    return _apply_to_ordered_versions(
        spark,
        tables,
        ordering,
        lambda versions: timeline.with_position(versions, ordering),
    )


def feed_forward_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each version's validity window, from its start date to the next version's."""
    return _apply_to_ordered_versions(
        spark, tables, timeline.oldest_first_ordering(), timeline.forward_windows
    )


def feed_drop_preempted(spark: SparkSession, tables: str) -> DataFrame:
    """Drop the forward windows of versions that were superseded before taking effect."""
    return timeline.drop_preempted(feed_forward_windows(spark, tables))


def feed_dedup_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate forward windows, keeping the last version of each."""
    return timeline.drop_repeated_windows(feed_forward_windows(spark, tables))


def feed_forward_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the gap in days between each version's declared end and the next version's declared start."""
    return _apply_to_ordered_versions(
        spark, tables, timeline.oldest_first_ordering(), timeline.forward_gaps
    )


def feed_dedup_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate versions by declared service span, keeping the latest."""
    return timeline.drop_repeated_spans(
        catalog.usable_versions(catalog.build_catalog(load_archives(spark, tables)))
    )


def feed_drop_contained(spark: SparkSession, tables: str) -> DataFrame:
    """Drop versions whose service span is fully contained in that of a single later version."""
    return timeline.drop_contained_versions(
        BySize.of(stage_versions(load_archives(spark, tables)), ["agency"])
    ).together()


def feed_backward_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each version's validity window, ending the day before the next newer version starts."""
    return _apply_to_ordered_versions(
        spark, tables, timeline.newest_first_ordering(), timeline.backward_windows
    )


def feed_backward_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Count the days by which each backward window extends or truncates its version's service span."""
    return timeline.compute_backward_gaps(feed_backward_windows(spark, tables))


def feed_version_join(spark: SparkSession, tables: str) -> DataFrame:
    """Tag every raw passenger-count row, including duplicates, with the forward version in effect on its date."""
    resolved = timeline.forward_timeline(
        stage_versions(load_archives(spark, tables))
    ).resolved
    facts = read_table(spark, tables, "apc_records").select(
        "record_id", "agency", "transit_date"
    )
    return tag_with_version(facts, resolved, "transit_date")


def listing_page_links(spark: SparkSession, tables: str) -> DataFrame:
    """List the pagination links on each listing page."""
    return listings.page_links(listing_links(spark, tables)).drop("kind", "link_date")


def listing_dated_links(spark: SparkSession, tables: str) -> DataFrame:
    """List the dated download links on each listing page."""
    return listings.download_links(listing_links(spark, tables)).drop("kind")


def listing_date_filter(
    spark: SparkSession,
    tables: str,
    start: datetime.date | None = datetime.date(2023, 10, 1),
    end: datetime.date | None = None,
) -> DataFrame:
    """List the download links within an inclusive date range."""
    return listings.download_links(listing_links(spark, tables, start, end)).drop(
        "kind"
    )


def listing_seed_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Look up each download request's listing URL and agency, which are null for an unknown company."""
    return load_resolved_requests(spark, tables).select(
        "request_id", "company", "listing_url", "agency"
    )


def listing_expand(spark: SparkSession, tables: str) -> DataFrame:
    """List the download links on every registered listing and on the pages one hop from it."""
    return listings.listing_download_links(
        read_table(spark, tables, "feed_registry"), stage(listing_links(spark, tables))
    )


def listing_distinct_links(spark: SparkSession, tables: str) -> DataFrame:
    """List the distinct dated links per agency that match the download requests."""
    return downloads.requested_links(
        load_resolved_requests(spark, tables), stage(listing_links(spark, tables))
    )


def feed_archive_names(spark: SparkSession, tables: str) -> DataFrame:
    """Add the download URL and file name to each dated link."""
    return downloads.with_archive_names(listing_dated_links(spark, tables))


def feed_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unique file name that each planned download would get if all of them were fetched."""
    return downloads.with_unique_names(
        stage(load_download_plan(spark, tables)), load_archives(spark, tables)
    )


def feed_archive_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save only the fetched downloads to ``archive_store``, deduplicated by name, and return the store's index."""
    store = ArchiveStore(spark, Output(spark, output).path("archive_store"))
    downloads.save_downloads(
        load_download_plan(spark, tables),
        read_table(spark, tables, "download_responses"),
        store,
    )
    return store.index().select(*ARCHIVE_KEY, "link_url", "size_bytes", "sha256")


def weather_month_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Expand each valid weather request into calendar-month windows."""
    windows = weather_requests.expand_month_windows(
        read_table(spark, tables, "weather_requests")
    )
    return windows.select("request_id", "month_start", "month_end")


def weather_collect_months(spark: SparkSession, tables: str) -> DataFrame:
    """Return the matching fetch and its observation count for each requested month."""
    months = load_requested_weather(spark, tables).months
    return months.select(
        "request_id",
        "month_start",
        "fetch_id",
        F.zeroifnull("observations").alias("observations"),
    )


def weather_order(spark: SparkSession, tables: str) -> DataFrame:
    """Number each request's readings by month and time."""
    return (
        load_requested_weather(spark, tables)
        .history()
        .select("request_id", "position", "valid_time_gmt")
    )


def weather_local_time(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each requested reading's epoch timestamp to local time in the request's time zone."""
    history = load_requested_weather(spark, tables).history()
    return history.select("request_id", "position", "Time", "utc_offset_minutes")


def weather_normalize(
    spark: SparkSession, tables: str, as_text: bool = True
) -> DataFrame:
    """Return the nine weather columns of each requested reading, by default with measures in the export text format."""
    return (
        load_requested_weather(spark, tables, as_text)
        .history()
        .select("request_id", "position", *FIELDS)
    )


def weather_location_label(spark: SparkSession, tables: str) -> DataFrame:
    """Find the station name under which each request's history is exported."""
    return load_requested_weather(spark, tables).locations()


def weather_upsert(
    spark: SparkSession,
    tables: str,
    overwrite: bool = True,
    reload_from: datetime.date = DEFAULT_RELOAD_FROM,
) -> DataFrame:
    """Merge observations fetched on or after ``reload_from`` into the earlier ones, without writing the result."""
    initial_batch, reload_batch = load_split_by_fetch_date(spark, tables, reload_from)
    merged = weather.deduplicate_readings(
        initial_batch.unionByName(reload_batch), overwrite
    )
    return merged.select(*READING_KEY, "fetch_id", *FIELDS)


def apc_scan(
    spark: SparkSession,
    tables: str,
    published: str | None = None,
    record_ids: Sequence[int] = (),
) -> DataFrame:
    """Read the passenger counts with their fixed schema, from the table or from a ``published`` dataset.

    Given ``record_ids``, only those records are returned, and a dataset's Bloom filters skip the files without them.
    """
    records = (
        CountDataset(spark, published).read()
        if published
        else read_table(spark, tables, "apc_records")
    )
    return (
        records.filter(F.col("record_id").isin(*map(int, record_ids)))
        if record_ids
        else records
    )


def apc_partition_slice(
    spark: SparkSession,
    tables: str,
    first: datetime.date = DEFAULT_SLICE_DAY,
    last: datetime.date = DEFAULT_SLICE_DAY,
    routes: Sequence[str] = DEFAULT_SLICE_ROUTES,
    published: str | None = None,
) -> DataFrame:
    """Filter the passenger counts by date range and route, without copying them."""
    return select_slice(apc_scan(spark, tables, published), first, last, routes)


def apc_partitioned_write(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the deduplicated ``counts`` dataset and return its records."""
    return publish_counts(Output(spark, output), tables).read()


def apc_drop_overloads(spark: SparkSession, tables: str) -> DataFrame:
    """Drop the rows of overload (extra) buses from the raw passenger counts."""
    return cleaning.drop_overloads(apc_scan(spark, tables))


def apc_complete_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the records of trips with no disruptions or missing data, treating overload buses as part of the trip."""
    return cleaning.complete_trips(apc_scan(spark, tables)).together()


def _apply_to_ordered_versions(
    spark: SparkSession, tables: str, ordering: Ordering, steps: Transform
) -> DataFrame:
    return ordering.apply(
        catalog.usable_versions(catalog.build_catalog(load_archives(spark, tables))),
        steps,
    )
