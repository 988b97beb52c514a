"""Plan archive downloads, select their responses and assign file names."""

import datetime
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom import storage
from transitloom.functions.dates import (
    format_compact_date,
    date_literal,
    parse_iso_date,
    parse_month_name_date,
)
from transitloom.functions.numbers import total
from transitloom.functions.urls import url_host, segment_from_end
from transitloom.operators.catalog import ARCHIVE_KEY, identify_archives
from transitloom.operators.listings import (
    LINK_KEY,
    pages_within_one_hop,
    listing_download_links,
)
from transitloom.operators.ordering import first_per_key, latest_fetches
from transitloom.sources.archive_folder import list_archive_folder, write_archive_folder
from transitloom.sources.archive_store import ArchiveStore
from transitloom.sources.stored_tables import BatchTable
from transitloom.sources.zip_members import summarise_archives
from transitloom.workspace import stage, stage_lookup

DOWNLOAD_KEY = ["agency", *LINK_KEY]
SAVED_DOWNLOADS_SCHEMA = "agency STRING, link_date DATE, link_url STRING, fetch_id BIGINT, gtfs_file STRING, action STRING"

# Appended to a link to form its download URL, and to a file name (repeatedly) to resolve collisions.
DOWNLOAD_SUFFIX = "/download"
COPY_SUFFIX = "-1"


def resolve_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each request's ``listing_url`` and ``agency``, which are null for an unknown company.

    ``first_date`` and ``last_date`` hold its date range. Open bounds default to the minimum and maximum dates.
    """
    companies = registry.select(
        "company",
        "listing_url",
        segment_from_end(F.col("listing_url"), 2).alias("agency"),
    )
    return requests.join(companies, "company", "left").withColumns(
        {
            "first_date": F.coalesce("start_date", date_literal(datetime.date.min)),
            "last_date": F.coalesce("end_date", date_literal(datetime.date.max)),
        }
    )


def rejected_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the requests whose company is missing or unregistered, each with an error message."""
    error = F.when(F.col("company").isNull(), "no company given").otherwise(
        "company is not in the registry"
    )
    return requests.join(registry, "company", "anti").select(
        *requests.columns, error.alias("error")
    )


def requested_links(resolved: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct links per agency that match at least one resolved request."""
    accepted = resolved.filter(F.col("listing_url").isNotNull())
    candidates = listing_download_links(accepted, links).join(
        stage_lookup(_merge_date_ranges(accepted)), "listing_url"
    )
    in_range = F.col("link_date").between(F.col("first_date"), F.col("last_date"))
    return candidates.filter(in_range).select(*DOWNLOAD_KEY).distinct()


def with_archive_names(links: DataFrame, worded_links: bool = False) -> DataFrame:
    """Add ``download_url`` and the planned ``gtfs_file``. Links to the site root are dropped.

    With ``worded_links``, links ending in a month-name date such as 5-Oct-2023 are also named by that date.
    """
    url = F.col("link_url")
    basename = segment_from_end(url, 1)
    url_date = (
        F.coalesce(parse_iso_date(basename), parse_month_name_date(basename))
        if worded_links
        else parse_iso_date(basename)
    )
    date = F.when(basename == "latest", F.col("link_date")).otherwise(url_date)
    return links.filter(
        ~F.coalesce(basename.contains(url_host(url)), F.lit(False))
    ).withColumns(
        {
            "download_url": F.concat(url, F.lit(DOWNLOAD_SUFFIX)),
            "gtfs_file": F.concat(
                F.coalesce(format_compact_date(date), basename), F.lit(".zip")
            ),
        }
    )


def plan_downloads(
    requests: DataFrame,
    registry: DataFrame,
    links: DataFrame,
    worded_links: bool = False,
) -> DataFrame:
    """Return the distinct archives to fetch for all requests, each with its URL and file name."""
    return with_archive_names(
        requested_links(resolve_requests(requests, registry), links), worded_links
    )


def request_report(
    resolved: DataFrame, anchors: DataFrame, links: DataFrame
) -> DataFrame:
    """Report each request's status and its counts of pages, missing pages and archive links."""
    accepted = resolved.filter(F.col("listing_url").isNotNull())
    readable = anchors.select("url", F.lit(True).alias("readable")).distinct()
    page_counts = (
        pages_within_one_hop(accepted, links)
        .join(readable, "url", "left")
        .groupBy("listing_url")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("readable").isNull()).alias("pages_missing"),
        )
    )
    count_columns = ["pages", "pages_missing", "links"]
    status = (
        F.when(F.col("listing_url").isNull(), "unknown_company")
        .when(F.col("pages_missing") > 0, "incomplete")
        .when(F.col("links") == 0, "no_links")
        .otherwise("ok")
    )
    return (
        resolved.join(stage_lookup(page_counts), "listing_url", "left")
        .join(
            stage_lookup(_count_links_per_range(accepted, links)),
            ["listing_url", "first_date", "last_date"],
            "left",
        )
        .fillna(0, count_columns)
        .select("request_id", "agency", status.alias("status"), *count_columns)
    )


def latest_bodies(responses: DataFrame) -> DataFrame:
    """Return the latest response with a non-null body for each URL, regardless of HTTP status."""
    return latest_fetches(
        responses.filter(F.col("content").isNotNull()), ["download_url"]
    )


def fetched_downloads(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the planned downloads that have a response body, with its ``fetch_id``. Bodies are not shuffled."""
    return plan.join(
        latest_bodies(responses).select("download_url", "fetch_id"), "download_url"
    )


def deduplicate_by_name(downloads: DataFrame) -> DataFrame:
    """Deduplicate downloads by archive name, keeping the last in order of link date and URL."""
    return first_per_key(
        downloads, ARCHIVE_KEY, [F.desc(column) for column in LINK_KEY]
    )


def with_unique_names(downloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign each download a name that no stored file or earlier download uses, marking it 'added' or 'renamed'.

    Names are assigned in order of link date and URL. ``X.zip``, ``X-1.zip`` and ``X-1-1.zip`` are
    numbered slots of the same stem. Only one stem's slots are held in memory at a time, and their
    number stays small because each additional name is two characters longer.
    """
    name = F.col("gtfs_file")
    reversed_suffixes = F.regexp_extract(
        F.reverse(name), rf"\Apiz\.((?:{COPY_SUFFIX[::-1]})*+)", 1
    )
    name_parts = {
        "stem": F.left(
            name, F.length(name) - F.length(reversed_suffixes) - len(".zip")
        ),
        "place": (F.length(reversed_suffixes) / len(COPY_SUFFIX)).cast("int"),
    }
    incoming = downloads.withColumns(name_parts)
    existing = (
        stored.select(*ARCHIVE_KEY)
        .withColumns(name_parts)
        .join(incoming, ["agency", "stem"], "semi")
    )
    ordered = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .withColumn("given", F.col("place"))
        .repartition("agency", "stem")
        .sortWithinPartitions(
            "agency", "stem", F.asc_nulls_first("link_date"), "link_url"
        )
    )
    assigned = ordered.mapInArrow(_assign_free_slots, ordered.schema).filter(
        F.col("link_url").isNotNull()
    )
    return assigned.withColumns(
        {
            "gtfs_file": F.concat(
                "stem", F.repeat(F.lit(COPY_SUFFIX), F.col("given")), F.lit(".zip")
            ),
            "action": F.when(F.col("given") == F.col("place"), "added").otherwise(
                "renamed"
            ),
        }
    ).drop("given", *name_parts)


def with_bodies(downloads: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``content`` of each download's selected response."""
    return responses.select("fetch_id", "content").join(downloads, "fetch_id")


def save_downloads(
    plan: DataFrame, responses: DataFrame, store: ArchiveStore, overwrite: bool = True
) -> None:
    """Save a plan's fetched response bodies to the store, skipping those already saved.

    With ``overwrite``, a download replaces the stored file of the same name; otherwise it gets a unique name.
    All names are resolved before any response body is moved.
    """
    selected = _select_downloads_to_save(plan, responses, overwrite)
    stored = store.index()
    store.save(
        with_bodies(
            stage(_assign_names_to_unsaved(selected, stored, stored, overwrite)),
            responses,
        )
    )


def save_downloads_as_files(
    plan: DataFrame,
    responses: DataFrame,
    folder: str,
    manifest: BatchTable,
    overwrite: bool = True,
) -> DataFrame:
    """Like `save_downloads`, but for a folder of zips. Return the plan's saved downloads (`SAVED_DOWNLOADS_SCHEMA`).

    A download is recorded in ``manifest`` when it is first assigned a name, and later runs reuse that name.
    """
    storage.make_folder(plan.sparkSession, folder)
    selected = stage(_select_downloads_to_save(plan, responses, overwrite))
    recorded = manifest.read()
    existing = identify_archives(
        list_archive_folder(plan.sparkSession, folder), hidden=True
    ).select(*ARCHIVE_KEY)
    used_names = (
        existing
        if overwrite
        else existing.union(recorded.select(*ARCHIVE_KEY)).distinct()
    )
    manifest.append(_assign_names_to_unsaved(selected, recorded, used_names, overwrite))
    saved = stage_lookup(
        manifest.read()
        .drop("batch_id")
        .join(selected, _saved_download_key(overwrite), "semi")
    )
    write_archive_folder(
        with_bodies(saved, responses).withColumn(
            "path", F.concat_ws("/", *ARCHIVE_KEY)
        ),
        folder,
    )
    return saved


def failed_downloads(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the planned downloads without a usable archive, with the failure reason and attempt count."""
    attempted = responses.join(plan, "download_url", "semi")
    attempt_counts = attempted.groupBy("download_url").agg(
        F.count("*").alias("attempts")
    )
    summaries = summarise_archives(
        latest_bodies(attempted).select("download_url", "http_status", "content")
    )
    reason = F.when(F.col("attempts").isNull(), "not_tried").otherwise(
        F.coalesce("status", F.lit("no_body"))
    )
    return (
        plan.join(
            attempt_counts.join(summaries, "download_url", "left"),
            "download_url",
            "left",
        )
        .select(
            *DOWNLOAD_KEY,
            reason.alias("reason"),
            F.zeroifnull("attempts").alias("attempts"),
            "http_status",
        )
        .filter(F.col("reason") != "ok")
    )


def _select_downloads_to_save(
    plan: DataFrame, responses: DataFrame, overwrite: bool
) -> DataFrame:
    fetched = fetched_downloads(plan, responses)
    return deduplicate_by_name(fetched) if overwrite else fetched


def _saved_download_key(overwrite: bool) -> list[str]:
    """Return the join key for saved downloads. Without ``overwrite``, omit the file name, which may have changed."""
    return [*DOWNLOAD_KEY, "fetch_id", *(["gtfs_file"] if overwrite else [])]


def _assign_names_to_unsaved(
    selected: DataFrame, saved: DataFrame, used_names: DataFrame, overwrite: bool
) -> DataFrame:
    """Return the selected downloads not yet saved, with their final name and ``action`` based on ``used_names``."""
    unsaved = selected.join(saved, _saved_download_key(overwrite), "anti")
    if not overwrite:
        return with_unique_names(stage(unsaved), used_names)
    replacements = used_names.select(*ARCHIVE_KEY, F.lit("replaced").alias("action"))
    return unsaved.join(replacements, ARCHIVE_KEY, "left").fillna({"action": "added"})


def _merge_date_ranges(requests: DataFrame) -> DataFrame:
    """Merge each listing's overlapping date ranges to limit fan-out when joining to links."""
    listing_key = ["listing_url", "agency"]
    first = F.col("first_date")
    last = F.col("last_date")
    ranges = (
        requests.filter(first <= last)
        .groupBy(*listing_key, first)
        .agg(F.max(last).alias("last_date"))
    )
    by_start = Window.partitionBy(*listing_key).orderBy(first)
    previous_max_end = F.max(last).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "opens", F.when(first <= previous_max_end, None).otherwise(first)
        )
        .withColumn("first_date", F.max("opens").over(by_start))
        .groupBy(*listing_key, first)
        .agg(F.max(last).alias("last_date"))
    )


def _count_links_per_range(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Count each distinct range's links as the difference of two running totals, avoiding a range join."""
    range_key = ["listing_url", "first_date", "last_date"]
    endpoints = F.array(
        F.struct(F.col("last_date").alias("link_date"), F.lit(1).alias("sign")),
        F.struct(
            F.date_sub("first_date", 1).alias("link_date"), F.lit(-1).alias("sign")
        ),
    )
    ranges = (
        requests.filter(F.col("first_date") <= F.col("last_date"))
        .select(*range_key)
        .distinct()
    )
    bounds = ranges.select(*range_key, F.inline(endpoints))
    day_key = ["listing_url", "link_date"]
    downloads = with_archive_names(
        listing_download_links(requests, links).distinct()
    ).select(*day_key, F.lit(1).alias("links"))
    daily = downloads.unionByName(
        bounds.select(*day_key), allowMissingColumns=True
    ).groupBy(*day_key)
    running_total = F.sum("links").over(
        Window.partitionBy("listing_url").orderBy("link_date")
    )
    totals = daily.agg(total("links").alias("links")).withColumn("links", running_total)
    return (
        bounds.join(totals, day_key)
        .groupBy(*range_key)
        .agg(F.sum(F.col("sign") * F.col("links")).alias("links"))
    )


def _assign_free_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each row the first free slot at or after its requested one, per agency and stem. Input must be sorted."""
    current_key = None
    used_slots = set()
    resume_at = {}
    for batch in batches:
        assigned_slots = []
        for agency, stem, requested_slot in zip(
            *(batch[name].to_pylist() for name in ("agency", "stem", "place"))
        ):
            if (agency, stem) != current_key:
                current_key = (agency, stem)
                used_slots = set()
                resume_at = {}
            slot = resume_at.get(requested_slot, requested_slot)
            while slot in used_slots:
                slot += 1
            used_slots.add(slot)
            resume_at[requested_slot] = slot
            assigned_slots.append(slot)
        yield batch.set_column(
            batch.schema.get_field_index("given"),
            "given",
            pa.array(assigned_slots, pa.int32()),
        )
