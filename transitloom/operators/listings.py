"""Extract pagination links and dated archive download links from saved listing pages."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.dates import date_literal, parse_display_date
from transitloom.functions.urls import url_origin
from transitloom.operators.ordering import latest_fetches
from transitloom.sources.html_anchors import read_anchors

LINK_KEY = ["link_date", "link_url"]


def current_anchors(pages: DataFrame) -> DataFrame:
    """Return the anchors from each URL's latest fetch, even if it failed. Earlier fetches are not parsed."""
    return read_anchors(latest_fetches(pages, ["url"]))


def link_anchors(anchors: DataFrame) -> DataFrame:
    """Keep the anchors that have an href and no CSS class, since a class indicates a button or menu.

    ``link_url`` is the page's origin followed by the href. ``is_page`` flags any href containing ``p=``.
    """
    href = F.col("href")
    return anchors.filter(F.col("css_class").isNull() & href.isNotNull()).withColumns(
        {
            "link_url": F.concat(url_origin(F.col("url")), href),
            "is_page": href.contains("p="),
        }
    )


def classify_links(anchors: DataFrame) -> DataFrame:
    """Set each link's ``kind`` to 'page', or to 'download' if its text is a date. Other anchors are dropped."""
    is_page = F.col("is_page")
    links = link_anchors(anchors).withColumns(
        {
            "kind": F.when(is_page, "page").otherwise("download"),
            "link_date": F.when(~is_page, parse_display_date(F.col("text"))),
        }
    )
    passthrough_columns = anchors.drop("href", "css_class", "text").columns
    return links.filter(is_page | F.col("link_date").isNotNull()).select(
        *passthrough_columns, "kind", *LINK_KEY
    )


def page_links(links: DataFrame) -> DataFrame:
    """Return the pagination links."""
    return links.filter(F.col("kind") == "page")


def download_links(links: DataFrame) -> DataFrame:
    """Return the dated archive download links."""
    return links.filter(F.col("kind") == "download")


def filter_link_dates(
    links: DataFrame,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Keep all page links and the downloads within the inclusive date range. Either bound may be omitted."""
    is_page = F.col("kind") == "page"
    if start:
        links = links.filter(is_page | (F.col("link_date") >= date_literal(start)))
    if end:
        links = links.filter(is_page | (F.col("link_date") <= date_literal(end)))
    return links


def pages_within_one_hop(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Pair each distinct ``listing_url`` with every ``url`` read for its downloads: itself and pages one hop away."""
    seeds = listings.select("listing_url").distinct()
    edges = page_links(links).select(
        F.col("url").alias("listing_url"), F.col("link_url").alias("url")
    )
    linked_pages = edges.join(seeds, "listing_url", "semi")
    return (
        seeds.withColumn("url", F.col("listing_url"))
        .unionByName(linked_pages)
        .distinct()
    )


def listing_download_links(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Return the download links on each listing's `pages_within_one_hop`, including duplicates."""
    return (
        pages_within_one_hop(listings, links)
        .join(download_links(links), "url")
        .select("listing_url", *LINK_KEY)
    )
