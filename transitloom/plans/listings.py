"""Jobs that parse saved listing pages."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import listings
from transitloom.operators.crawl import crawl_report
from transitloom.operators.free_text_dates import (
    classify_links_with_free_text_dates,
    free_text_date_links,
)
from transitloom.operators.ordering import latest_fetches
from transitloom.partitioning import repartition_for_parsing
from transitloom.sources.html_anchors import register_anchor_function
from transitloom.sources.tables import has_table, read_table
from transitloom.workspace import stage

PAGE_ANCHORS = """
SELECT page.url, anchor.pos, page.agency, anchor.href, anchor.css_class, anchor.text
FROM {pages} AS page, LATERAL page_anchors(page.html, block_class => {block_class}) AS anchor
"""


def listing_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the anchors from the main block of each listing page's latest fetch."""
    anchors = listings.current_anchors(read_table(spark, tables, "listing_pages"))
    return anchors.select("url", "pos", "agency", "href", "css_class", "text")


def listing_block_anchors(
    spark: SparkSession, tables: str, block_class: str = "row"
) -> DataFrame:
    """Extract the anchors from the given block of each page's latest fetch using the ``page_anchors`` UDTF."""
    register_anchor_function(spark)
    pages = repartition_for_parsing(
        latest_fetches(read_table(spark, tables, "listing_pages"), ["url"])
    )
    return spark.sql(PAGE_ANCHORS, pages=pages, block_class=block_class)


def listing_links(
    spark: SparkSession,
    tables: str,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """List each page's pagination links, and its dated download links within the optional date range."""
    return listings.filter_link_dates(
        listings.classify_links(listing_anchors(spark, tables)), start, end
    )


def load_free_text_date_links(spark: SparkSession, tables: str) -> DataFrame:
    """Classify links as in `listing_links`, also treating links labelled with a free-text date as downloads."""
    return classify_links_with_free_text_dates(
        stage(listings.current_anchors(read_table(spark, tables, "listing_pages")))
    )


def listing_free_text_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Find download links whose text is a date in any format, language or field order.

    Excludes links in the four fixed formats, which `listing_links` already covers.
    ``source`` is 'listing_pages', or 'agency_pages' for the agencies' own sites if that table exists.
    """

    def extract_dated_links(source: str) -> DataFrame:
        anchors = listings.current_anchors(read_table(spark, tables, source))
        return free_text_date_links(anchors).select(F.lit(source).alias("source"), "*")

    links = extract_dated_links("listing_pages")
    return (
        links.union(extract_dated_links("agency_pages"))
        if has_table(spark, tables, "agency_pages")
        else links
    )


def listing_crawl_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Follow pagination links to any depth to find the pages that the one-hop download crawl misses."""
    return crawl_report(
        read_table(spark, tables, "feed_registry"),
        read_table(spark, tables, "listing_pages"),
        stage(listing_links(spark, tables)),
    )
