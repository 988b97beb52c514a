"""Traverse the link graph of listing pages to any depth."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.operators.listings import LINK_KEY, download_links, page_links
from transitloom.operators.ordering import BySize
from transitloom.workspace import stage, stage_lookup, stage_with_metric

_REACHED_SCHEMA = "listing_url STRING, url STRING, depth INT"


def crawl_report(registry: DataFrame, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return each company's reachable pages with their depth, fetch status and download link count."""
    fetched = pages.select("url", F.lit(True).alias("fetched")).distinct()
    download_counts = (
        download_links(links)
        .groupBy("url")
        .agg(F.count_distinct(*LINK_KEY).alias("download_links"))
    )
    return (
        reachable_pages(registry, links)
        .join(stage_lookup(fetched.join(download_counts, "url", "left")), "url", "left")
        .join(registry, "listing_url")
        .select("company", "url", "depth", "fetched", "download_links")
        .fillna({"fetched": False, "download_links": 0})
    )


def reachable_pages(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``url`` reachable from each distinct ``listing_url``, with its minimum ``depth``.

    Pagination links only to nearby pages, so a long listing would need a join for every few pages. To avoid
    this, pages that differ only in their query string are first traversed in one task, if the group is small
    enough. Iterative joins then follow all links, for all listings at once, until no page is added and no
    depth decreases.
    """
    start_pages = listings.select(
        "listing_url", F.col("listing_url").alias("url"), F.lit(0).alias("depth")
    ).distinct()
    path = F.substring_index("url", "?", 1).alias("path")
    edges_by_size = BySize.of_staged(
        page_links(links).select("url", "link_url", path).distinct(), ["path"]
    )
    edges = edges_by_size.together()
    local_depths = (
        edges_by_size.short.join(start_pages, "url", "left")
        .groupBy("path")
        .applyInArrow(_breadth_first_search, _REACHED_SCHEMA)
    )
    reached = stage(start_pages.union(local_depths).withColumn("improved", F.lit(True)))
    improved = True
    min_depth = F.least(F.min("depth"), F.min("offer"))
    while improved:
        frontier_edges = reached.filter("improved").join(edges, "url")
        candidates = frontier_edges.select(
            "listing_url",
            F.col("link_url").alias("url"),
            (F.col("depth") + 1).alias("offer"),
        )
        grouped = reached.unionByName(candidates, allowMissingColumns=True).groupBy(
            "listing_url", "url"
        )
        updated = grouped.agg(
            min_depth.alias("depth"),
            (~min_depth.eqNullSafe(F.min("depth"))).alias("improved"),
        )
        reached, improved = stage_with_metric(updated, F.bool_or("improved"))
    return reached.drop("improved")


def _breadth_first_search(hops: pa.Table) -> pa.Table:
    """Run a breadth-first search over one URL path's links, from each listing that starts on that path."""
    adjacency = defaultdict(list)
    for url, target in zip(hops["url"].to_pylist(), hops["link_url"].to_pylist()):
        adjacency[url].append(target)
    reached = []
    for start in hops["listing_url"].drop_null().unique().to_pylist():
        queue, depths = [start], {start: 0}
        for url in queue:
            unvisited = [target for target in adjacency[url] if target not in depths]
            depths.update(dict.fromkeys(unvisited, depths[url] + 1))
            queue += unvisited
        reached += (
            {"listing_url": start, "url": url, "depth": depth}
            for url, depth in depths.items()
        )
    schema = pa.schema(
        {"listing_url": pa.string(), "url": pa.string(), "depth": pa.int32()}
    )
    return pa.Table.from_pylist(reached, schema)
