"""Connected components of the cross-agency stop graph, whose edges are trips and short walks."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.operators.proximity import WALK_DISTANCE_M, point
from transitloom.operators.walk_tiles import (
    linked_tiles,
    find_neighbouring_tiles,
    compute_tile_id,
)
from transitloom.partitioning import never_broadcast
from transitloom.workspace import (
    run_concurrently,
    stage,
    stage_lookup,
    stage_with_metric,
)

STOP_KEY = ["agency", "stop_id"]
_EDGE_COLUMNS = ["node", "other"]

BLOCK_EDGES = 1_000_000


def stop_networks(
    stops: DataFrame, stop_times: DataFrame, walk_distance_m: float = WALK_DISTANCE_M
) -> DataFrame:
    """Label each stop with its network's root (the minimum stop key), stop count and agency count.

    Tiles are narrower than the walking distance, so all stops in a tile are connected and share one node.
    Each trip links its stops to a single anchor rather than pairwise. Individual stops are compared only
    when the bounds of two tiles cannot determine walkability and the tiles are not otherwise connected.
    """
    position = point("stop_lat", "stop_lon")
    node = F.coalesce(
        compute_tile_id(position, walk_distance_m), -1 - F.monotonically_increasing_id()
    )
    nodes = stage_lookup(
        stops.select(*STOP_KEY, position.alias("position"), node.alias("node"))
    )
    tile_points = nodes.filter(F.col("node") >= 0).select("node", "position")

    def build_trip_edges() -> DataFrame:
        trip_stops = never_broadcast(stop_times.filter(F.col("trip_id").isNotNull()))
        visits = stage(
            trip_stops.join(nodes, STOP_KEY).select("agency", "trip_id", "node")
        )
        anchors = visits.groupBy("agency", "trip_id").agg(F.min("node").alias("other"))
        return visits.join(stage_lookup(anchors), ["agency", "trip_id"]).filter(
            F.col("node") > F.col("other")
        )

    trip_edges, tile_pairs = run_concurrently(
        stops.sparkSession,
        build_trip_edges,
        lambda: stage(find_neighbouring_tiles(tile_points, walk_distance_m)),
    )
    labels = stage_lookup(
        connected_components(
            trip_edges.select(*_EDGE_COLUMNS).union(
                tile_pairs.filter("linked").select(*_EDGE_COLUMNS)
            )
        )
    )
    labelled = _relabel(nodes.select(*STOP_KEY, "node"), labels, "node", "component")

    unlinked_pairs = _relabel(
        _relabel(tile_pairs.filter(~F.col("linked")), labels, "node", "one"),
        labels,
        "other",
        "two",
    )
    candidates, n_candidates = stage_with_metric(
        unlinked_pairs.filter(F.col("one") != F.col("two")), F.count("*")
    )
    if n_candidates:
        component_edges = candidates.join(
            linked_tiles(candidates, tile_points.distinct(), walk_distance_m),
            _EDGE_COLUMNS,
            "semi",
        ).select("one", "two")
        merged_labels = stage_lookup(
            connected_components(component_edges.toDF(*_EDGE_COLUMNS))
        )
        labelled = _relabel(labelled, merged_labels, "component", "component")

    members = stage(labelled.select(*STOP_KEY, "component"))
    agency_stats = members.groupBy("component", "agency").agg(
        F.min("stop_id").alias("stop_id"), F.count("*").alias("stops")
    )
    root = F.min(F.struct(*STOP_KEY))
    networks = agency_stats.groupBy("component").agg(
        root["agency"].alias("root_agency"),
        root["stop_id"].alias("root_stop_id"),
        F.sum("stops").alias("stops"),
        F.count("*").alias("agencies"),
    )
    return members.join(stage_lookup(networks), "component").drop("component")


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` of the BIGINT edges ``(node, other)`` with a representative node as its ``component``.

    Each iteration contracts the local components within bounded blocks of edges. Nodes shared between
    blocks become the edges of a smaller graph, until no edges remain. Blocks hold whole neighbourhoods
    and roots are chosen by hash, so each iteration shrinks the graph by a constant fraction in expectation
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_levels = []
    edges = stage(edges.distinct())
    for seed in itertools.count():
        roots = stage(_merge_within_blocks(edges, seed, block_edges))
        label_levels.append(roots.groupBy("node").agg(F.min("root").alias("component")))
        shared_nodes = roots.join(label_levels[-1], "node").filter(
            F.col("root") != F.col("component")
        )
        contracted_edges = (
            shared_nodes.select("root", "component").toDF("node", "other").distinct()
        )
        edges, n_edges = stage_with_metric(contracted_edges, F.count("*"))
        if not n_edges:
            break
    labels = label_levels.pop()
    for finer_labels in reversed(label_levels):
        labels = _relabel(
            finer_labels, stage_lookup(labels), "component", "component"
        ).select("node", "component")
    return labels


def _relabel(df: DataFrame, labels: DataFrame, node: str, name: str) -> DataFrame:
    """Set column ``name`` to the component of each row's ``node``, defaulting to the node id if it has no label."""
    joined = df.join(labels.toDF(node, "label"), node, "left")
    return joined.withColumn(name, F.coalesce("label", node)).drop("label")


def _merge_within_blocks(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), block_edges):
                block.append(batch.slice(start, block_edges))
                if sum(map(len, block)) >= block_edges:
                    yield _block_roots(pa.Table.from_batches(block))
                    block = []
        if block:
            yield _block_roots(pa.Table.from_batches(block))

    symmetric_edges = edges.select("node", "other").union(edges.select("other", "node"))
    partitioned = symmetric_edges.repartitionByRange(
        "node", "other"
    ).sortWithinPartitions("node", "other")
    hashes = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_draw")
        for endpoint in ("node", "other")
    )
    return partitioned.select("*", *hashes).mapInArrow(
        merge_partition, "node BIGINT, root BIGINT"
    )


def _block_roots(block: pa.Table) -> pa.RecordBatch:
    """Map each node to its root: the node with the lowest hash in its component within the block."""
    src, dst, src_hash, dst_hash = (column.to_numpy() for column in block.columns)
    node_ids, first_index, inverse = np.unique(
        np.concatenate([src, dst]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(
        np.concatenate([src_hash, dst_hash])[first_index], kind="stable"
    )
    endpoints = np.argsort(hash_order)[inverse].reshape(2, -1)
    root = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"node": node_ids[hash_order], "root": node_ids[hash_order][root]}
    )
