"""Find map tiles connected by stops within walking distance, without comparing every pair of stops."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.geo import grid_cell, to_cartesian
from transitloom.operators.proximity import between, join_nearby
from transitloom.partitioning import never_broadcast
from transitloom.workspace import stage

# Tolerance for bounding box distance checks, so that rounding errors never exclude a walkable pair.
_TOLERANCE_M = 0.001


def compute_tile_id(position: Column, max_distance_m: float) -> Column:
    """Return the ID of a position's tile, sized so that all its points are within ``max_distance_m`` of each other."""
    return grid_cell(
        position.lat, position.lon, math.floor(max_distance_m / math.sqrt(3))
    )


def find_neighbouring_tiles(locations: DataFrame, max_distance_m: float) -> DataFrame:
    """Find unique tile pairs with bounding boxes within walking distance, from each ``position`` and its tile ``node``.

    A pair is confirmed as ``linked`` if two of the stops that define the boxes are within walking distance. A tile has
    a bounded number of neighbours, so the cost does not grow with stop density.
    """
    position = F.col("position")
    axes = to_cartesian(position.lat, position.lon)
    extreme_points = F.array_distinct(
        F.array(*(agg(position, axis) for axis in axes for agg in (F.min_by, F.max_by)))
    )
    bbox = F.struct(
        F.array(*map(F.min, axes)).alias("low"),
        F.array(*map(F.max, axes)).alias("high"),
    )
    tiles = locations.groupBy("node").agg(
        extreme_points.alias("outermost"), bbox.alias("box")
    )
    tiles = stage(tiles.withColumn("probe", F.col("outermost")[0]))
    pairs = join_nearby(
        tiles,
        tiles.toDF("other", "other_outermost", "other_box", "site"),
        3 * max_distance_m,
    )
    is_linked = F.exists(
        "outermost",
        lambda a: F.exists(
            "other_outermost", lambda b: between(a, b) <= max_distance_m
        ),
    )
    is_candidate = (F.col("node") > F.col("other")) & _is_within_distance(
        F.col("box"), F.col("other_box"), max_distance_m
    )
    return pairs.filter(is_candidate).select(
        "node", "other", "box", "other_box", is_linked.alias("linked")
    )


def linked_tiles(
    candidate_pairs: DataFrame, locations: DataFrame, max_distance_m: float
) -> DataFrame:
    """Filter `find_neighbouring_tiles` pairs to those with two stops within walking distance.

    Only stops near the other tile's bounding box are compared.
    """
    position = F.col("position")
    coords = F.array(*to_cartesian(position.lat, position.lon))

    def get_stops_near_bbox(
        tile_column: str, bbox_column: str, alias: str
    ) -> DataFrame:
        is_near = _is_within_distance(
            F.struct(coords.alias("low"), coords.alias("high")),
            F.col(bbox_column),
            max_distance_m,
        )
        stops = locations.toDF(tile_column, "position").join(
            candidate_pairs, tile_column
        )
        return stops.filter(is_near).select(
            F.struct("node", "other").alias(f"{alias}_pair"), position.alias(alias)
        )

    join_condition = (F.col("start_pair") == F.col("end_pair")) & (
        between(F.col("start"), F.col("end")) <= max_distance_m
    )
    matched_stops = get_stops_near_bbox("node", "other_box", "start").join(
        never_broadcast(get_stops_near_bbox("other", "box", "end")),
        join_condition,
        "semi",
    )
    return matched_stops.select("start_pair.*").distinct()


def _is_within_distance(
    bbox_a: Column, bbox_b: Column, max_distance_m: float
) -> Column:
    gaps = (
        F.greatest(
            bbox_a.low[i] - bbox_b.high[i], bbox_b.low[i] - bbox_a.high[i], F.lit(0.0)
        )
        for i in range(3)
    )
    return sum(gap * gap for gap in gaps) <= (max_distance_m + _TOLERANCE_M) ** 2
