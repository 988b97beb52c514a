"""Spatial joins for stops: other stops within walking distance, and the nearest weather station."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.geo import neighbour_cells, distance_m, grid_cell
from transitloom.operators.ordering import first_per_key
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.workspace import stage, stage_lookup

WALK_DISTANCE_M = 400
STATION_RANGE_M = 100_000

_SITES_PER_LANE = 500
_TILE_M = 1_000


def point(lat: str, lon: str) -> Column:
    """Combine latitude and longitude columns into a point struct."""
    return F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))


def between(one: Column, other: Column) -> Column:
    """Return the distance in metres between two `point` structs."""
    return distance_m(one.lat, one.lon, other.lat, other.lon)


def join_nearby(probes: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Join each ``probe`` point to every ``site`` point within the radius, adding ``distance_m``.

    A probe is compared only with sites in the surrounding grid cells. Dense cells are salted
    (the ``lane`` column) to avoid skew, so that no single task processes a whole city centre.
    """
    probe, site = F.col("probe"), F.col("site")
    cell_size = 2 * radius_m + 1
    indexed_sites = sites.withColumn("cell", grid_cell(site.lat, site.lon, cell_size))
    salt_counts = stage_lookup(
        indexed_sites.groupBy("cell").agg(
            F.ceil(F.count("*") / _SITES_PER_LANE).alias("lanes")
        )
    )
    salted_sites = indexed_sites.join(salt_counts, "cell").withColumn(
        "lane", F.pmod(F.xxhash64(*sites.columns), F.col("lanes"))
    )
    replicated_probes = (
        probes.withColumn(
            "cell", F.explode(neighbour_cells(probe.lat, probe.lon, cell_size))
        )
        .join(salt_counts, "cell")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    pairs = repartition_for_explode(replicated_probes, "cell", "lane").join(
        never_broadcast(salted_sites), ["cell", "lane"]
    )
    with_distance = pairs.withColumn("distance_m", between(probe, site))
    return with_distance.filter(F.col("distance_m") <= radius_m).drop(
        "cell", "lane", "lanes"
    )


def transfer_pairs(stops: DataFrame, radius_m: float = WALK_DISTANCE_M) -> DataFrame:
    """Return every unordered pair of stops within walking distance, within or across agencies."""

    def select_join_side(suffix: str, point_column: str) -> DataFrame:
        key_columns = (
            F.col(column).alias(f"{column}_{suffix}")
            for column in ("agency", "stop_id")
        )
        return _filter_geolocated_stops(stops).select(
            *key_columns, point("stop_lat", "stop_lon").alias(point_column)
        )

    pairs = join_nearby(
        select_join_side("a", "probe"), select_join_side("b", "site"), radius_m
    )
    agency_a = F.col("agency_a")
    agency_b = F.col("agency_b")
    is_canonical_order = (agency_a < agency_b) | (
        (agency_a == agency_b) & (F.col("stop_id_a") < F.col("stop_id_b"))
    )
    return pairs.filter(is_canonical_order).drop("probe", "site")


def nearest_stations(
    stops: DataFrame, stations: DataFrame, radius_m: float = STATION_RANGE_M
) -> DataFrame:
    """Return each stop's nearest station within the radius and its distance, or nulls if there is none.

    The full-radius search runs once per tile (about a kilometre wide) that contains stops. Each stop is then
    compared only with the candidate stations that could be the nearest to some point in its tile.
    """
    tile_diagonal_m = math.ceil(_TILE_M * math.sqrt(3))
    tiled_stops = stops.withColumns(
        {
            "here": point("stop_lat", "stop_lon"),
            "tile": grid_cell(F.col("stop_lat"), F.col("stop_lon"), _TILE_M),
        }
    )
    tiles = (
        _filter_geolocated_stops(tiled_stops)
        .groupBy("tile")
        .agg(F.min("here").alias("probe"))
    )
    valid_stations = stations.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    sites = valid_stations.groupBy(point("latitude", "longitude").alias("site")).agg(
        F.min("location_key").alias("location_key")
    )
    in_range = stage(join_nearby(tiles, sites, radius_m + tile_diagonal_m))
    candidates = (
        in_range.join(
            in_range.groupBy("tile").agg(F.min("distance_m").alias("closest")), "tile"
        )
        .filter(F.col("distance_m") <= F.col("closest") + 2 * tile_diagonal_m)
        .select(F.col("tile").alias("served_tile"), "location_key", "site")
    )
    distance = between(F.col("here"), F.col("site"))
    join_condition = (F.col("tile") == F.col("served_tile")) & (distance <= radius_m)
    pairs = tiled_stops.join(stage_lookup(candidates), join_condition, "left")
    with_distance = pairs.select(
        "agency", "stop_id", "location_key", distance.alias("distance_m")
    )
    return first_per_key(
        with_distance, ["agency", "stop_id"], ["distance_m", "location_key"]
    )


def _filter_geolocated_stops(stops: DataFrame) -> DataFrame:
    return stops.filter(F.col("stop_lat").isNotNull())
