"""Great-circle distances and a spatial grid index for proximity searches.

The grid uses cubic cells in 3D Cartesian space, so the poles and the antimeridian need no special handling.
"""

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

# Three cell indices are packed into one 64-bit ID, which allows cell sizes down to about seven metres.
_CELLS_PER_AXIS = 2**21


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in metres between two points given in degrees (haversine formula)."""
    sin_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlon * sin_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lon: Column) -> list[Column]:
    """Convert a point to 3D Cartesian coordinates in metres. Euclidean distance never exceeds `distance_m`."""
    return _grid_position(lat, lon, 1)


def grid_cell(lat: Column, lon: Column, cell_size_m: float) -> Column:
    """Return the non-negative ID of the cell containing a point, for cells with edge length ``cell_size_m``."""
    return _cell_id(
        *(F.floor(coord) for coord in _grid_position(lat, lon, cell_size_m))
    )


def neighbour_cells(lat: Column, lon: Column, cell_size_m: float) -> Column:
    """Return an array of the eight cell IDs that cover a radius of ``cell_size_m / 2`` around a point."""
    corner_cell = _cell_id(
        *(F.floor(coord - 0.5) for coord in _grid_position(lat, lon, cell_size_m))
    )
    offsets = [_cell_id(*offset) for offset in itertools.product((0, 1), repeat=3)]
    # Bind the corner cell to a lambda variable so it is evaluated once instead of eight times.
    return F.transform(
        F.array(corner_cell),
        lambda base_id: F.array(*(base_id + offset for offset in offsets)),
    )[0]


def _grid_position(lat: Column, lon: Column, cell_size_m: float) -> list[Column]:
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [(coord + 1) * (EARTH_RADIUS_M / cell_size_m) + 1 for coord in unit_vector]


def _cell_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
