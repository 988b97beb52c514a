"""Route lengths from shapes, and the vehicle distance of observed trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.operators.cleaning import ROUTE_DAY_KEY, TRIP_KEY
from transitloom.operators.proximity import between
from transitloom.workspace import stage_lookup

ROUTE_DIRECTION_KEY = ["agency", "route_id", "direction_id"]


def compute_route_lengths(shapes: DataFrame) -> DataFrame:
    """Compute the length in ``km`` per route and direction, effective from ``valid_from`` until ``redrawn_on`` (nullable).

    Points with invalid coordinates and zero-length shapes are ignored. Among shapes with the same
    date the longest is used, since shapes are more likely to be truncated than too long.
    """

    def has_valid_coordinates(point: Column) -> Column:
        return point.lat.between(-90, 90) & point.lon.between(-180, 180)

    segment_lengths = F.zip_with(
        "points", F.slice("points", 2, F.size("points")), between
    )
    km = (
        F.aggregate(
            segment_lengths,
            F.lit(0.0),
            lambda acc, length_m: acc + F.zeroifnull(length_m),
        )
        / 1_000
    )
    cleaned_shapes = shapes.withColumn(
        "points", F.filter("points", has_valid_coordinates)
    )
    max_lengths = (
        cleaned_shapes.groupBy(*ROUTE_DIRECTION_KEY, "valid_from")
        .agg(F.max(km).alias("km"))
        .filter(F.col("km") > 0)
    )
    # Each window partition holds only one row per effective date.
    return max_lengths.withColumn(
        "redrawn_on",
        F.lead("valid_from").over(
            Window.partitionBy(*ROUTE_DIRECTION_KEY).orderBy("valid_from")
        ),
    )


def compute_vehicle_distance(cleaned: DataFrame, shapes: DataFrame) -> DataFrame:
    """Aggregate complete trips and their ``vehicle_km`` per route and day, using the shape in effect on that day.

    A trip's direction is the minimum over its records. ``unmeasured_trips`` have no direction or no shape in effect.
    """
    trips = cleaned.groupBy(*TRIP_KEY).agg(F.min("direction_id").alias("direction_id"))
    trip_counts = trips.groupBy(*ROUTE_DAY_KEY, "direction_id").agg(
        F.count("*").alias("trips")
    )
    route_lengths = stage_lookup(compute_route_lengths(shapes)).select(
        F.struct("*").alias("road")
    )
    route, date = F.col("road"), F.col("transit_date")
    validity_conditions = [
        date >= route.valid_from,
        route.redrawn_on.isNull() | (date < route.redrawn_on),
    ]
    return (
        trip_counts.join(
            route_lengths,
            [
                *(F.col(key) == route[key] for key in ROUTE_DIRECTION_KEY),
                *validity_conditions,
            ],
            "left",
        )
        .groupBy(*ROUTE_DAY_KEY)
        .agg(
            F.sum("trips").alias("trips"),
            total(F.when(route.isNull(), F.col("trips"))).alias("unmeasured_trips"),
            total(route.km * F.col("trips")).alias("vehicle_km"),
        )
    )
