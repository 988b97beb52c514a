"""Cluster stops by their time-of-day boarding profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.operators.cleaning import filled

# Inclusive range of scheduled hours for each period; all other hours are night.
DAY_PERIODS = {"morning": (5, 9), "midday": (10, 14), "afternoon": (15, 18)}
SHARE_COLUMNS = [*DAY_PERIODS, "night"]

MIN_BOARDINGS = 50


def boarding_shares(cleaned: DataFrame) -> DataFrame:
    """Compute the share of boardings per period of the day for each stop with at least `MIN_BOARDINGS`."""
    hour = F.hour("scheduled_time")
    boardings = F.col("boardings")
    period = F.coalesce(
        *(F.when(hour.between(*bounds), name) for name, bounds in DAY_PERIODS.items()),
        F.lit("night")
    )
    shares = (
        (total(F.when(F.col("part") == name, boardings)) / F.sum(boardings)).alias(name)
        for name in SHARE_COLUMNS
    )
    return (
        cleaned.filter(filled("stop_id", "scheduled_time") & (boardings > 0))
        .withColumn("part", period)
        .groupBy("agency", "stop_id")
        .agg(F.sum(boardings).alias("boardings"), *shares)
        .filter(boardings >= MIN_BOARDINGS)
        .drop("boardings")
    )


def with_clusters(shares: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Add each stop's k-means ``cluster``. ``shares`` is read several times, so it should be staged."""
    if shares.isEmpty():
        return shares.withColumn("cluster", F.lit(0))
    features = shares.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    return (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster")
        .fit(features)
        .transform(features)
        .drop("features")
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the mean boarding shares and stop count of each cluster."""
    return clustered.groupBy("cluster").agg(
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
        F.count("*").alias("stops")
    )
