"""Stop network jobs: walking transfers, nearest weather stations, connectivity, routing and centrality."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from transitloom.functions.clock import HOUR
from transitloom.operators import catalog, journeys, proximity, timetable
from transitloom.operators.components import stop_networks
from transitloom.operators.flow_rank import flow_rank
from transitloom.operators.punctuality import segment_runs
from transitloom.operators.timeline import get_latest_versions
from transitloom.plans.archives import load_archives
from transitloom.plans.counts import load_clean_trips
from transitloom.plans.timetables import DEFAULT_SERVICE_DATE, load_running_stop_times
from transitloom.sources.tables import read_table
from transitloom.workspace import stage


def load_latest_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Load the latest usable archive for each agency."""
    archives = load_archives(spark, tables)
    summaries = catalog.build_catalog(archives)
    return catalog.select_archives(
        archives, stage(get_latest_versions(catalog.usable_versions(summaries)))
    )


def stop_transfer_pairs(
    spark: SparkSession, tables: str, metres: float = proximity.WALK_DISTANCE_M
) -> DataFrame:
    """Find pairs of current stops within walking distance, within and across agencies."""
    return proximity.transfer_pairs(
        stage(timetable.stops(load_latest_archives(spark, tables))), metres
    )


def stop_nearest_station(
    spark: SparkSession, tables: str, metres: float = proximity.STATION_RANGE_M
) -> DataFrame:
    """Find the nearest weather station for each current stop."""
    stops = stage(timetable.stops(load_latest_archives(spark, tables)))
    return proximity.nearest_stations(
        stops, read_table(spark, tables, "weather_stations"), metres
    )


def stop_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the cross-agency stop graph formed by trips and walking transfers."""
    latest_archives = load_latest_archives(spark, tables)
    return stop_networks(
        timetable.stops(latest_archives), timetable.stop_times(latest_archives)
    )


def stop_fewest_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the minimum number of rides to each current stop from its agency's main hub."""
    return journeys.fewest_rides(
        timetable.stop_times(load_latest_archives(spark, tables))
    )


def journey_earliest_arrival(
    spark: SparkSession,
    tables: str,
    date: datetime.date = DEFAULT_SERVICE_DATE,
    start_seconds: int = 7 * HOUR,
) -> DataFrame:
    """Compute the earliest arrival at each stop from the hub, using the timetable in effect on ``date``."""
    return journeys.earliest_arrivals(
        load_running_stop_times(spark, tables, date), start_seconds
    )


def stop_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank stops by centrality in each agency's graph of observed bus movements."""
    return flow_rank(segment_runs(load_clean_trips(spark, tables)))
