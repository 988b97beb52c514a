"""Origin-destination flows, estimated from boardings and alightings alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.operators.cleaning import TRIP_KEY, trip_ordering, filled
from transitloom.operators.ordering import CHUNK_COLUMN, BySize
from transitloom.operators.rides import follow_riders
from transitloom.partitioning import repartition_for_explode, get_parallelism
from transitloom.workspace import stage

_FLOW_KEY = ["agency", "route_id", "from_stop", "to_stop"]
_CALL_COLUMNS = ["stop_id", "share", "boarding"]

_MAX_TASKS_PER_ROUTE = 256


def origin_destination(trips: BySize) -> DataFrame:
    """Estimate riders per route and stop pair, assuming everyone on board is equally likely to alight.

    Window functions compute the share of riders alighting at each record. A single pass over the sorted
    records then allocates riders to destinations, keeping one on-board count per origin stop.
    """
    counts = (
        F.greatest(column, F.lit(0)).cast("long").alias(column)
        for column in ("boardings", "alightings")
    )
    columns = ["record_id", *TRIP_KEY, "stop_sequence", "stop_id", *counts]
    calls = trips.map(
        lambda df: df.filter(filled("stop_sequence", "stop_id")).select(*columns)
    )
    flows = calls.map(_whole_trip_flows, _split_trip_flows).together()
    return (
        flows.groupBy(*_FLOW_KEY)
        .agg(F.sum("riders").alias("riders"))
        .filter(F.col("riders") > 0)
    )


def _with_passenger_turnover(calls: DataFrame) -> DataFrame:
    """Add the ``share`` of riders alighting at each record and the number ``boarding`` afterwards."""
    ordering = trip_ordering()
    boardings = F.col("boardings")
    alightings = F.col("alightings")
    df = ordering.running_sum(calls, "balance", boardings - alightings)
    df = ordering.running_min(
        df, "lowest", F.least(F.col("balance") - boardings, F.lit(0))
    )
    df = ordering.previous(df, arriving=F.col("balance") - F.col("lowest"))
    df = ordering.following(df, next_record=F.col("record_id"))
    has_next = filled("next_record")
    arrival_load = F.col("arriving")
    return df.withColumns(
        {
            "share": F.when(
                has_next & (alightings < arrival_load), alightings / arrival_load
            ).otherwise(1.0),
            "boarding": F.when(has_next, boardings).otherwise(0).cast("double"),
        }
    )


def _whole_trip_flows(calls: DataFrame) -> DataFrame:
    """Compute flows for unchunked trips. Every trip ends empty, so a route's trips can be processed as one sequence."""
    route_key = ["agency", "route_id"]
    sort_key = [*route_key, "transit_date", "trip_id"]
    # At high parallelism, hash partitioning gives each task only a trip or two per route, defeating partial aggregation.
    use_range_partitioning = get_parallelism(calls) > _MAX_TASKS_PER_ROUTE
    turnover = _with_passenger_turnover(
        calls.repartitionByRange(*sort_key)
        if use_range_partitioning
        else calls.repartition(*TRIP_KEY)
    )
    return _compute_partial_flows(
        turnover.sortWithinPartitions(*sort_key, *trip_ordering().order), route_key
    )


def _split_trip_flows(calls: DataFrame) -> DataFrame:
    """Compute flows within each chunk of an oversized trip, then the flows that cross chunk boundaries.

    Sentinel rows with a null stop board one synthetic rider before each chunk and alight everyone after it. For
    cross-chunk riders, a chunk then reduces to a short trip: first the stops where they alight, each with its
    share, then the origin stops whose riders are still on board at the end of the chunk.
    """
    ordering = trip_ordering()
    chunk_key = [*TRIP_KEY, CHUNK_COLUMN]
    turnover = stage(
        _with_passenger_turnover(ordering.split(calls)).select(
            *chunk_key, *ordering.order, *_CALL_COLUMNS, F.lit(0).alias("side")
        )
    )
    sentinels = F.expr("stack(2, -1, 0D, 1D, 1, 1D, 0D) AS (side, share, boarding)")
    padded = turnover.unionByName(
        turnover.select(*chunk_key).distinct().select("*", sentinels),
        allowMissingColumns=True,
    )
    chunk_flows = stage(
        _compute_partial_flows(
            repartition_for_explode(padded, *chunk_key).sortWithinPartitions(
                *chunk_key, "side", *ordering.order
            ),
            chunk_key,
        )
    )

    is_within_chunk = filled("from_stop", "to_stop")
    is_inbound = F.col("from_stop").isNull()
    riders = F.col("riders")
    remaining_riders = F.sum(riders).over(
        Window.partitionBy(*chunk_key, "from_stop").orderBy(
            F.desc_nulls_first("to_stop")
        )
    )
    boundary_flows = chunk_flows.filter(~is_within_chunk).withColumns(
        {
            "stop_id": F.coalesce("from_stop", "to_stop"),
            "share": F.when(is_inbound, riders / remaining_riders).otherwise(0.0),
            "boarding": F.when(is_inbound, 0.0).otherwise(riders),
        }
    )
    by_trip = boundary_flows.filter(filled("stop_id")).repartition(*TRIP_KEY)
    sorted_calls = by_trip.sortWithinPartitions(*chunk_key, "from_stop", "to_stop")
    return (
        chunk_flows.filter(is_within_chunk)
        .drop(CHUNK_COLUMN)
        .unionByName(_compute_partial_flows(sorted_calls, TRIP_KEY))
        .select(*_FLOW_KEY, "riders")
    )


def _compute_partial_flows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return partially aggregated flows for each run of rows with equal keys. The input must be sorted."""
    schema = (
        df.select(*keys)
        .schema.add("from_stop", "string")
        .add("to_stop", "string")
        .add("riders", "double")
    )
    return df.select(*keys, *_CALL_COLUMNS).mapInArrow(follow_riders, schema)
