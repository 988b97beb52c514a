"""Compute the fewest rides and the earliest arrival from each agency's hub to its other stops.

Both searches relax one label per stop, adding one ride per round, until no label improves. Each round takes
a running minimum of the boarding labels along a trip to produce candidate labels for later calls, so a trip's
cost is linear rather than quadratic in its calls (RAPTOR, by Delling, Pajor and Werneck). Agencies that fit
in one task are searched in memory; larger ones use joins and window functions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.operators.ordering import BySize, first_per_key
from transitloom.workspace import stage, stage_lookup, stage_with_metric

STOP_KEY = ["agency", "stop_id"]
RUN_KEY = ["agency", "trip_id"]
TIME_COLUMNS = ["arrival_seconds", "departure_seconds"]

_REACHED_SCHEMA = "agency STRING, stop_id STRING, hub_stop_id STRING, best INT"
_UNREACHABLE = 2**31


def find_hubs(calls: DataFrame) -> DataFrame:
    """Return each agency's ``hub_stop_id``: the stop with the most trips, breaking ties by lowest ID."""
    trip_counts = calls.groupBy(*STOP_KEY).agg(
        F.count_distinct("trip_id").alias("trips")
    )
    busiest = first_per_key(trip_counts, ["agency"], [F.desc("trips"), "stop_id"])
    return busiest.select("agency", F.col("stop_id").alias("hub_stop_id"))


def fewest_rides(stop_times: DataFrame) -> DataFrame:
    """Return the fewest rides from the hub to each stop, ignoring times and calendars; null if unreachable."""
    return _search(stop_times, start=0, timed=False).withColumnRenamed("best", "rides")


def earliest_arrivals(stop_times: DataFrame, start_seconds: int) -> DataFrame:
    """Return the earliest arrival time at each stop for a rider starting from the hub at ``start_seconds``."""
    return _search(stop_times, start=start_seconds, timed=True).withColumnRenamed(
        "best", "earliest_seconds"
    )


def _search(stop_times: DataFrame, start: int, timed: bool) -> DataFrame:
    def search_agency(agency_calls: pa.Table) -> pa.Table:
        return _search_in_memory(agency_calls, start, timed)

    calls = stop_times.select(
        *RUN_KEY, "stop_id", "stop_sequence", *(TIME_COLUMNS if timed else [])
    ).dropna()
    agencies = BySize.of_staged(calls, ["agency"]).map(
        lambda df: df.join(stage_lookup(find_hubs(df)), "agency", "left")
    )
    results = agencies.map(
        lambda small: small.groupBy("agency").applyInArrow(
            search_agency, _REACHED_SCHEMA
        ),
        lambda large: _search_by_joins(stage(large), start, timed),
    )
    return results.together()


def _search_by_joins(calls: DataFrame, start: int, timed: bool) -> DataFrame:
    best, trip_label, (arrival, departure) = (
        F.col("best"),
        F.col("aboard"),
        map(F.col, TIME_COLUMNS),
    )
    boarding_label = F.when(departure >= best, departure) if timed else best
    candidate = F.when(arrival >= trip_label, arrival) if timed else trip_label + 1
    earlier_calls = (
        Window.partitionBy(*RUN_KEY)
        .orderBy("stop_sequence")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    new_best = F.least(F.min(best), F.min("offer"))

    stops = stage(calls.select(*STOP_KEY, "hub_stop_id").distinct())
    origins = stops.filter(F.col("stop_id") == F.col("hub_stop_id")).select(*STOP_KEY)
    reached = origins.withColumns({"best": F.lit(start), "improved": F.lit(True)})
    improved = True
    while improved:
        frontier = reached.filter("improved")
        boarded = stage_lookup(
            calls.join(frontier, STOP_KEY)
            .filter(boarding_label.isNotNull())
            .select(*RUN_KEY)
            .distinct()
        )
        candidates = (
            calls.join(boarded, RUN_KEY, "semi")
            .join(frontier, STOP_KEY, "left")
            .withColumn("aboard", F.min(boarding_label).over(earlier_calls))
            .select(*STOP_KEY, candidate.alias("offer"))
            .dropna()
        )
        merged = reached.unionByName(candidates, allowMissingColumns=True).groupBy(
            *STOP_KEY
        )
        updated = merged.agg(
            new_best.alias("best"),
            (~new_best.eqNullSafe(F.min(best))).alias("improved"),
        )
        reached, improved = stage_with_metric(updated, F.bool_or("improved"))
    return stops.join(reached, STOP_KEY, "left").drop("improved")


def _search_in_memory(calls: pa.Table, start: int, timed: bool) -> pa.Table:
    stops = calls["stop_id"].combine_chunks().dictionary_encode()
    trip = (
        calls["trip_id"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype("int64")
    )
    sort_key = trip * 2 * _UNREACHABLE + calls["stop_sequence"].to_numpy()
    order = np.argsort(sort_key)
    trip = trip[order]
    sort_key = sort_key[order]
    stop = stops.indices.to_numpy()[order]
    arrival, departure = (
        calls[name].to_numpy()[order].astype("int64") if timed else None
        for name in TIME_COLUMNS
    )
    prev_index = np.searchsorted(sort_key, sort_key) - 1
    has_prev = (prev_index >= 0) & (trip[prev_index] == trip)
    # Offset each trip's values below all earlier trips so that a single running minimum resets at trip boundaries.
    offset = trip * 2 * _UNREACHABLE

    best = np.full(len(stops.dictionary), _UNREACHABLE)
    best[stops.dictionary.index(calls["hub_stop_id"][0]).as_py()] = start
    while True:
        boarding_label = (
            np.where(departure >= best[stop], departure, _UNREACHABLE)
            if timed
            else best[stop]
        )
        trip_label = np.where(
            has_prev,
            (np.minimum.accumulate(boarding_label - offset) + offset)[prev_index],
            _UNREACHABLE,
        )
        candidate = (
            np.where(arrival >= trip_label, arrival, _UNREACHABLE)
            if timed
            else trip_label + 1
        )
        if not (candidate < best[stop]).any():
            break
        np.minimum.at(best, stop, candidate)

    agency, hub = (
        pa.repeat(calls[name][0], len(best)) for name in ("agency", "hub_stop_id")
    )
    values = pa.array(best.astype("int32"), mask=best == _UNREACHABLE)
    return pa.table(
        {
            "agency": agency,
            "stop_id": stops.dictionary,
            "hub_stop_id": hub,
            "best": values,
        }
    )
