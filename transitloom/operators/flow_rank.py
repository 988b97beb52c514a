"""Weighted PageRank of the stops in each agency's network of observed bus movements.

A dangling node (a stop with no outgoing edges) distributes its score uniformly, just like the random jump, so it
only scales the result. It is enough to solve ``weight = 1 + damping * inflow`` and normalize per agency.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.numbers import total
from transitloom.operators.ordering import BySize
from transitloom.workspace import stage, stage_with_metric

DAMPING = 0.85

_ITERATIONS_PER_STAGE = 6


def flow_rank(runs: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Compute each stop's ``score``, iterating until no relative change exceeds ``tolerance``.

    Convergence takes over a hundred iterations. Networks that fit in one task are solved in
    memory; larger ones use iterative joins.
    """
    edges = runs.groupBy("agency", "from_stop", "to_stop").agg(
        F.count("*").alias("runs")
    )

    def rank_network(network: pa.Table) -> pa.Table:
        return _rank_in_memory(network, tolerance)

    ranked = BySize.of_staged(edges, ["agency"]).map(
        lambda small: small.groupBy("agency").applyInArrow(
            rank_network, "agency STRING, stop_id STRING, score DOUBLE"
        ),
        lambda large: _rank_by_joins(large, tolerance),
    )
    return ranked.together()


def _rank_in_memory(network: pa.Table, tolerance: float) -> pa.Table:
    stops = pa.concat_arrays(
        network["from_stop"].chunks + network["to_stop"].chunks
    ).dictionary_encode()
    source, target = stops.indices.to_numpy().reshape(2, -1)
    runs = network["runs"].to_numpy()
    share = DAMPING * runs / np.bincount(source, runs)[source]
    weight = np.ones(len(stops.dictionary))
    previous_weight = 0.0
    while (1 - previous_weight / weight).max() > tolerance:
        weight, previous_weight = (
            1 + np.bincount(target, share * weight[source], len(weight)),
            weight,
        )
    agency = pa.repeat(network["agency"][0], len(weight))
    return pa.table(
        {"agency": agency, "stop_id": stops.dictionary, "score": weight / weight.sum()}
    )


def _rank_by_joins(edges: DataFrame, tolerance: float) -> DataFrame:
    stop_key = ["agency", "stop_id"]
    outgoing = edges.withColumnRenamed("from_stop", "stop_id")
    totals = outgoing.groupBy(*stop_key).agg(F.sum("runs").alias("all_runs"))
    shares = outgoing.join(stage(totals), stop_key).withColumn(
        "share", DAMPING * F.col("runs") / F.col("all_runs")
    )
    stops = edges.select(
        "agency", F.explode(F.array("from_stop", "to_stop")).alias("stop_id")
    ).distinct()
    # A self-loop with a null share preserves each stop and its previous weight in every iteration.
    links = stage(
        shares.unionByName(
            stops.withColumn("to_stop", F.col("stop_id")), allowMissingColumns=True
        )
    )
    weight, share = F.col("weight"), F.col("share")
    weights = stops.withColumn("weight", F.lit(1.0))
    max_change = 1.0
    while max_change > tolerance:
        for _ in range(_ITERATIONS_PER_STAGE):
            inflows = links.join(weights, stop_key).groupBy(
                "agency", F.col("to_stop").alias("stop_id")
            )
            weights = inflows.agg(
                (1 + total(share * weight)).alias("weight"),
                F.max(F.when(share.isNull(), weight)).alias("before"),
            )
        weights, max_change = stage_with_metric(
            weights, F.max(1 - F.col("before") / weight)
        )
    sums = weights.groupBy("agency").agg(F.sum(weight).alias("all_weight"))
    return weights.join(stage(sums), "agency").select(
        *stop_key, (weight / F.col("all_weight")).alias("score")
    )
