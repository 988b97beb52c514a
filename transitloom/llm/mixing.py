"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document is included at least once. For the remaining 0.4,
documents are ranked by random odds divided by inclusion odds and selected in ascending order until the sample
size is reached. Unlike Bernoulli sampling, this meets each target while still allowing unequal inclusion
probabilities. Sample size uses the same unit as document size, so sizes of 1 give a fixed document count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.llm.columns import unique_column_name
from transitloom.llm.numbering import number_rows
from transitloom.llm.staging import keeps_only_result
from transitloom.workspace import stage, stage_lookup


def round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, with sources ordered by code point and nulls last."""
    sources = number_rows(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")), "place"
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    preference: Column,
    budget: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` (the number of times a row is sampled), ``source_size`` and ``target`` to ``docs``.

    ``budget`` times the total size is allocated across sources by ``weight``. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources. A source's
    sampled size is within half a document of its target. Within a source, the odds of an extra copy are
    proportional to ``preference``. The random draw depends only on ``doc_id`` and ``seed``.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null and negative
    sizes are treated as 0. Documents without a positive preference rank last. Rows with duplicate ids, including
    null, are counted separately but share one random draw. Other columns are preserved unless their names collide
    with an output column. Empty input returns an empty result.
    """
    doc_attributes = F.struct(
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.greatest(F.nanvl(preference.cast("double"), F.lit(0.0)), F.lit(1e-30)).alias(
            "preference"
        ),
        random_odds(F.col("doc_id"), seed).alias("random_odds"),
    )
    plans = _plan_sources(
        docs.select("source", doc_attributes.alias("_doc")), weights, budget, max_copies
    )
    doc_col = unique_column_name(docs, "doc")
    plan_col = unique_column_name(docs, "plan")
    doc, plan = F.col(doc_col), F.col(plan_col)
    rank = _pareto_rank(doc, plan)
    is_sampled = (_rank_bin(rank, plan) < plan.edge_bin) | (rank <= plan.last_rank)
    copies = plan.whole_copies + F.when(is_sampled, 1).otherwise(0)
    docs_with_plans = _join_source_struct(
        docs.withColumn(doc_col, doc_attributes), plans, plan_col
    )
    output_columns = {
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": copies,
    }
    return docs_with_plans.withColumns(output_columns).drop(doc_col, plan_col)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the count in ``count_col``, then drop that column."""
    return df.withColumn(
        count_col, F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))
    ).drop(count_col)


def random_odds(key: Column, seed: int) -> Column:
    """Hash an integer key to a deterministic uniform value ``u`` in (0, 1) and return the odds ``u / (1 - u)``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), key.cast("long")), 12) + 0.5
    ) / 2**52
    return uniform / (1 - uniform)


def _pareto_rank(doc: Column, plan: Column) -> Column:
    """Return random odds divided by inclusion odds, or null if whole copies already meet the source's target."""
    return F.try_divide(doc.random_odds, plan.odds_per_preference * doc.preference)


def _rank_bin(rank: Column, plan: Column) -> Column:
    return F.floor(plan.bins * (1 - 1 / (1 + rank)))


def _join_source_struct(
    df: DataFrame, source_df: DataFrame, struct_col: str
) -> DataFrame:
    """Left join the per-source columns as a single struct. Spark splits the join's partitions for skewed sources."""
    source_structs = source_df.select(F.struct("*").alias(struct_col))
    return df.drop(struct_col).join(
        source_structs, F.col("source").eqNullSafe(F.col(struct_col).source), "left"
    )


@keeps_only_result
def _plan_sources(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with the parameters that determine whether a document is sampled.

    To avoid sorting an entire source, the sizes of its ``n`` documents are aggregated into about ``sqrt(n)``
    rank bins, and only the bin containing the sample cutoff is sorted.
    """
    docs = stage(docs)
    doc, plan = F.col("_doc"), F.col("_plan")
    sources = docs.groupBy("source").agg(
        F.sum(doc.size).alias("source_size"),
        F.sum(doc.size * doc.preference).alias("preferred_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("bins"),
    )
    weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = _join_source_struct(sources, weights, "weight").withColumn(
        "weight", F.greatest("weight.weight", F.lit(0.0))
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plans = stage_lookup(
        _allocate_budget(stage(sources), budget, max_copies).withColumns(
            {
                "whole_copies": F.floor(rate),
                "sample_size": F.col("target") - F.floor(rate) * F.col("source_size"),
                "odds_per_preference": rate
                % 1
                / (1 - rate % 1)
                * F.try_divide("source_size", "preferred_size"),
            }
        )
    )

    rank = _pareto_rank(doc, plan)
    ranked = (
        _join_source_struct(docs, plans, "_plan")
        .select(
            "source",
            "_doc.size",
            "_plan.sample_size",
            rank.alias("rank"),
            _rank_bin(rank, plan).alias("bin"),
        )
        .filter(F.col("rank").isNotNull())
    )
    bins = _with_cumulative_size(ranked, "bin", "sample_size")
    remaining = F.col("sample_size") - F.col("before")
    cutoff_bins = stage_lookup(
        bins.filter((remaining >= 0) & (remaining < F.col("size"))).select(
            "source", "bin", remaining.alias("room")
        )
    )
    cutoff_bin_docs = _join_source_struct(ranked, cutoff_bins, "edge").filter(
        F.col("bin") == F.col("edge.bin")
    )
    reduces_error = F.col("before") + F.col("size") / 2 < F.col("edge.room")
    cutoffs = (
        _with_cumulative_size(cutoff_bin_docs, "rank", "edge")
        .groupBy("source")
        .agg(
            F.max("edge.bin").alias("edge_bin"),
            F.max(F.when(reduces_error, F.col("rank"))).alias("last_rank"),
        )
    )
    return _join_source_struct(plans, cutoffs, "end").select(
        *plans.columns, "end.edge_bin", "end.last_rank"
    )


def _with_cumulative_size(
    df: DataFrame, order_col: str, passthrough_col: str
) -> DataFrame:
    """Sum ``size`` by source and ``order_col``, and add the exclusive running total per source as ``before``."""
    totals = df.groupBy("source", order_col, passthrough_col).agg(
        F.sum("size").alias("size")
    )
    return totals.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
        - F.col("size"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, increasing the size per unit weight until capped sources' excess is allocated."""
    cap = F.col("source_size").cast("double") * max_copies
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = next_size_per_weight
