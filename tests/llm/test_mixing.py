"""Tests for source size targets and Pareto order sampling against a per-source sort."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect, group_by_key
from transitloom.llm.mixing import (
    round_robin_weights,
    mix_sources,
    random_odds,
    repeat_rows,
)


def expected_targets(sizes):
    """Allocate 150% of the total size by round-robin weights 3, 1, 2, capping each source at twice its size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_targets_are_met(rows):
    rows_by_source = {
        source: source_rows
        for (source,), source_rows in group_by_key(rows, "source").items()
    }
    sizes = {
        source: sum(row.size or 0 for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(0 <= row.copies <= 2 for row in source_rows)
        sampled_size = sum(row.copies * (row.size or 0) for row in source_rows)
        assert (
            abs(sampled_size - target) <= max(row.size or 0 for row in source_rows) / 2
        )


@pytest.mark.usefixtures("scattered")
def test_samples_lowest_ranked_rows_until_closest_to_target(spark):
    rng = random.Random(7)
    sources = ["hot"] * 30 + ["a", "B", "é", "￿", "🙂", "", None] * 2 + ["b", "c"] * 6
    rows = [
        (doc_id, rng.choice(sources), int(rng.lognormvariate(4, 1)))
        for doc_id in range(4000)
    ]
    rows += [(-1, "wordless", 0), (-2, "a", None), (-3, "single", 40)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, size BIGINT")
    docs = docs.withColumns(
        {"liking": F.abs("doc_id") % 5 + 1, "odds": random_odds(F.col("doc_id"), 0)}
    )
    docs = docs.withColumns(
        {name: F.lit("other") for name in ("target", "copies", "weight", "rank", "bin")}
    )
    mixed = collect(
        mix_sources(
            docs,
            round_robin_weights(docs, (3, 1, 2)),
            F.col("size"),
            F.col("liking"),
            1.5,
            2,
        )
    )
    assert_targets_are_met(mixed)
    assert {row.key("weight", "rank", "bin") for row in mixed} == {("other",) * 3}
    for source_rows in group_by_key(
        [row for row in mixed if row.size], "source"
    ).values():
        full_copies, remaining_budget = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        for row in sorted(source_rows, key=lambda row: row.odds / row.liking):
            assert row.copies == full_copies + (row.size / 2 < remaining_budget)
            remaining_budget -= row.size


def test_unit_sizes_yield_exact_sample_size_with_requested_odds(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'only' AS source", "if(id % 2 = 0, 4, 1) AS liking"
    )
    weights = spark.createDataFrame(
        [("only", 1), ("absent", 5)], "source STRING, weight INT"
    )
    sample = collect(
        repeat_rows(
            mix_sources(docs, weights, F.lit(1), F.col("liking"), budget=0.35), "copies"
        )
    )
    assert len(sample) == 14_000
    assert np.sum([row.liking == 4 for row in sample]) / 20_000 == pytest.approx(
        0.5, abs=0.01
    )


def test_counts_duplicate_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a", 1.0),
        (1, "a", 1.0),
        (None, "a", 1.0),
        (2, "a", None),
        (3, "b", 1.0),
        (4, "c", 1.0),
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, liking DOUBLE")
    weights = spark.createDataFrame(
        [("a", 2.0), ("b", None)], "source STRING, weight DOUBLE"
    )
    mixed = mix_sources(docs, weights, F.lit(10), F.col("liking"), budget=0.5)
    assert sorted(
        str(row.doc_id) for row in repeat_rows(mixed, "copies").collect()
    ) == ["1", "1", "None"]
