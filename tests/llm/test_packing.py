"""Tests for best-fit bin packing with multiple sequence lengths."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect, group_by_key
from transitloom.llm.packing import best_fit_decreasing, pack_documents

COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


def assert_valid_packing(rows, lengths, costs):
    """Assert that each document is fully packed exactly once and each sequence uses the smallest capacity that fits."""
    for chunks in group_by_key(rows, "sequence_id").values():
        chunks.sort(key=lambda chunk: chunk.offset)
        *offsets, total_length = itertools.accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert [chunk.offset for chunk in chunks] == offsets
        assert {chunk.capacity for chunk in chunks} == {
            min(size for size in costs if size >= total_length)
        }
    max_length = max(costs)
    expected_chunks = [
        (str(doc_id), start, min(size - start, max_length))
        for doc_id, size in lengths
        for start in range(0, size, max_length)
    ]
    assert sorted((str(row.doc_id), row.start, row.length) for row in rows) == sorted(
        expected_chunks
    )
    assert len(group_by_key(rows, "doc_id", "copy", "start", "length")) == len(rows)


@given(
    st.lists(st.integers(1, 32), max_size=40).map(
        lambda lengths: sorted(lengths, reverse=True)
    )
)
def test_bin_assignments_match_linear_search(lengths):
    free_space, expected = [], []
    for i, length in enumerate(lengths):
        if not any(space >= length for space in free_space):
            sizes = [size for size in COSTS if size >= length]
            free_space.append(
                min(sizes, key=lambda size: COSTS[size] / min(size, sum(lengths[i:])))
            )
        expected.append(
            min(
                (space, bin_id)
                for bin_id, space in enumerate(free_space)
                if space >= length
            )[1]
        )
        free_space[expected[-1]] -= length
    assert best_fit_decreasing(lengths, COSTS)[0].tolist() == expected


def test_opens_bin_with_lowest_cost_per_token_then_shrinks_to_fit():
    assert [
        array.tolist() for array in best_fit_decreasing([20, 11, 7, 7, 7], COSTS)
    ] == [
        [0, 0, 1, 1, 2],
        [0, 20, 0, 7, 0],
        [32, 16, 8],
    ]
    assert best_fit_decreasing([10, 10], {10: 12.0, 16: 16.0})[2].tolist() == [10, 10]


@pytest.mark.usefixtures("scattered")
def test_packs_edge_case_rows_with_high_utilization_across_shards(spark):
    rng = random.Random(6)
    lengths = [(doc_id, int(rng.lognormvariate(2, 1))) for doc_id in range(3000)]
    lengths += [(-1, 64), (-2, 5000), (-3, 9), (-3, 9), (None, 4), (None, 4), (-4, -7)]
    docs = spark.createDataFrame(
        [*lengths, (-5, None)], "doc_id BIGINT, count INT"
    ).withColumn("size", F.lit("other"))
    rows, repartitioned_rows = (
        collect(pack_documents(df, F.col("count"), COSTS, 500))
        for df in (docs, docs.repartition(3))
    )
    assert_valid_packing(rows, lengths, COSTS)
    assert sorted(map(str, rows)) == sorted(map(str, repartitioned_rows))
    assert sum(row.length for row in rows) > 0.99 * sum(
        row.capacity for row in rows if row.offset == 0
    )


def test_heavily_duplicated_row_is_packed_once_per_copy(spark):
    docs = spark.range(1000).selectExpr("if(id < 700, 7, id) AS doc_id")
    rows = collect(pack_documents(docs, F.lit(5), COSTS, shard_pieces=64))
    assert_valid_packing(rows, [(row.doc_id, 5) for row in docs.collect()], COSTS)
