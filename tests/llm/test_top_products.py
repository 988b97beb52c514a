"""Tests for the pruned top-k inner-product search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows
from transitloom.llm import bucket_search
from transitloom.llm.bucket_search import NO_THRESHOLD, Block, search_block
from transitloom.llm.top_products import top_inner_products
from transitloom.llm.vectors import quantize


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for rank, vec_id in enumerate(ranked[:k], 1):
            yield dict(
                query_id=query_id, rank=rank, vec_id=vec_id, score=scores[vec_id]
            )


def run_top_k_search(vectors, n_queries, k):
    columns = {
        "vec_id": range(len(vectors)),
        "vector": pa.array(vectors, pa.list_(pa.int64())),
    }
    block = Block.of(pa.table(columns))
    scores, ids = search_block(block.take(slice(n_queries)), block, k)
    hit_indices = zip(*np.nonzero(scores > NO_THRESHOLD))
    return [
        dict(query_id=row, rank=col + 1, vec_id=ids[row, col], score=scores[row, col])
        for row, col in hit_indices
    ]


def make_random_vectors(count, dimensions, length_spread):
    rng = np.random.default_rng(8)
    directions = rng.normal(size=(count, dimensions))
    norms = 60 * rng.lognormal(0, length_spread, (count, 1))
    return (
        np.round(directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms)
        .astype(int)
        .tolist()
    )


@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.integers(10**9, 10**9 + 2), max_size=3),
        min_size=1,
        max_size=25,
    )
)
def test_tied_zero_negative_and_large_scores_are_exact(vectors):
    vectors_by_id = dict(enumerate(vectors))
    assert run_top_k_search(vectors, len(vectors), 3) == list(
        brute_force_top_k(vectors_by_id, vectors_by_id, 3)
    )


@pytest.mark.parametrize("dimensions, length_spread", [(3, 0.0), (2, 0.01), (24, 1.0)])
def test_coordinate_and_norm_pruning_skips_most_products_without_losing_results(
    monkeypatch, dimensions, length_spread
):
    product_counts = []
    original_exact_products = bucket_search._exact_products

    def spy_exact_products(queries, vectors):
        product_counts.append(len(queries.ids) * len(vectors.ids))
        return original_exact_products(queries, vectors)

    monkeypatch.setattr(bucket_search, "_exact_products", spy_exact_products)
    vectors = make_random_vectors(20_000, dimensions, length_spread)
    assert run_top_k_search(vectors, 25, 2) == list(
        brute_force_top_k(dict(enumerate(vectors)), range(25), 2)
    )
    assert sum(product_counts) < 0.25 * 25 * len(vectors)


@pytest.mark.usefixtures("scattered")
def test_multi_block_search_matches_brute_force(spark):
    vectors = dict(
        enumerate(
            make_random_vectors(2000, 6, 0.5)
            + [[90, -90, 90, 0, 0, 1]] * 1000
            + [[], [0] * 6, [500]]
        )
    )
    vectors[4040] = [2**40]
    invalid_rows = [(4000, None), (4020, [1, None]), (None, [900] * 6)]
    rows = [*vectors.items(), *invalid_rows, (20, vectors[20])]
    df = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>").withColumn(
        "norm", F.lit("other")
    )
    result_df = top_inner_products(df.filter("vec_id % 20 = 0"), df, 4, block_rows=100)
    assert_rows(
        result_df,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 4
        ),
    )


@pytest.mark.parametrize("k", [2, 40])
def test_ranks_large_norm_vectors_when_scores_overflow_int64(spark, k):
    large_norm_vectors = [
        [256 * 2 * 10**7],
        [2**62, 1 - 2**62],
        [2**62, 2**62],
        [2**62, 2**62, 1],
        [-(2**63)],
        [2**63 - 1],
    ]
    vectors = dict(
        enumerate([*make_random_vectors(20, 3, 0.5), [1], [], *large_norm_vectors])
    )
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id BIGINT, vector ARRAY<BIGINT>"
    )
    exact_rows = brute_force_top_k(vectors, vectors, k)
    expected = [
        row if -(2**63) <= row["score"] < 2**63 else row | {"score": None}
        for row in exact_rows
    ]
    assert_rows(top_inner_products(df, df, k), expected)


def test_handles_fewer_than_k_vectors_and_non_finite_components(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [-1.0, 1.0]),
        (2, [float("nan"), 1.0]),
        (3, [float("-inf"), 1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id BIGINT, raw ARRAY<DOUBLE>").withColumn(
        "vector", quantize("raw", 256)
    )
    assert_rows(
        top_inner_products(df, df, 5),
        brute_force_top_k({0: [128, -1], 1: [-256, 256]}, (0, 1), 5),
    )


@pytest.mark.parametrize("k", [1, 3, 20])
def test_supports_finite_components_of_any_magnitude(spark, k):
    raw_vectors = [
        [1.0, 0.0],
        [9.0, 1e17],
        [2.0, 1.0],
        [0.0, 1e300],
        [-1.0, -1e300],
        [3.0, -1e17],
        [0.5, 3e38],
        [0.0, -1e299],
    ]
    df = spark.createDataFrame(
        list(enumerate(raw_vectors)), "vec_id BIGINT, raw ARRAY<DOUBLE>"
    )
    df = df.withColumn("vector", quantize("raw", 256))
    exact_rows = brute_force_top_k(
        {
            vec_id: [int(256 * x) for x in vector]
            for vec_id, vector in enumerate(raw_vectors)
        },
        range(len(raw_vectors)),
        k,
    )
    expected = [
        row if abs(row["score"]) < 2**63 else row | {"score": None}
        for row in exact_rows
    ]
    assert expected[0] == dict(query_id=0, rank=1, vec_id=1, score=589_824)
    assert_rows(top_inner_products(df, df, k), expected)
