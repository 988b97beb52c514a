"""Tests for block matrix products and whitening against a dense NumPy reference."""

import math

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import functions as F

from tests.llm.support import write_corpus
from tests.support import collect
from transitloom.llm import jobs, row_blocks
from transitloom.llm.row_blocks import RowBlocks
from transitloom.llm.whitening import Whitening


def table(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id BIGINT, vector ARRAY<DOUBLE>"
    )


def make_gaussian_vectors(count, std_devs):
    rng = np.random.default_rng(count)
    rotation = np.linalg.qr(rng.normal(size=(len(std_devs),) * 2))[0]
    return rng.normal(size=(count, len(std_devs))) * std_devs @ rotation


def assert_whitened(rows, embeddings):
    """Assert that the job output matches a reference computed with exact integer arithmetic and SVD."""
    valid_vectors = {
        vec_id: tuple(math.floor(256 * x) for x in vector)
        for vec_id, vector, *_ in embeddings
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    distinct_vectors, all_vectors = (
        np.array(list(vectors), object)
        for vectors in (set(valid_vectors.values()), valid_vectors.values())
    )
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    k = min(4, distinct_vectors.shape[1])
    rows_by_key = {row.key("vec_id", "component"): row for row in rows}
    assert len(rows) == len(rows_by_key) == k * len(valid_vectors)

    def pivot_column(name):
        return np.array(
            [
                [rows_by_key[vec_id, i + 1][name] for vec_id in valid_vectors]
                for i in range(k)
            ]
        )

    assert (pivot_column("n") == n).all() and (
        pivot_column("deviation") == ((n * all_vectors - sums) ** 2).sum(axis=1)
    ).all()
    assert (
        len(set(pivot_column("identity_error").flat)) == 1
        and rows[0].identity_error < 1e-9
    )
    if n == 1:
        assert {row.key("whitened", "explained") for row in rows} == {(None, None)}
        return
    _, singular_values, components = np.linalg.svd(
        ((n * distinct_vectors - sums) / n).astype(float), full_matrices=False
    )
    expected = (
        components[:k]
        @ ((n * all_vectors - sums) / n).astype(float).T
        / singular_values[:k, None]
        * math.sqrt(n)
    )
    signs = np.sign((expected * pivot_column("whitened")).sum(axis=1, keepdims=True))
    assert pivot_column("whitened") * signs == pytest.approx(expected, abs=1e-8)
    assert pivot_column("explained")[:, 0] == pytest.approx(
        singular_values[:k] ** 2 / (singular_values**2).sum()
    )


@pytest.mark.parametrize("slab_blocks", [25, row_blocks.SLAB_BLOCKS])
@pytest.mark.usefixtures("scattered")
def test_block_products_are_exact_and_distributed_across_partitions(
    spark, monkeypatch, slab_blocks
):
    nonempty_partition_counts = []
    original_multiply = BlockMatrix.multiply

    def spy_multiply(left, right):
        product = original_multiply(left, right)
        nonempty_partition_counts.append(product.blocks.glom().filter(len).count())
        return product

    monkeypatch.setattr(BlockMatrix, "multiply", spy_multiply)
    monkeypatch.setattr(row_blocks, "SLAB_BLOCKS", slab_blocks)
    matrix = np.round(make_gaussian_vectors(400, [90, 50, 20]))
    factor = np.array([[1.0, 2], [0, -3], [5, 1]])
    blocks = RowBlocks(
        table(spark, matrix.tolist()), F.col("vector"), 3, ["vec_id"], block_values=33
    )
    assert blocks.scatter().tolist() == (matrix.T @ matrix).tolist()
    assert sorted(map(tuple, blocks.times(factor, "product").collect())) == list(
        enumerate((matrix @ factor).tolist())
    )
    assert min(nonempty_partition_counts) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_handles_large_mean_duplicate_vectors_and_invalid_rows(spark, tmp_path):
    vectors = (make_gaussian_vectors(300, [9, 5, 3, 2, 1, 0.5]) + 1e12).tolist()
    invalid_vectors = [None, [1.0, None], [math.nan] * 6, [-math.inf, *vectors[0][1:]]]
    embeddings = list(enumerate(vectors + [vectors[5]] * 150 + invalid_vectors))
    tables = write_corpus(spark, tmp_path, embeddings=embeddings)
    assert_whitened(collect(jobs.whitened_embeddings(spark, tables.folder)), embeddings)


def test_handles_tied_variances_ragged_vectors_and_zero_variance_component(spark):
    df = table(
        spark, [[2.0], [2.0, 0.0, 0.0], [-2.0, -0.0], [0.0, 2.0], [0.0, -2.0], []]
    )
    model = Whitening(df, 4)
    assert (model.n, model.explained) == (
        5,
        pytest.approx([0.5, 0.5, 0]),
    ) and model.identity_error() < 1e-12
    whitened = dict(model.apply(df).collect())
    assert whitened[0] == whitened[1] and {
        vector[2] for vector in whitened.values()
    } == {None}
    assert [math.hypot(*whitened[vec_id][:2]) for vec_id in range(6)] == pytest.approx(
        [math.sqrt(2.5)] * 5 + [0]
    )


def test_preserves_duplicate_rows_null_ids_and_colliding_columns(spark):
    df = spark.createDataFrame(
        [(1, [1.0]), (1, [1.0]), (None, [3.0])], "vec_id BIGINT, vector ARRAY<DOUBLE>"
    )
    passthrough_columns = ("label", "labels", "block", "values", "product", "with.dot")
    df = df.withColumns(
        {name: F.lit(name) for name in (*passthrough_columns, "whitened")}
    )
    actual = sorted(collect(Whitening(df, 4).apply(df)), key=lambda row: row.whitened)
    assert [row.key("vec_id", "whitened") for row in actual] == [
        (1, [-1.0]),
        (1, [-1.0]),
        (None, [1.0]),
    ]
    assert {row.key(*passthrough_columns) for row in actual} == {passthrough_columns}


def test_deviation_is_null_on_int64_overflow_without_dropping_rows(spark):
    df = table(spark, [[0.0], [1e15], [-1e15], [3.0]])
    deviations_df = df.select("vec_id", Whitening(df, 1).deviation(F.col("vector")))
    assert dict(deviations_df.collect()) == {0: 9, 1: None, 2: None, 3: 81}
