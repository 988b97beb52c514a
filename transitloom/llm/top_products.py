"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi, Gemulla and Mykytiuk, 2015).

For a query ``q`` whose current k-th best score is ``t``, a vector in a bucket with maximum norm ``l`` is a candidate
only if their cosine similarity reaches the local threshold ``t / (|q| l)``. If that exceeds 1, the whole bucket is
pruned. Otherwise its vectors are pruned either by norm or by how far their direction is from the query's in one
coordinate, whichever leaves less work. Inner products are computed exactly for the remaining candidates.

Neither input is broadcast or collected. Both are partitioned into blocks, and each task searches one vector block
with one query block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from transitloom.llm.bucket_search import (
    LARGE_NORM,
    NO_THRESHOLD,
    Block,
    search_block,
    search_unbounded,
)
from transitloom.llm.vectors import is_finite
from transitloom.workspace import stage, stage_with_metric

# The inner product is `carry * 2**64 + score`. The carry is unbounded, so it is encoded as order-preserving bytes.
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "carry": pa.binary(),
    }
)

# Norms within a band differ by less than this factor, so there are at most a few hundred bands.
_BAND_FACTOR = 1.25

# Number of largest-norm vectors searched first to set each query's initial score threshold.
_SEED_VECTORS = 1024


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer-valued array ``vector``, stored as integers or as doubles of any
    magnitude. Other columns are ignored. A query never matches its own id, and ties are broken by the smaller id.
    Vectors with fewer dimensions are treated as zero-padded. Rows whose id, vector or any component is null or
    non-finite are dropped, and the rest are deduplicated by id. A score that overflows 64 bits is ranked by its exact
    value but returned as null. The result is empty if either input is empty.
    """
    vectors = stage(_prepare_vectors(vectors))
    band = F.floor(F.log(_BAND_FACTOR, F.greatest("norm", F.lit(0.5)))).alias("band")
    bands = vectors.groupBy(band).agg(
        F.max("norm").alias("longest"), F.ceil(F.count("*") / block_rows).alias("parts")
    )
    bands = bands.collect()
    seeds = vectors.where(F.col("norm") < LARGE_NORM)
    seeds = seeds.orderBy(F.desc("norm"), "vec_id").limit(_SEED_VECTORS + k).toArrow()

    @F.arrow_udf("BIGINT")
    def compute_initial_threshold(ids: pa.Array, components: pa.Array) -> pa.Array:
        block = Block.of(pa.table({"vec_id": ids, "vector": components}))
        thresholds = np.full(len(ids), NO_THRESHOLD)
        is_bounded = block.norms < LARGE_NORM
        thresholds[is_bounded] = search_block(
            block.take(is_bounded), Block.of(seeds), k
        )[0][:, -1]
        return pa.array(thresholds)

    seeded_queries = _prepare_vectors(queries).withColumn(
        "floor", compute_initial_threshold("vec_id", "vector")
    )
    required_norm = F.when(
        F.col("floor") > 0, F.col("floor") / F.col("norm") * (1 - 1e-9)
    ).otherwise(0)
    seeded_queries, n_queries = stage_with_metric(
        seeded_queries.withColumn("needed_norm", required_norm), F.count("*")
    )
    min_required_norm = seeded_queries.agg(F.min("needed_norm")).first()[0]
    n_query_blocks = 1 + n_queries // block_rows

    max_norms, part_counts = (
        _band_lookup_map(bands, field, dtype)
        for field, dtype in (("longest", "DOUBLE"), ("parts", "BIGINT"))
    )
    candidate_bands = F.map_keys(
        F.map_filter(max_norms, lambda _, norm: norm >= F.col("needed_norm"))
    )
    query_side = (
        seeded_queries.withColumn("band", F.explode(candidate_bands))
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0), part_counts[F.col("band")] - 1))
        )
        .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)))
    )
    vector_side = (
        vectors.where(F.col("norm") >= F.lit(min_required_norm))
        .withColumn("band", band)
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), part_counts[F.col("band")]))
        .withColumn(
            "query_block",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query_blocks - 1))),
        )
    )

    def search_cogroup(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_tile(
            Block.of(query_table),
            Block.of(vector_table),
            k,
            query_table["floor"].to_numpy(),
        )

    tile_keys = ("band", "part", "query_block")
    cogrouped = query_side.groupBy(*tile_keys).cogroup(vector_side.groupBy(*tile_keys))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("carry"), F.desc("score"), "vec_id"
        )
    )
    fits_int64 = F.col("carry") == F.lit(_encode_sort_key(0))
    return (
        cogrouped.applyInArrow(search_cogroup, from_arrow_schema(_RESULT_SCHEMA))
        .select(
            "query_id",
            rank.alias("rank"),
            "vec_id",
            F.when(fits_int64, F.col("score")).alias("score"),
        )
        .where(F.col("rank") <= k)
    )


def _search_tile(
    queries: Block, vectors: Block, k: int, thresholds: np.ndarray
) -> pa.Table:
    """Find each query's top matches in one tile.

    Uses bucket search where both norms are below ``LARGE_NORM``, and arbitrary-precision scores otherwise.
    """
    is_bounded_query = queries.norms < LARGE_NORM
    is_bounded_vector = vectors.norms < LARGE_NORM
    scores, ids = search_block(
        queries.take(is_bounded_query),
        vectors.take(is_bounded_vector),
        k,
        thresholds[is_bounded_query],
    )
    is_match = scores > NO_THRESHOLD
    columns = [
        queries.ids[is_bounded_query][is_match.nonzero()[0]],
        ids[is_match],
        scores[is_match],
        [_encode_sort_key(0)] * is_match.sum(),
    ]
    rows = []
    for query_block, vector_block in (
        (queries.take(is_bounded_query), vectors.take(~is_bounded_vector)),
        (queries.take(~is_bounded_query), vectors),
    ):
        for query_id, vec_id, score in search_unbounded(query_block, vector_block, k):
            carry = (score + 2**63) >> 64
            rows.append(
                dict(
                    zip(
                        _RESULT_SCHEMA.names,
                        (
                            query_id,
                            vec_id,
                            score - (carry << 64),
                            _encode_sort_key(carry),
                        ),
                    )
                )
            )
    return pa.concat_tables(
        [
            pa.table(columns, _RESULT_SCHEMA.names).cast(_RESULT_SCHEMA),
            pa.Table.from_pylist(rows, _RESULT_SCHEMA),
        ]
    )


def _encode_sort_key(value: int) -> bytes:
    """Encode an integer as order-preserving bytes: a signed length prefix, then its two's complement value."""
    length = (abs(value).bit_length() + 7) // 8
    return (2**15 + (length if value > 0 else -length)).to_bytes(2) + (
        value % 256**length
    ).to_bytes(length)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    element_type = (
        "long"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    valid_df = typed_df.where(F.col("vec_id").isNotNull() & is_finite(F.col("vector")))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _band_lookup_map(bands: list, field: str, dtype: str) -> Column:
    entries = (F.lit(value) for band in bands for value in (band["band"], band[field]))
    return F.create_map(*entries).cast(f"MAP<BIGINT, {dtype}>")
