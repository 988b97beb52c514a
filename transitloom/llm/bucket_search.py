"""Task-local top-k inner product search of a query block against a vector block."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from transitloom.llm.arrays import ranges

NO_THRESHOLD = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max

# Inner products cannot overflow int64 if both norms are below this. Larger norms require `search_unbounded`.
LARGE_NORM = 3e9

_BUCKET_VECTORS = 256

# Approximate cost of a standalone inner product relative to one within a matrix multiplication.
_SINGLE_PRODUCT_COST = 8

# Below this local cosine threshold, coordinate pruning removes too few candidates to justify sorting the bucket.
_MIN_COSINE_FOR_COORDINATES = 0.5

# Bounds are widened by more than any rounding error, so pruning never drops a tie.
_TOLERANCE = 1e-7


class Block(NamedTuple):
    """Integer-valued vectors stored as matrix rows, with their ids and L2 norms."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """Build a block from the ``vec_id`` and ``vector`` columns, zero-padding vectors to a common dimension."""
        lists = table["vector"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        components = lists.flatten().to_numpy()
        matrix = np.zeros((len(table), sizes.max(initial=1)), components.dtype)
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
        return cls(table["vec_id"].to_numpy(), matrix, np.linalg.norm(matrix, axis=1))

    def take(self, rows: np.ndarray | slice) -> "Block":
        """Return a block containing the selected rows."""
        return Block(*(column[rows] for column in self))

    def as_integers(self) -> "Block":
        """Cast the components to int64, which is always safe for norms below `LARGE_NORM`."""
        return self._replace(matrix=self.matrix.astype(np.int64, copy=False))

    def widened(self, other: "Block") -> "Block":
        """Zero-pad the vectors to at least the dimension of ``other``."""
        pad_width = max(0, other.matrix.shape[1] - self.matrix.shape[1])
        return self._replace(matrix=np.pad(self.matrix, ((0, 0), (0, pad_width))))


def search_block(
    queries: Block, vectors: Block, k: int, thresholds: np.ndarray | int = NO_THRESHOLD
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top ``k`` vectors that meet its score threshold.

    Unfilled slots have the score `NO_THRESHOLD`. Buckets are scanned in descending norm order, so the thresholds
    have already tightened when the low-norm buckets are reached.
    """
    queries, vectors = (
        queries.widened(vectors).as_integers(),
        vectors.widened(queries).as_integers(),
    )
    vectors = vectors.take(np.lexsort((vectors.ids, -vectors.norms)))
    scores = np.full((len(queries.ids), k), NO_THRESHOLD)
    ids = np.full((len(queries.ids), k), _NO_ID)
    for start in range(0, len(vectors.ids), _BUCKET_VECTORS):
        bucket = vectors.take(slice(start, start + _BUCKET_VECTORS))
        rows, columns, products = _search_bucket(
            queries, bucket, np.maximum(thresholds, scores[:, -1])
        )
        candidate_ids = bucket.ids[columns]
        is_better = (candidate_ids != queries.ids[rows]) & (
            (products > scores[rows, -1]) | (candidate_ids < ids[rows, -1])
        )
        _merge_top_k(
            scores, ids, rows[is_better], products[is_better], candidate_ids[is_better]
        )
    return scores, ids


def search_unbounded(
    queries: Block, vectors: Block, k: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (query id, vector id, score) for each query's top ``k`` vectors, with arbitrary-precision scores.

    Floating-point inner products prune most candidates. The rest are scored exactly with Python integers.
    """
    if not len(vectors.ids):
        return
    queries, vectors = queries.widened(vectors), vectors.widened(queries)
    float_matrix = vectors.matrix.astype(float)
    to_python_int = np.frompyfunc(int, 1, 1)
    for query_id, query, norm in zip(*queries):
        candidates = np.flatnonzero(vectors.ids != query_id)
        if len(candidates) > k:
            approx_scores = (float_matrix @ query)[candidates]
            error = norm * vectors.norms[candidates] * _TOLERANCE
            is_finite = np.isfinite(approx_scores) & np.isfinite(error)
            threshold = np.partition(
                np.where(is_finite, approx_scores - error, -np.inf), -k
            )[-k]
            candidates = candidates[~is_finite | (approx_scores + error >= threshold)]
        scores = to_python_int(vectors.matrix[candidates]) @ to_python_int(query)
        for neg_score, vec_id in sorted(zip(-scores, vectors.ids[candidates]))[:k]:
            yield query_id, vec_id, -neg_score


def _search_bucket(
    queries: Block, bucket: Block, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query row, bucket row and inner product of every pair that meets the query's threshold."""
    min_norms = (
        np.maximum(thresholds, 0) / np.maximum(queries.norms, 1) * (1 - _TOLERANCE)
    )
    n_candidates = np.searchsorted(-bucket.norms, -min_norms, "right")
    min_cosines = min_norms / max(bucket.norms[0], 1)
    sparse_rows = np.flatnonzero(
        (n_candidates > 0) & (min_cosines >= _MIN_COSINE_FOR_COORDINATES)
    )
    sparse_rows, rows, columns = _prune_by_coordinate(
        queries,
        bucket,
        sparse_rows,
        min_cosines[sparse_rows],
        n_candidates[sparse_rows],
    )
    products = np.einsum("ij,ij->i", queries.matrix[rows], bucket.matrix[columns])
    meets_threshold = products >= thresholds[rows]

    n_candidates[sparse_rows] = 0
    dense_rows = np.flatnonzero(n_candidates)
    score_matrix = _exact_products(
        queries.take(dense_rows), bucket.take(slice(n_candidates.max(initial=0)))
    )
    match_rows, match_columns = np.nonzero(score_matrix >= thresholds[dense_rows, None])
    return (
        np.concatenate([rows[meets_threshold], dense_rows[match_rows]]),
        np.concatenate([columns[meets_threshold], match_columns]),
        np.concatenate(
            [products[meets_threshold], score_matrix[match_rows, match_columns]]
        ),
    )


def _prune_by_coordinate(
    queries: Block,
    bucket: Block,
    rows: np.ndarray,
    min_cosines: np.ndarray,
    n_candidates: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the queries that are cheaper to prune by largest coordinate than by norm, and their candidate pairs.

    If a vector is within a given angle of the query, their angles to any axis differ by at most that angle.
    """
    if not len(rows):
        return rows, rows, rows
    unit_vectors = bucket.matrix.T / np.maximum(bucket.norms, 1)
    order = np.argsort(unit_vectors)
    # Unit vector coordinates lie in [-1, 1], so spacing the axes 4 apart combines them into one sorted index.
    index = (
        np.take_along_axis(unit_vectors, order, 1)
        + 4 * np.arange(len(unit_vectors))[:, None]
    ).reshape(-1)
    axes = np.abs(queries.matrix[rows]).argmax(axis=1)
    angles, margins = np.arccos(
        np.clip([queries.matrix[rows, axes] / queries.norms[rows], min_cosines], -1, 1)
    )
    starts = np.searchsorted(
        index, 4 * axes + np.cos(np.minimum(angles + margins, np.pi)) - _TOLERANCE
    )
    counts = (
        np.searchsorted(
            index, 4 * axes + np.cos(np.maximum(angles - margins, 0)) + _TOLERANCE
        )
        - starts
    )
    is_cheaper = counts * _SINGLE_PRODUCT_COST < n_candidates
    rows = rows[is_cheaper]
    starts = starts[is_cheaper]
    counts = counts[is_cheaper]
    return rows, np.repeat(rows, counts), order.reshape(-1)[ranges(starts, counts)]


def _exact_products(queries: Block, vectors: Block) -> np.ndarray:
    """Compute all inner products exactly, using faster float64 routines when every sum fits in 53 bits."""
    if queries.norms.max(initial=0) * vectors.norms.max(initial=0) < 2**52:
        return (queries.matrix.astype(float) @ vectors.matrix.astype(float).T).astype(
            np.int64
        )
    return queries.matrix @ vectors.matrix.T


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    products: np.ndarray,
    offered: np.ndarray,
):
    """Merge new candidates into each query's top-k ``scores`` and ``ids`` in place."""
    k = scores.shape[1]
    updated_rows = np.unique(rows)
    rows = np.concatenate([np.repeat(updated_rows, k), rows])
    products = np.concatenate([scores[updated_rows].reshape(-1), products])
    offered = np.concatenate([ids[updated_rows].reshape(-1), offered])
    order = np.lexsort((offered, ~products, rows))
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    scores[updated_rows], ids[updated_rows] = products[top_k], offered[top_k]
