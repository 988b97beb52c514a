"""PCA whitening of embeddings using distributed block matrix multiplication.

Raw embeddings are anisotropic, so a few directions dominate every distance. Whitening scales each principal component
to unit variance, giving them equal weight. The centred vectors are split into `RowBlocks`, whose scatter matrix is
small enough to decompose on the driver, and the blocks are then multiplied by the resulting whitening matrix.

Rows are dropped if ``vector`` is null or has a null or non-finite component. Vectors with fewer dimensions are
zero-padded. Duplicate rows are each transformed but count once during fitting. Empty input gives an empty result.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.row_blocks import BLOCK_VALUES, RowBlocks
from transitloom.llm.vectors import is_finite
from transitloom.workspace import stage, stage_with_metric


class _Centre(NamedTuple):
    """A mean stored as a reference vector plus an offset, to preserve precision when the data is far from zero."""

    origin: list[float]
    offset: list[float]

    @classmethod
    def of(cls, vectors: DataFrame, origin: list[float]) -> "_Centre":
        return cls(
            origin,
            _aggregate_per_dimension(
                vectors, _subtract(F.col("vector"), origin), F.avg("value")
            ),
        )

    def subtract(self, vector: Column) -> Column:
        return _subtract(_subtract(vector, self.origin), self.offset)


class Whitening:
    """A whitening transform using the top ``n_components`` principal components of the distinct ``vector`` values.

    - ``n`` is the number of distinct vectors, used as the divisor for all covariances.
    - ``variances`` holds the eigenvalues in descending order, and ``explained`` their explained variance ratios (None
      if the total variance is 0). Repeated eigenvalues get arbitrary orthogonal eigenvectors.
    - ``matrix`` has one column per component whose variance exceeds rounding error: its eigenvector, signed so that
      the largest-magnitude entry is positive, divided by its standard deviation.
    """

    def __init__(
        self, df: DataFrame, n_components: int, block_values: int = BLOCK_VALUES
    ):
        vectors = _filter_finite_vectors(df).select("vector")
        self._width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        self._block_values = block_values
        distinct_df = vectors.select(
            _subtract(F.col("vector"), [0.0] * self._width).alias("vector")
        ).distinct()
        self._distinct, (self.n, origin) = stage_with_metric(
            distinct_df, F.struct(F.count("*"), F.min("vector"))
        )
        self._centre = _Centre.of(self._distinct, origin or [])
        self._centred = self._blocks(self._distinct)

        covariance = self._centred.scatter() / max(self.n, 1)
        eigvals, eigvecs = np.linalg.eigh(covariance)
        eigvals = eigvals[::-1][:n_components]
        eigvecs = eigvecs[:, ::-1][:, :n_components]
        eigvecs = eigvecs * np.sign(
            eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))]
        )
        has_variance = (
            eigvals > np.trace(covariance) * self._width * np.finfo(float).eps
        )
        self.variances = np.where(has_variance, eigvals, 0.0)
        self.explained = (
            (self.variances / np.trace(covariance)).tolist()
            if has_variance.any()
            else [None] * len(eigvals)
        )
        self.matrix = eigvecs[:, has_variance] / np.sqrt(eigvals[has_variance])

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with ``vector`` replaced by ``whitened``. Zero-variance components are null.

        Other columns are preserved, but an existing ``whitened`` column is overwritten. Dimensions beyond those seen
        during fitting are ignored.
        """
        projected = self._project(
            self._blocks(
                _filter_finite_vectors(df), df.drop("vector", "whitened").columns
            )
        )
        masked_vector = F.transform(
            "vector", lambda value, index: F.when(index < self.matrix.shape[1], value)
        )
        return projected.withColumn("vector", masked_vector).withColumnRenamed(
            "vector", "whitened"
        )

    def identity_error(self) -> float:
        """Whiten the distinct vectors and return the maximum absolute error of their covariance from the identity."""
        rank = self.matrix.shape[1]
        if not rank:
            return 0.0
        whitened = stage(self._centred.times(self.matrix, "vector"))
        centred = _Centre.of(whitened, [0.0] * rank).subtract(F.col("vector"))
        covariance = (
            RowBlocks(
                whitened, centred, rank, block_values=self._block_values
            ).scatter()
            / self.n
        )
        return float(np.abs(covariance - np.eye(rank)).max())

    def deviation(self, vector: Column) -> Column:
        """Return ``n**2`` times an integer-valued vector's squared distance from the mean, as an exact BIGINT.

        The result is null if it, or a component of any fitted vector, overflows 64 bits.
        """
        long_value = F.col("value").try_cast("long")
        exact_sum = F.when(
            F.count(long_value) == F.count("*"),
            F.sum(long_value.cast("decimal(38, 0)")),
        )
        sums = _aggregate_per_dimension(self._distinct, F.col("vector"), exact_sum)
        if not sums or None in sums:
            return F.lit(None).cast("long")
        means, remainders = (
            _array_literal(part, "long")
            for part in zip(*(divmod(int(total), self.n) for total in sums))
        )
        offsets = F.zip_with(
            vector,
            means,
            lambda x, mean: F.try_subtract(F.zeroifnull(x).try_cast("long"), mean),
        )
        scaled = F.zip_with(
            offsets,
            remainders,
            lambda x, rem: F.try_subtract(F.try_multiply(x, F.lit(self.n)), rem),
        )
        return F.aggregate(
            scaled,
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
        )

    def _blocks(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> RowBlocks:
        centred = (
            self._centre.subtract(F.slice("vector", 1, self._width))
            if self.n
            else _array_literal([0.0], "double")
        )
        return RowBlocks(df, centred, self._width, passthrough_cols, self._block_values)

    def _project(self, blocks: RowBlocks) -> DataFrame:
        n_zero_variance = len(self.variances) - self.matrix.shape[1]
        return blocks.times(
            np.pad(self.matrix, ((0, 0), (0, n_zero_variance))), "vector"
        )


def _filter_finite_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", F.col("vector").cast("array<double>")).filter(
        is_finite(F.col("vector"))
    )


def _array_literal(values: Sequence[float | int], element_type: str) -> Column:
    """Build an array literal from a single string to avoid one Spark call per element."""
    return F.array_remove(F.split(F.lit(" ".join(map(repr, values))), " "), "").cast(
        f"array<{element_type}>"
    )


def _subtract(vector: Column, values: Sequence[float]) -> Column:
    return F.zip_with(
        vector,
        _array_literal(values, "double"),
        lambda x, value: F.coalesce(x, F.lit(0.0)) - value,
    )


def _aggregate_per_dimension(df: DataFrame, vector: Column, agg_expr: Column) -> list:
    """Evaluate ``agg_expr`` over ``value`` for each vector dimension and collect the results in dimension order."""
    exploded_df = df.select(F.posexplode(vector).alias("dimension", "value"))
    return [
        result
        for _, result in sorted(
            exploded_df.groupBy("dimension").agg(agg_expr).collect()
        )
    ]
