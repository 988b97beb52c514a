"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double of at least this magnitude is integer-valued.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Results are doubles to avoid integer overflow."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(
        scaled,
        lambda x: F.when(
            F.abs(x) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(x).cast("double")
        ).otherwise(x),
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )
