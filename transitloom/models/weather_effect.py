"""Per-agency least-squares regression of boardings per trip on rain, temperature and weekends."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.dates import is_weekend

FEATURES = ("wet", "temp", "weekend")
MIN_DAYS = 10

# Thresholds below which features are treated as constant or collinear, respectively.
_MIN_VARIANCE = 1e-18
_COLLINEARITY_TOLERANCE = 1e-12


def weather_effects(daily_ridership: DataFrame) -> DataFrame:
    """Regress each agency's daily ``boardings / trips`` on ``precip > 0``, ``mean_tempf`` and a weekend flag.

    The fit uses Cramer's rule and needs only means and covariances, which Spark aggregates like sums.
    Coefficients are null if there are fewer than `MIN_DAYS` days or no unique solution.
    """
    observations = daily_ridership.filter(F.col("mean_tempf").isNotNull()).select(
        "agency",
        (F.col("precip") > 0).cast("double").alias("wet"),
        F.col("mean_tempf").alias("temp"),
        is_weekend(F.col("transit_date")).cast("double").alias("weekend"),
        (F.col("boardings") / F.col("trips")).alias("target"),
    )
    variables = sorted([*FEATURES, "target"])
    moments = observations.groupBy("agency").agg(
        F.count("*").alias("days"),
        *(F.avg(name).alias(name) for name in variables),
        *(
            F.covar_pop(*pair).alias("_".join(pair))
            for pair in itertools.combinations_with_replacement(variables, 2)
        ),
    )
    variances = [_covariance(name, name) for name in FEATURES]
    determinant = _determinant(FEATURES)
    is_solvable = (
        (F.col("days") >= MIN_DAYS)
        & (F.least(*variances) > _MIN_VARIANCE)
        & (
            determinant
            > _COLLINEARITY_TOLERANCE * variances[0] * variances[1] * variances[2]
        )
    )
    coefficients = {
        name: F.when(
            is_solvable,
            _determinant(
                ["target" if feature == name else feature for feature in FEATURES]
            )
            / determinant,
        )
        for name in FEATURES
    }
    fitted = moments.withColumns(
        {f"{name}_effect": coefficient for name, coefficient in coefficients.items()}
    )
    intercept = F.col("target") - sum(
        F.col(f"{name}_effect") * F.col(name) for name in FEATURES
    )
    return fitted.select(
        "agency",
        "days",
        intercept.alias("intercept"),
        *(f"{name}_effect" for name in FEATURES),
    )


def _covariance(left_col: str, right_col: str) -> Column:
    return F.col("_".join(sorted([left_col, right_col])))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3 x 3 matrix of covariances between `FEATURES` and ``columns``."""
    top, middle, bottom = (
        [_covariance(feature, column) for column in columns] for feature in FEATURES
    )
    return sum(
        top[i] * (middle[i - 2] * bottom[i - 1] - middle[i - 1] * bottom[i - 2])
        for i in range(3)
    )
