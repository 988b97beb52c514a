"""A multiplicative rate model for counts and rare events, fitted with grouped aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.workspace import Output, stage_with_metric


class RateModel:
    """Predict a row's ``actual`` as its ``exposure`` times a base rate times one factor per effect.

    An effect is a list of grouping columns, such as hour or agency and route. Effects are fitted
    sequentially to the residuals of the earlier ones, and shrunk towards 1 where data is sparse (a
    gamma-Poisson estimate). Unseen and null values get a factor of 1. Factors are stored as tables and
    applied with joins, so the model scales to a factor for every stop of every agency.
    """

    def __init__(self, base_rate: float, factors: Sequence[DataFrame]):
        self.base_rate = base_rate
        self.factors = list(factors)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        effects: Sequence[Sequence[str]],
        folder: Output,
        prior: float = 10.0,
    ) -> "RateModel":
        """Fit the model and save it to ``folder``. ``prior`` is an event pseudo-count that shrinks factors towards 1."""
        feature_cols = dict.fromkeys(column for effect in effects for column in effect)
        sum_exprs = (F.sum(column).alias(column) for column in ("actual", "exposure"))
        base_rate_expr = F.try_divide(F.sum("actual"), F.sum("exposure"))
        group_totals, base_rate = stage_with_metric(
            examples.groupBy(*feature_cols).agg(*sum_exprs), base_rate_expr
        )
        model = cls(base_rate or 0.0, [])
        factor_expr = ((F.sum("actual") + prior) / (F.sum("expected") + prior)).alias(
            "factor"
        )
        for index, effect in enumerate(effects):
            factor_table = (
                model.score(group_totals)
                .dropna(subset=list(effect))
                .groupBy(*effect)
                .agg(factor_expr)
            )
            model.factors.append(folder.write(f"effect_{index}", factor_table))
        folder.write_values("base", rate=model.base_rate, effects=len(effects))
        return model

    @classmethod
    def load(cls, folder: Output) -> "RateModel":
        """Load a model saved by `fit`."""
        metadata = folder.read("base").first()
        return cls(
            metadata.rate,
            [folder.read(f"effect_{index}") for index in range(metadata.effects)],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``expected`` count, which is finite and non-negative."""
        scored = df.withColumn("expected", F.col("exposure") * self.base_rate)
        for factor_table in self.factors:
            joined = scored.join(factor_table, factor_table.columns[:-1], "left")
            scored = joined.withColumn(
                "expected", F.col("expected") * F.coalesce("factor", F.lit(1.0))
            ).drop("factor")
        return scored.select(*df.columns, "expected")
