"""Time-based train/test splitting and model evaluation metrics."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.dates import date_literal
from transitloom.operators.ordering import Ordering

TEST_DAYS = 14


def in_test_period(records: DataFrame, days: int = TEST_DAYS) -> Column:
    """Return a predicate for rows whose ``transit_date`` is within the last ``days`` days of ``records``."""
    max_date = records.agg(F.max("transit_date")).first()[0] or datetime.date.max
    return F.col("transit_date") > F.date_sub(date_literal(max_date), days)


def error_report(
    scored: DataFrame, actual_col: str, prediction_col: str, baseline: float | None
) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a constant ``baseline`` prediction."""
    return scored.agg(
        F.count("*").alias("examples"),
        F.avg(F.abs(F.col(actual_col) - F.col(prediction_col))).alias("model_error"),
        F.avg(F.abs(F.col(actual_col) - F.lit(baseline).cast("double"))).alias(
            "baseline_error"
        ),
    )


def roc_report(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the exact ROC AUC. Ties count as half; the AUC is null if either class is absent."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = scored.groupBy(
        F.col(score_col).isNotNull().alias("scored"), score_col
    ).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    ordering = Ordering(["scored"], [score_col])
    ranked = ordering.apply(
        counts_by_score,
        lambda df: ordering.running_sum(df, "negatives_so_far", negatives),
    )
    u_statistic = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return ranked.agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )
