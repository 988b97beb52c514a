"""Explode date ranges into daily rows, including ranges that extend to the year 9999."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.partitioning import repartition_for_explode

DATE_BUCKET = "_era"
_DATE_BUCKET_DAYS = 4096


def with_each_day(
    df: DataFrame, start: Column, end: Column, output_col: str, *keys: str
) -> DataFrame:
    """Return one row per date from ``start`` to ``end`` inclusive; none if the range is inverted or a bound is null.

    Ranges are first split into fixed buckets of about eleven years and repartitioned by ``keys`` and `DATE_BUCKET`, so
    no single task explodes a long range. Grouping the result by a superset of those columns needs no further shuffle.
    """
    start = F.unix_date(start)
    end = F.unix_date(end)
    bucket_start = F.col(DATE_BUCKET) * _DATE_BUCKET_DAYS
    buckets = F.when(
        start <= end,
        F.sequence(
            F.floor(start / _DATE_BUCKET_DAYS), F.floor(end / _DATE_BUCKET_DAYS)
        ),
    )
    days = F.sequence(
        F.greatest(start, bucket_start),
        F.least(end, bucket_start + _DATE_BUCKET_DAYS - 1),
    )
    exploded = repartition_for_explode(
        df.withColumn(DATE_BUCKET, F.explode(buckets)), *keys, DATE_BUCKET
    ).withColumn(output_col, F.explode(days))
    return exploded.withColumn(
        output_col, F.date_from_unix_date(F.col(output_col).cast("int"))
    )
