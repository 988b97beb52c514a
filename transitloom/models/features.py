"""Model features that are available before a trip departs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.dates import is_weekend

# Exclusive lower bounds of the light, moderate and heavy rain bands, in inches of daily precipitation.
RAIN_THRESHOLDS = (0.0, 0.1, 0.5)
DEGREES_PER_BAND = 15


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``weekend`` from the transit date and ``hour`` from the scheduled time."""
    return df.withColumns(
        {"weekend": is_weekend(F.col("transit_date")), "hour": F.hour("scheduled_time")}
    )


def with_weather_bands(df: DataFrame) -> DataFrame:
    """Bin daily precipitation and temperature into ``rain`` and ``warmth`` bands; null inputs give null bands."""
    rain_band = sum(
        (F.col("precip") > threshold).cast("int") for threshold in RAIN_THRESHOLDS
    )
    return df.withColumns(
        {"rain": rain_band, "warmth": F.floor(F.col("mean_tempf") / DEGREES_PER_BAND)}
    )
