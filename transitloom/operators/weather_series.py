"""Aggregation, resampling and anomaly detection for each station's time series of readings."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import (
    DAY,
    HOUR,
    from_wall_clock_seconds,
    epoch_to_local_time,
)
from transitloom.operators.ordering import Ordering
from transitloom.partitioning import repartition_for_explode
from transitloom.workspace import stage, stage_lookup

STATION_DAY_KEY = ["location_key", "local_date"]

# Longer gaps between readings are treated as missing data.
MAX_GAP_SECONDS = 6 * HOUR

_HOURS_PER_BLOCK = 1_024
_MEDIAN_BLOCK_SECONDS = 30 * DAY


def _station_time_ordering() -> Ordering:
    return Ordering(["location_key"], ["valid_time_gmt"])


def with_station_time(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep the readings of listed stations and add their ``local_time`` in the station's time zone."""
    with_timezone = readings.join(
        stations.select("location_key", "timezone"), "location_key"
    )
    return with_timezone.withColumn(
        "local_time", epoch_to_local_time(F.col("valid_time_gmt"), F.col("timezone"))
    )


def aggregate_daily_weather(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate to one row per listed station and local date with readings."""
    dated_readings = with_station_time(readings, stations).withColumn(
        "local_date", F.col("local_time").cast("date")
    )
    # A station-day has at most one reading per second, which bounds skew, so both aggregations can share one shuffle.
    phrase_groups = dated_readings.repartition(*STATION_DAY_KEY).groupBy(
        *STATION_DAY_KEY, "wx_phrase"
    )
    phrase_stats = phrase_groups.agg(
        F.count("*").alias("readings"),
        F.count("tempf").alias("temperatures"),
        F.sum("tempf").alias("degrees"),
        F.min("tempf").alias("min_tempf"),
        F.max("tempf").alias("max_tempf"),
        F.sum("precip").alias("precip"),
        F.max("gust").alias("max_gust"),
    )
    phrase_sort_key = F.when(
        F.col("wx_phrase").isNotNull(), F.struct(-F.col("readings"), "wx_phrase")
    )
    return phrase_stats.groupBy(*STATION_DAY_KEY).agg(
        F.sum("readings").alias("readings"),
        F.min("min_tempf").alias("min_tempf"),
        F.max("max_tempf").alias("max_tempf"),
        F.try_divide(F.sum("degrees"), F.sum("temperatures")).alias("mean_tempf"),
        F.sum("precip").alias("precip"),
        F.max("max_gust").alias("max_gust"),
        F.min(phrase_sort_key)["wx_phrase"].alias("main_phrase"),
    )


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample each station's temperatures to whole UTC hours, marked as observed, interpolated or missing."""
    ordering = _station_time_ordering()
    epoch = F.col("valid_time_gmt")
    tempf = F.col("tempf")
    intervals = ordering.apply(
        _select_temperatures(readings),
        lambda df: ordering.following(df, next_epoch=epoch, next_tempf=tempf),
    )
    # Explode each reading into the hours up to the next one, in blocks so that a long gap is split across tasks.
    first_hour = F.ceil(epoch / HOUR)
    last_hour = F.floor(F.coalesce(F.col("next_epoch") - 1, epoch) / HOUR)
    block = F.col("block")
    blocks = F.explode(
        F.when(
            first_hour <= last_hour,
            F.sequence(first_hour, last_hour, F.lit(_HOURS_PER_BLOCK)),
        )
    )
    hours = (
        repartition_for_explode(
            intervals.withColumn("block", blocks), "location_key", "block"
        )
        .withColumn(
            "hour",
            F.explode(
                F.sequence(block, F.least(block + _HOURS_PER_BLOCK - 1, last_hour))
            ),
        )
        .withColumn("hour_epoch", F.col("hour") * HOUR)
    )
    elapsed = F.col("hour_epoch") - epoch
    gap = F.col("next_epoch") - epoch
    is_observed = elapsed == 0
    can_interpolate = gap <= MAX_GAP_SECONDS
    return hours.select(
        "location_key",
        "hour_epoch",
        F.when(is_observed, tempf)
        .when(can_interpolate, tempf + (F.col("next_tempf") - tempf) * elapsed / gap)
        .alias("tempf"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def find_outages(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps longer than ``factor`` times the station's lower median interval between readings."""
    ordering = _station_time_ordering()
    epoch = F.col("valid_time_gmt")
    intervals = ordering.apply(
        readings.select("location_key", epoch),
        lambda df: ordering.following(df, next_seen=epoch),
    )
    gaps = stage(
        intervals.where(F.col("next_seen").isNotNull()).select(
            "location_key",
            epoch.alias("last_seen"),
            "next_seen",
            (F.col("next_seen") - epoch).alias("gap_seconds"),
        )
    )
    # Aggregation state stays small: one counter per distinct gap, and n distinct gaps span at least n^2/2 seconds.
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_seconds)")
    median_gaps = gaps.groupBy("location_key").agg(
        lower_median.cast("long").alias("usual_seconds")
    )
    gaps_with_median = gaps.join(stage_lookup(median_gaps), "location_key")
    return gaps_with_median.where(
        F.col("gap_seconds") > factor * F.col("usual_seconds")
    )


def find_wet_spells(readings: DataFrame) -> DataFrame:
    """Sessionize consecutive readings with precipitation into wet spells, ended by a dry reading or a long gap."""
    ordering = _station_time_ordering()
    epoch = F.col("valid_time_gmt")
    is_wet = F.col("precip") > 0

    def with_spell_start(df: DataFrame) -> DataFrame:
        wet_readings = ordering.previous(df, wet_before=F.when(is_wet, epoch)).where(
            is_wet
        )
        spell_start = F.when(
            epoch - F.col("wet_before") <= MAX_GAP_SECONDS, None
        ).otherwise(epoch)
        return ordering.running_max(wet_readings, "start_epoch", spell_start)

    sessionized = ordering.apply(
        readings.select("location_key", epoch, "precip", "gust", "tempf"),
        with_spell_start,
    )
    return sessionized.groupBy("location_key", "start_epoch").agg(
        F.max(epoch).alias("end_epoch"),
        F.count("*").alias("readings"),
        F.sum("precip").alias("precip"),
        F.max("gust").alias("max_gust"),
        F.min("tempf").alias("min_tempf"),
    )


def find_temperature_outliers(
    readings: DataFrame, max_deviation: int = 30, min_readings: int = 5
) -> DataFrame:
    """Find readings more than ``max_deviation`` degrees from the station's exact rolling median (+/- one day).

    Spark would re-sort the window for every reading, which is quadratic for a station that reports often.
    Instead, each series is split into 30-day blocks padded by a day on either side, and pandas computes the
    rolling median per block. With at most one reading per second, block size is bounded regardless of skew.
    """
    epoch = F.col("valid_time_gmt")

    def get_block_id(offset_seconds: int) -> Column:
        return F.floor((epoch + offset_seconds) / _MEDIAN_BLOCK_SECONDS)

    blocks = _select_temperatures(readings).withColumn(
        "block", F.explode(F.sequence(get_block_id(-DAY), get_block_id(DAY)))
    )
    keys = ["location_key", "block"]
    schema = blocks.withColumns(
        {"median_tempf": F.col("tempf"), "window_readings": epoch}
    ).schema
    windows = (
        repartition_for_explode(blocks, *keys)
        .groupBy(*keys)
        .applyInArrow(_with_sliding_median, schema)
    )
    is_outlier = (
        F.round(F.abs(F.col("tempf") - F.col("median_tempf")), 2) > max_deviation
    )
    candidates = windows.where(
        (F.col("block") == get_block_id(0)) & (F.col("window_readings") >= min_readings)
    )
    return candidates.where(is_outlier).drop("block")


def estimate_temperature_normals(
    readings: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per station and UTC month, within 1/accuracy in rank."""
    month = F.month(from_wall_clock_seconds(F.col("valid_time_gmt"))).alias("month")
    probabilities = {"p05_tempf": 0.05, "p50_tempf": 0.5, "p95_tempf": 0.95}
    quantiles = F.percentile_approx("tempf", list(probabilities.values()), accuracy)
    return (
        _select_temperatures(readings)
        .groupBy("location_key", month)
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def _with_sliding_median(block: pa.Table) -> pa.Table:
    block = block.sort_by("valid_time_gmt")
    epochs = block["valid_time_gmt"].to_numpy()
    series = pd.Series(
        block["tempf"].to_numpy(), pd.to_timedelta(epochs - epochs[0], unit="s")
    )
    windows = series.rolling(pd.Timedelta(seconds=2 * DAY), center=True, closed="both")
    with_median = block.append_column(
        "median_tempf", pa.array(windows.median().to_numpy())
    )
    return with_median.append_column(
        "window_readings", pa.array(windows.count().to_numpy("int64"))
    )


def _select_temperatures(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("tempf").isNotNull()).select(
        "location_key", "valid_time_gmt", "tempf"
    )
