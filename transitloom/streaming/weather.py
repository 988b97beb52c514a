"""Streaming jobs for incoming weather responses."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.functions.clock import DAY
from transitloom.functions.dates import epoch_week
from transitloom.functions.numbers import total
from transitloom.operators import weather
from transitloom.operators.cleaning import drop_overloads, filled
from transitloom.operators.weather import FIELDS, READING_KEY
from transitloom.operators.weather_match import with_daily_weather
from transitloom.operators.weather_series import aggregate_daily_weather
from transitloom.sources.tables import SCHEMAS
from transitloom.sources.weather_store import READING_SCHEMA, WeatherStore
from transitloom.streaming.copies import deduplicate_stream
from transitloom.streaming.job import StreamJob
from transitloom.workspace import Output, run_concurrently, stage, stage_with_metric

_SUBTOTALS_SCHEMA = "agency STRING, transit_date DATE, records BIGINT, boardings BIGINT"


class WeatherUpsert(StreamJob):
    """Maintains ``weather`` regardless of arrival order, and quarantines invalid responses in ``rejected_payloads``."""

    inputs = {"weather_payloads": ["*"]}

    def __init__(self, output: Output):
        super().__init__(output)
        self.readings = self.batch_table("weather", f"{READING_SCHEMA}, fetches BIGINT")
        self.rejected = self.batch_table(
            "rejected_payloads", f"{SCHEMAS['weather_payloads']}, reason STRING"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        observations_df, rejected_df = weather.parse_with_rejects(batch_df)
        incoming_df = weather.deduplicate_within_fetch(observations_df).withColumn(
            "fetches", F.lit(1)
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.append(
                weather.get_latest_with_fetch_counts(incoming_df), batch_id
            ),
            lambda: self.rejected.append(rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        return weather.get_latest_with_fetch_counts(self.readings.read()).select(
            *READING_KEY, "fetch_id", "fetches", *FIELDS
        )


class DailyCountsWithWeather(StreamJob):
    """Maintains ``daily``: each agency's daily record count and boardings, joined with that day's weather.

    Counts and weather may arrive weeks apart in either order. Both streams feed one query, so the daily
    table has a single writer, and a change on either side rebuilds the affected week partitions. Records are
    pre-aggregated during deduplication, so a batch stages subtotals instead of every record.
    """

    inputs = {
        "apc_records": [
            "record_id",
            "transit_date",
            "agency",
            "boardings",
            "overload_id",
        ],
        "weather_payloads": ["*"],
    }

    def __init__(self, output: Output, directory_df: DataFrame, stations_df: DataFrame):
        super().__init__(output)
        self.directory = directory_df
        self.stations = stations_df
        counts_schema = "agency STRING, transit_date DATE, week INT, records BIGINT, boardings BIGINT"
        self.counts = self.batch_table("daily_counts", counts_schema)
        self.readings = WeatherStore(self.spark, output.claim("weather"))
        daily_schema = (
            f"{counts_schema}, readings BIGINT, mean_tempf DOUBLE, precip DOUBLE"
        )
        self.days = self.partitioned_table("daily", daily_schema, "week")

    def source(self, landing_path: str) -> DataFrame:
        records_df = drop_overloads(self.arrivals(landing_path, "apc_records")).filter(
            filled("record_id")
        )
        counts_df = deduplicate_stream(
            records_df, then=_compute_subtotals, schema=_SUBTOTALS_SCHEMA
        )
        payloads_df = self.arrivals(landing_path, "weather_payloads")
        return counts_df.unionByName(payloads_df, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, is_count, epoch = (
            stage(batch_df),
            F.col("records").isNotNull(),
            F.col("valid_time_gmt"),
        )
        subtotals_df = batch_df.filter(is_count).withColumn(
            "week", epoch_week(F.col("transit_date"))
        )
        new_counts_df, updated_readings_df = run_concurrently(
            self.spark,
            lambda: self.counts.append(_aggregate_daily_totals(subtotals_df), batch_id),
            lambda: self.readings.overwrite(
                weather.parse_observations(batch_df.filter(~is_count)), batch_id
            ),
        )
        affected_weeks_df = stage(
            new_counts_df.select("week")
            .union(updated_readings_df.select(F.explode(_candidate_local_weeks(epoch))))
            .distinct()
        )
        counts_df = _aggregate_daily_totals(
            self.counts.read().join(affected_weeks_df, "week", "semi")
        )
        counts_df, (min_week, max_week) = stage_with_metric(
            counts_df, F.struct(F.min("week"), F.max("week"))
        )
        if min_week is not None:
            readings_df = self.readings.read().filter(
                epoch.between((7 * min_week - 1) * DAY, (7 * max_week + 8) * DAY)
            )
            self.days.replace(
                with_daily_weather(
                    counts_df,
                    self.directory,
                    aggregate_daily_weather(readings_df, self.stations),
                )
            )

    def result(self) -> DataFrame:
        return self.days.read().drop("week")


def _compute_subtotals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of deduplicated records by agency and date into `_SUBTOTALS_SCHEMA` rows."""
    for batch in filter(len, batches):
        grouped = pa.table(batch).group_by(
            ["agency", "transit_date"], use_threads=False
        )
        subtotals = grouped.aggregate([("record_id", "count"), ("boardings", "sum")])
        yield from subtotals.rename_columns(
            {"record_id_count": "records", "boardings_sum": "boardings"}
        ).to_batches()


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    grouped = df.groupBy("agency", "transit_date", "week")
    return grouped.agg(
        F.sum("records").alias("records"), total("boardings").alias("boardings")
    )


def _candidate_local_weeks(epoch: Column) -> Column:
    """Return the weeks that could contain a reading's local date in any time zone."""
    return F.array(*(F.floor((epoch / DAY + day_offset) / 7) for day_offset in (-1, 1)))
