"""Model training jobs. Predictive models hold out the last 14 days as the test set and train on the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.models import delays, demand, stop_profiles, trip_recovery
from transitloom.models.evaluation import error_report, in_test_period, roc_report
from transitloom.models.weather_effect import weather_effects
from transitloom.operators import timetable
from transitloom.operators.cleaning import TRIP_KEY
from transitloom.operators.ridership import daily_route_ridership
from transitloom.operators.schedule_match import COUNTED_DAY_KEY, CountedSchedules
from transitloom.operators.weather_match import with_daily_weather
from transitloom.plans.archives import load_archives
from transitloom.plans.count_merges import load_daily_weather
from transitloom.plans.counts import load_clean_trips, load_cleaned
from transitloom.sources.tables import read_table
from transitloom.workspace import (
    Output,
    run_concurrently,
    stage,
    stage_lookups,
    stage_with_metric,
)


def learn_trip_boardings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Forecast each trip's boardings from route, time, calendar and weather features.

    Writes ``model``, ``predictions`` and ``test_error``.
    """
    out = Output(spark, output)
    train, test = _split_with_conditions(
        spark, tables, demand.prepare_boarding_trips(load_cleaned(spark, tables))
    )
    model, baseline = run_concurrently(
        spark,
        lambda: demand.fit_trip_boardings(train, out.within("model")),
        lambda: train.agg(F.avg("boardings")).first()[0],
    )
    forecast = demand.forecast_trip_boardings(model, test)
    predictions = out.write(
        "predictions",
        forecast.select(*TRIP_KEY, F.col("boardings").alias("actual"), "predicted"),
    )
    out.write("test_error", error_report(predictions, "actual", "predicted", baseline))
    return predictions


def learn_disruption_risk(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict each trip's disruption probability before departure.

    Writes ``model``, ``predictions`` and ``test_roc``.
    """
    out = Output(spark, output)
    trips = demand.label_trip_disruptions(read_table(spark, tables, "apc_records"))
    train, test = _split_with_conditions(spark, tables, trips)
    forecast = demand.forecast_disruption_risk(
        demand.fit_disruption_risk(train, out.within("model")), test
    )
    predictions = out.write(
        "predictions", forecast.select(*TRIP_KEY, "disrupted", "risk")
    )
    out.write("test_roc", roc_report(predictions, "disrupted", "risk"))
    return predictions


def learn_arrival_delay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict an in-progress trip's delay at its last stop from its early observations.

    Writes ``model``, ``predictions`` and ``test_error``.
    """
    out = Output(spark, output)
    is_test = in_test_period(read_table(spark, tables, "apc_records"))
    trips, baseline = stage_with_metric(
        delays.build_delay_features(load_clean_trips(spark, tables)),
        F.percentile_approx(F.when(~is_test, F.col("actual_seconds")), 0.5),
    )
    model = out.write("model", delays.fit_drifts(trips.filter(~is_test)))
    forecast = delays.predict_delays(model, trips.filter(is_test))
    predictions = out.write(
        "predictions", forecast.select(*TRIP_KEY, "actual_seconds", "predicted_seconds")
    )
    out.write(
        "test_error",
        error_report(predictions, "actual_seconds", "predicted_seconds", baseline),
    )
    return predictions


def learn_missing_boardings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute missing boardings, and predict the recorded boardings of the test period for validation.

    Writes ``model`` and ``filled_counts``, which adds ``estimate``, ``filled_boardings`` and the
    ``estimated`` flag to the otherwise unchanged cleaned counts.
    """
    out = Output(spark, output)
    is_test = in_test_period(read_table(spark, tables, "apc_records"))
    cleaned = load_cleaned(spark, tables)
    model = demand.fit_stop_boardings(cleaned.filter(~is_test), out.within("model"))
    imputation_columns = {
        "estimated": F.col("boardings").isNull(),
        "filled_boardings": F.coalesce("boardings", "estimate"),
    }
    imputed = out.write(
        "filled_counts",
        demand.estimate_stop_boardings(model, cleaned).withColumns(imputation_columns),
    )
    role = F.when(F.col("estimated"), "missing").otherwise("check")
    return imputed.filter(F.col("estimated") | is_test).select(
        "record_id", role.alias("role"), "boardings", "estimate"
    )


def learn_stop_profiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster stops by their time-of-day boarding distribution. Writes ``cluster_centres``."""
    clustered = stop_profiles.with_clusters(
        stage(stop_profiles.boarding_shares(load_cleaned(spark, tables)))
    )
    Output(spark, output).write(
        "cluster_centres", stop_profiles.cluster_centres(clustered)
    )
    return clustered


def learn_weather_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the effect of rain, temperature and weekends on boardings per trip for each agency."""
    sum_exprs = (F.sum(column).alias(column) for column in ("trips", "boardings"))
    daily_ridership = (
        daily_route_ridership(load_cleaned(spark, tables))
        .groupBy(*COUNTED_DAY_KEY)
        .agg(*sum_exprs)
    )
    directory = read_table(spark, tables, "agency_directory")
    return weather_effects(
        with_daily_weather(
            daily_ridership, directory, load_daily_weather(spark, tables)
        )
    )


def learn_trip_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Match records with a missing trip or route id to the most likely scheduled trip."""
    unassigned = stage(
        trip_recovery.unassigned_records(read_table(spark, tables, "apc_records"))
    )
    schedules = CountedSchedules(unassigned, load_archives(spark, tables))
    tagged_records, trips, active_services = stage_lookups(
        schedules.tag(unassigned),
        timetable.read_declared_trips(schedules.archives),
        schedules.running_services(),
    )
    return trip_recovery.recover_trips(
        tagged_records, trips, timetable.stop_times(schedules.archives), active_services
    )


def _split_with_conditions(
    spark: SparkSession, tables: str, trips: DataFrame
) -> tuple[DataFrame, DataFrame]:
    staged_trips, daily_weather, is_test = run_concurrently(
        spark,
        lambda: stage(trips),
        lambda: load_daily_weather(spark, tables),
        lambda: in_test_period(read_table(spark, tables, "apc_records")),
    )
    examples = demand.with_calendar_and_weather(
        staged_trips, read_table(spark, tables, "agency_directory"), daily_weather
    )
    return examples.filter(~is_test), examples.filter(is_test)
