"""Test that models return the expected rows, outperform baselines on holdout days, and have no target leakage."""

import datetime
import math
from collections import Counter

import numpy as np
import pytest

from tests.brute_force.counts import TRIP_KEY, boardings, cleaned, schedule_merge
from tests.support import DAY, assert_rows, collect, group_by_key, write_tables
from transitloom.jobs import JOBS
from transitloom.models import demand
from transitloom.models.evaluation import roc_report
from transitloom.models.rates import RateModel
from transitloom.plans import counts_sql
from transitloom.plans.counts import load_cleaned
from transitloom.workspace import Output

SHARES = ["morning", "midday", "afternoon", "night"]


def held_out(tables, rows):
    max_date = max(row.transit_date for row in tables.rows("apc_records"))
    return [row for row in rows if row.transit_date > max_date - 14 * DAY]


def counted_trips(tables):
    for rows in group_by_key(held_out(tables, cleaned(tables)), *TRIP_KEY).values():
        if all(row.boardings is not None for row in rows):
            yield rows[0].pick(*TRIP_KEY, actual=boardings(rows))


def attempted_trips(tables):
    trips = held_out(tables, tables.sql(counts_sql.TRIP_AUDIT))
    return [
        trip.pick(*TRIP_KEY, disrupted=trip.status == "disrupted")
        for trip in trips
        if trip.regular_records
    ]


def timed_trips(tables):
    timed = [
        row
        for row in cleaned(tables)
        if None not in row.key("stop_sequence", "scheduled_time", "arrival_time")
    ]
    for rows in group_by_key(held_out(tables, timed), *TRIP_KEY).values():
        last = max(rows, key=lambda row: row.key("stop_sequence", "record_id"))
        if len(rows) >= 6:
            yield last.pick(
                *TRIP_KEY,
                actual_seconds=int(
                    (last.arrival_time - last.scheduled_time).total_seconds()
                ),
            )


def records_to_estimate(tables):
    missing = [
        row.plus(role="missing") for row in cleaned(tables) if row.boardings is None
    ]
    holdout = [
        row.plus(role="check")
        for row in held_out(tables, cleaned(tables))
        if row.boardings is not None
    ]
    return [row.pick("record_id", "role", "boardings") for row in missing + holdout]


PREDICTIONS = {
    "learn_trip_boardings": (counted_trips, "predicted", 0, math.inf),
    "learn_disruption_risk": (attempted_trips, "risk", 0, 1),
    "learn_arrival_delay": (timed_trips, "predicted_seconds", -math.inf, math.inf),
    "learn_missing_boardings": (records_to_estimate, "estimate", 0, math.inf),
}


@pytest.mark.parametrize("job", PREDICTIONS)
def test_every_example_gets_a_usable_prediction(spark, tables, job):
    get_expected_rows, prediction_col, lower, upper = PREDICTIONS[job]
    result = JOBS[job](spark, tables.folder)
    assert_rows(result.drop(prediction_col), get_expected_rows(tables))
    assert all(
        math.isfinite(row[prediction_col]) and lower <= row[prediction_col] <= upper
        for row in collect(result)
    )


@pytest.mark.parametrize("job", PREDICTIONS)
def test_predicts_with_empty_training_set(spark, built, tmp_path, job):
    holdout_tables = write_tables(
        tmp_path, apc_records=held_out(built, built.rows("apc_records"))
    )
    test_every_example_gets_a_usable_prediction(spark, holdout_tables, job)


@pytest.mark.parametrize("job", PREDICTIONS)
def test_holdout_labels_do_not_leak_into_predictions(spark, built, tmp_path, job):
    timed = [
        row
        for row in cleaned(built)
        if None not in row.key("stop_sequence", "scheduled_time", "arrival_time")
    ]
    trips = group_by_key(
        sorted(timed, key=lambda row: row.key("stop_sequence", "record_id")), *TRIP_KEY
    ).values()
    observed_ids = {row.record_id for rows in trips for row in rows[:3]}
    holdout_ids = {row.record_id for row in held_out(built, built.rows("apc_records"))}

    def perturb(r):
        arrival = r.arrival_time and r.arrival_time + datetime.timedelta(
            minutes=0 if r.record_id in observed_ids else 9
        )
        disrupted = not r.disrupted if job == "learn_disruption_risk" else r.disrupted
        return r.plus(
            boardings=r.boardings and 99,
            alightings=0,
            arrival_time=arrival,
            disrupted=disrupted,
        )

    other_tables = {
        name: built.rows(name)
        for name in ("agency_directory", "weather_stations", "weather_payloads")
    }
    records = [
        perturb(row) if row.record_id in holdout_ids else row
        for row in built.rows("apc_records")
    ]
    perturbed_tables = write_tables(tmp_path, apc_records=records, **other_tables)
    label_cols = ["actual", "actual_seconds", "disrupted", "boardings"]
    expected = collect(JOBS[job](spark, built.folder).drop(*label_cols))
    assert_rows(JOBS[job](spark, perturbed_tables.folder).drop(*label_cols), expected)


@pytest.mark.parametrize(
    ("job", "ratio"), [("learn_trip_boardings", 0.8), ("learn_arrival_delay", 0.9)]
)
def test_forecasts_outperform_constant_baseline(spark, table_set, tmp_path, job, ratio):
    rows = collect(
        JOBS[job](spark, table_set("sf0.1").folder, str(tmp_path)).drop(*TRIP_KEY)
    )
    (report,) = collect(Output(spark, str(tmp_path)).read("test_error"))
    assert report.examples == len(rows) >= 500
    assert report.model_error == pytest.approx(
        np.mean([abs(np.subtract(*row.values())) for row in rows])
    )
    assert report.model_error <= ratio * report.baseline_error


def test_risk_ranks_disrupted_trips_higher(spark, table_set, tmp_path):
    JOBS["learn_disruption_risk"](spark, table_set("sf0.1").folder, str(tmp_path))
    (report,) = collect(Output(spark, str(tmp_path)).read("test_roc"))
    assert min(report.positives, report.negatives) >= 200
    assert report.area_under_roc >= 0.6


def test_roc_auc_gives_ties_half_weight(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (False, 1.0)]
    scored_df = spark.createDataFrame(rows, ["hit", "risk"])
    assert_rows(
        roc_report(scored_df, "hit", "risk"),
        [{"positives": 2, "negatives": 3, "area_under_roc": 3.5 / 6}],
    )


def test_estimated_boardings_outperform_mean_baseline(spark, table_set, tmp_path):
    tables = table_set("sf0.01")
    rows = collect(JOBS["learn_missing_boardings"](spark, tables.folder, str(tmp_path)))
    holdout = {row.record_id: row for row in rows if row.role == "check"}
    training = [
        row
        for row in cleaned(tables)
        if row.boardings is not None and row.record_id not in holdout
    ]
    mean = boardings(training) / len(training)
    mae = np.abs(
        [
            (row.boardings - row.estimate, row.boardings - mean)
            for row in holdout.values()
        ]
    ).mean(axis=0)
    assert len(holdout) >= 5_000
    assert mae[0] <= 0.85 * mae[1]


def test_imputation_preserves_recorded_values_and_matches_saved_model(
    spark, built, tmp_path
):
    output = Output(spark, str(tmp_path))
    JOBS["learn_missing_boardings"](spark, built.folder, output.folder)
    rescored = demand.estimate_stop_boardings(
        RateModel.load(output.within("model")), load_cleaned(spark, built.folder)
    )
    expected = [
        (
            row.plus(estimated=True, filled_boardings=row.estimate)
            if row.boardings is None
            else row.plus(estimated=False, filled_boardings=row.boardings)
        )
        for row in collect(rescored)
    ]
    assert_rows(rescored.drop("estimate"), cleaned(built))
    assert_rows(output.read("filled_counts"), expected)


def test_stop_profiles(spark, tables, tmp_path):
    expected = []
    boarding_rows = (
        row
        for row in cleaned(tables)
        if row.stop_id and row.scheduled_time and (row.boardings or 0) > 0
    )
    for rows in group_by_key(boarding_rows, "agency", "stop_id").values():
        counts = Counter()
        for row in rows:
            counts[
                SHARES[np.digitize(row.scheduled_time.hour, [5, 10, 15, 19]) - 1]
            ] += row.boardings
        if counts.total() >= 50:
            expected.append(
                rows[0].pick(
                    "agency",
                    "stop_id",
                    **{col: counts[col] / counts.total() for col in SHARES},
                )
            )
    result = JOBS["learn_stop_profiles"](spark, tables.folder, str(tmp_path))
    assert_rows(result.drop("cluster"), expected)

    centres = {
        row.cluster: row.key(*SHARES)
        for row in collect(Output(spark, str(tmp_path)).read("cluster_centres"))
    }
    points, nearest = np.array(
        [(row.key(*SHARES), centres[row.cluster]) for row in collect(result)]
    ).swapaxes(0, 1)
    assert set(centres) <= {0, 1, 2, 3}
    assert (
        len(points) < 50
        or ((points - nearest) ** 2).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("hidden", [["trip_id"], ["route_id"], ["trip_id", "route_id"]])
def test_recovers_masked_trip_and_route_ids(spark, table_set, tmp_path, hidden):
    tables = table_set("sf0.01")
    matched_ids = {
        row.record_id for row in schedule_merge(tables) if row.match_status == "matched"
    }
    ground_truth = {
        row.record_id: row for row in cleaned(tables) if row.record_id in matched_ids
    }
    records = [row.without(*hidden) for row in ground_truth.values()]
    masked = write_tables(
        tmp_path, apc_records=records, feed_archives=tables.rows("feed_archives")
    )
    rows = collect(JOBS["learn_trip_recovery"](spark, masked.folder))
    recovered = [row for row in rows if row.recovered_trip_id]
    id_cols = ("recovered_route_id", "recovered_trip_id")
    num_correct = sum(
        row.key(*id_cols) == ground_truth[row.record_id].key(*TRIP_KEY[2:])
        for row in recovered
    )
    assert sorted(row.record_id for row in rows) == sorted(ground_truth)
    assert len(recovered) >= 0.9 * len(rows)
    assert num_correct >= 0.98 * len(recovered)


def test_recovers_trips_from_arrival_times_without_scheduled_times(
    spark, table_set, tmp_path
):
    tables = table_set("sf0.01")
    ground_truth = {row.record_id: row for row in cleaned(tables)}
    scheduled = {
        row.record_id
        for row in schedule_merge(tables)
        if row.match_status not in ("no_version", "no_trip")
    }
    records = [
        row.without("trip_id", "scheduled_time") for row in ground_truth.values()
    ]
    masked = write_tables(
        tmp_path, apc_records=records, feed_archives=tables.rows("feed_archives")
    )
    recovered = [
        row
        for row in collect(JOBS["learn_trip_recovery"](spark, masked.folder))
        if row.recovered_trip_id
    ]
    num_correct = sum(
        row.recovered_trip_id == ground_truth[row.record_id].trip_id
        for row in recovered
    )
    assert num_correct >= 0.8 * len(scheduled)
    assert num_correct >= 0.8 * len(recovered)
