"""Tests for weather requests, local times and exports, using hand-computed cases. Malformed bodies are synthetic."""

import csv
import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    collect,
    day,
    make_input_df,
    parse_timestamp,
    write_tables,
)
from transitloom.functions.clock import format_with_offset
from transitloom.operators import weather, weather_requests
from transitloom.plans import weather_sql
from transitloom.plans.steps import weather_upsert
from transitloom.plans.weather import (
    load_requested_weather,
    weather_csv_export,
    weather_history,
    weather_observations,
)
from transitloom.sources.weather_csv import read_exports, write_exports


def test_manifest_includes_only_months_ending_within_range(spark):
    cases = [
        ("2019-02-01", "2019-03-01", [("20190201", "20190228")]),
        (
            "2020-01-15",
            "2020-03-30",
            [("20200101", "20200131"), ("20200201", "20200229")],
        ),
        ("2019-01-31", "2019-01-31", [("20190101", "20190131")]),
        ("2019-02-01", "2019-02-27", []),
        ("2019-03-01", "2019-01-01", []),
    ]
    rows = [
        dict(request_id=n, start_date=day(case[0]), end_date=day(case[1]))
        for n, case in enumerate(cases)
    ]
    manifest = collect(
        weather_requests.build_request_manifest(
            make_input_df(spark, "weather_requests", rows)
        )
    )
    expected = [
        (request_id, *month)
        for request_id, case in enumerate(cases)
        for month in case[2]
    ]
    assert (
        sorted(row.key("request_id", "start_text", "end_text") for row in manifest)
        == expected
    )


def test_rejects_non_iana_time_zones(spark):
    accepted = [None, "UTC", "US/Central", "Asia/Calcutta", "Etc/GMT+5", "EST", "GMT+0"]
    rejected = [
        "",
        "local",
        "utc",
        " UTC",
        "+05:00",
        "UTC+1",
        "CST",
        "Z",
        "SystemV/EST5",
    ]
    requests_df = make_input_df(
        spark, "weather_requests", [{"timezone": zone} for zone in accepted + rejected]
    )
    assert {
        row.timezone
        for row in collect(weather_requests.find_rejected_requests(requests_df))
    } == set(rejected)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_local_times_across_daylight_saving(spark, settings, session_zone):
    settings({"spark.sql.session.timeZone": session_zone})
    cases = [
        (1548979200, "US/Central", "2019-01-31 18:00:00-06:00"),
        (1552201200, "US/Central", "2019-03-10 01:00:00-06:00"),
        (1552204800, "US/Central", "2019-03-10 03:00:00-05:00"),
        (1572762600, "US/Central", "2019-11-03 01:30:00-05:00"),
        (1572766200, "US/Central", "2019-11-03 01:30:00-06:00"),
        (1548979200, "Asia/Kolkata", "2019-02-01 05:30:00+05:30"),
        (1552185000, "UTC", "2019-03-10 02:30:00+00:00"),
        (2**62, "UTC", None),
    ]
    local_df = weather_requests.with_local_time(
        spark.createDataFrame(cases, ["valid_time_gmt", "timezone", "right"])
    )
    rows = collect(
        local_df.select(
            "right",
            format_with_offset(F.col("Time"), F.col("utc_offset_minutes")).alias(
                "text"
            ),
        )
    )
    assert [row.text for row in rows] == [row.right for row in rows]


def test_truncated_body_yields_no_observations(spark):
    body = json.dumps(
        {
            "observations": [
                {"valid_time_gmt": 1, "temp": "hot", "rh": {"a": [1]}, "gust": 2}
            ]
            * 2,
            "z": 1,
        }
    )
    payloads_df = make_input_df(
        spark,
        "weather_payloads",
        [{"fetch_id": end, "body": body[:end]} for end in range(len(body) + 1)],
    )
    rows, rejected = map(collect, weather.parse_with_rejects(payloads_df))
    assert [row.key("fetch_id", "tempf", "rh", "gust") for row in rows] == [
        (len(body), None, None, 2.0)
    ] * 2
    assert [row.reason for row in rejected] == ["unreadable"] * len(body)


def test_body_with_trailing_non_whitespace_is_quarantined(spark):
    body = json.dumps({"observations": [{"valid_time_gmt": 1}]})
    suffixes = [
        " \r\n",
        "] <html>",
        "]",
        ", {}",
        ", {}] x",
        ",",
        f",{body}",
        ',{"end_of_body":1}]',
        " trailing",
        "}",
    ]
    fetches = [
        {"fetch_id": fetch_id, "body": body + suffix}
        for fetch_id, suffix in enumerate(suffixes)
    ]
    rows, rejected = map(
        collect,
        weather.parse_with_rejects(make_input_df(spark, "weather_payloads", fetches)),
    )
    assert [row.fetch_id for row in rows] == [0]
    assert [row.reason for row in rejected] == ["unreadable"] * (len(suffixes) - 1)


def test_export_parses_numbers_like_history_and_uses_shortest_notation(spark):
    values = [
        '"30"',
        '"0.0"',
        '"1.0E-4"',
        "30",
        "30.00",
        "0.0001",
        "0.00001",
        "-2.5e-7",
        "9.5e15",
        "1.5e16",
        "1e100",
    ]
    template = (
        '{{"valid_time_gmt": {0}, "temp": {1}, "wspd": {1}, "rh": {1}, "gust" : {1}}}'
    )
    items = (template.format(epoch, value) for epoch, value in enumerate(values))
    request = dict(
        request_id=1,
        station="QA",
        country_code="XA",
        start_date=day("02-01"),
        end_date=day("03-01"),
    )
    payload = dict(fetch_id=1, location_key="QA:2:XA", month_start=day("02-01"))
    payloads_df = make_input_df(
        spark,
        "weather_payloads",
        [payload | {"body": f'{{"observations": [{", ".join(items)}]}}'}],
    )
    make_weather = partial(
        weather_requests.RequestedWeather,
        make_input_df(spark, "weather_requests", [request]),
        payloads_df,
    )
    history_rows, text_rows = (
        collect(make_weather(as_text).history().orderBy("position"))
        for as_text in (False, True)
    )
    assert [row.key("tempf", "wspd") for row in text_rows] == [
        row.key("tempf", "wspd") for row in history_rows
    ]
    assert [row.tempf for row in history_rows[:4]] == [None, None, None, 30.0]
    assert [row.key("rh", "gust") for row in text_rows] == [
        (str(json.loads(value)),) * 2 for value in values
    ]


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    def export(observations):
        request = dict(
            request_id=1,
            station="QA",
            country_code="XA",
            start_date=day("02-01"),
            end_date=day("03-01"),
        )
        payload = dict(
            fetch_id=1,
            location_key="QA:2:XA",
            month_start=day("02-01"),
            fetched_at=parse_timestamp("2023-04-01"),
        )
        body = '{"observations": [' + ", ".join(observations) + "]}"
        tables = write_tables(
            tmp_path / "in",
            weather_requests=[request],
            weather_payloads=[payload | {"body": body}],
        )
        weather_csv_export(spark, tables.folder, str(tmp_path))
        (file,) = (
            tmp_path / "weather_csv" / "export_name=Town_Field_QA_XA_20230201_20230301"
        ).glob("*.csv")
        return file.read_text().splitlines()

    later = (
        '{"valid_time_gmt": 1675213200, "obs_name": "Town/Field", "temp": 25, "dewPt": 1e7, "pressure": 30.10,'
        ' "gust": 23, "precip_total": 0.00001, "wdir_cardinal": " N", "wx_phrase": "Fog, \\"thin\\""}'
    )
    earlier = '{"valid_time_gmt": 1675209600, "obs_name": "Town/Field", "pressure": 30, "gust": 0.0, "precip_total": 0}'
    expected_lines = [
        "Time,tempf,dewPt,rh,wdir_cardinal,wspd,gust,pressure,precip,wx_phrase",
        "2023-01-31 18:00:00-06:00,,None,None,,,0,30,0.0,",
        '2023-01-31 19:00:00-06:00,25.0,10000000.0,None, N,,23,30.1,1e-05,"Fog, ""thin"""',
    ]
    assert export([later, earlier]) == expected_lines
    assert export([earlier]) == expected_lines[:2]


def test_large_export_is_split_across_files(spark, built, tmp_path):
    lines_df = load_requested_weather(spark, built.folder, as_text=True).export_lines()
    write_exports(lines_df, str(tmp_path), lines_per_file=20)
    columns = ["export_name", "position", "Time", "pressure"]
    assert_rows(
        read_exports(spark, str(tmp_path)).select(*columns),
        collect(lines_df.select(*columns)),
    )
    files = max(
        (sorted(folder.glob("*.csv")) for folder in tmp_path.glob("export_name=*")),
        key=len,
    )
    assert len(files) > 2
    with files[0].open(newline="") as first_file:
        assert len(list(csv.DictReader(first_file))) == 20


def test_rejects_and_empty_months_are_reported(spark, built, tmp_path):
    weather_history(spark, built.folder, str(tmp_path))
    valid_fetch_ids = {
        row.fetch_id
        for row in collect(weather_observations(spark, built.folder, str(tmp_path)))
    }

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert {
        row.timezone for row in collect(read_output("rejected_weather_requests"))
    } == {"Nowhere/Town", "+05:00"}
    missing_months = [
        row.without("fetches", "earlier_usable")
        for row in built.sql(weather_sql.MISSING_MONTHS)
    ]
    assert_rows(read_output("empty_months"), missing_months)
    rejected = [
        row
        for row in built.rows("weather_payloads")
        if row.fetch_id not in valid_fetch_ids
    ]
    assert_rows(read_output("rejected_payloads").drop("reason"), rejected)


def test_upsert_without_overwriting_keeps_the_first_fetch(spark, built):
    expected = [
        row.without("loaded_by")
        for row in built.sql(weather_sql.FIRST_FETCHED_READINGS)
    ]
    assert_rows(weather_upsert(spark, built.folder, overwrite=False), expected)
