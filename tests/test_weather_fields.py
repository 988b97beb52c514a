"""Tests for weather fields stored as VARIANT values. All payload bodies, including malformed ones, are synthetic."""

import json

import pytest

from tests.support import (
    assert_rows,
    collect,
    day,
    make_input_df,
    parse_timestamp,
    write_tables,
)
from transitloom.operators import weather
from transitloom.operators.weather_fields import (
    OBSERVATION_COLUMNS,
    profile_fields,
    parse_variant_observations,
    extract_typed_fields,
)
from transitloom.operators.weather_requests import RequestedWeather
from transitloom.plans.weather import weather_extra_fields
from transitloom.sources.weather_payloads import STRING_MARKER, with_elements


def make_monthly_fetches(*monthly_elements):
    """Build one monthly fetch of a single station per list of JSON elements, starting in January."""
    return [
        {
            "fetch_id": month,
            "location_key": "QA:2:XA",
            "month_start": day(f"{month:02}-01"),
            "fetched_at": parse_timestamp("2023-12-01"),
            "body": f'{{"observations": [{", ".join(elements)}]}}',
        }
        for month, elements in enumerate(monthly_elements, 1)
    ]


def make_payloads_df(spark, *monthly_elements):
    return make_input_df(
        spark, "weather_payloads", make_monthly_fetches(*monthly_elements)
    )


def test_profile_reports_new_fields_and_type_changes(spark):
    january = (
        '{"valid_time_gmt": 1, "temp": 30}',
        '{"valid_time_gmt": 2, "temp": 1e2}',
        '{"temp": "untimed"}',
    )
    february = (
        '{"valid_time_gmt": 3, "temp": 30.5, "sky": [1]}',
        '{"valid_time_gmt": 4, "temp": null, "sky": true}',
    )
    march = ['{"valid_time_gmt": 5, "temp": "30", "Temp": 1, "sky": {"low": 2}}']
    profile = collect(
        profile_fields(
            parse_variant_observations(
                make_payloads_df(spark, january, february, march)
            )
        )
    )
    actual = {
        row.key("field", "json_type"): (
            row.occurrences,
            row.first_month.month,
            row.last_month.month,
            row.status,
        )
        for row in profile
    }
    assert actual == {
        ("valid_time_gmt", "number"): (5, 1, 3, "read"),
        ("temp", "number"): (3, 1, 2, "read"),
        ("temp", "null"): (1, 2, 2, "read"),
        ("temp", "string"): (1, 3, 3, "lost"),
        ("Temp", "number"): (1, 3, 3, "ignored"),
        ("sky", "array"): (1, 2, 2, "ignored"),
        ("sky", "boolean"): (1, 2, 2, "ignored"),
        ("sky", "object"): (1, 3, 3, "ignored"),
    }


def test_variant_and_fixed_schema_parsers_return_same_observations(spark):
    epochs = [
        f'{{"valid_time_gmt": {epoch}}}'
        for epoch in ("1", "-1", "1.0", '"2"', "null", "[3]", 2**70)
    ]
    mixed_types = ["7", "null", "[]", "{}", '{"valid_time_gmt": 4}']
    duplicate_keys = ['{"valid_time_gmt": 5, "valid_time_gmt": 6}']
    nested_duplicates = [
        '{"sky": {"low": 1, "low": 2}, "valid_time_gmt": 7}',
        '{"valid_time_gmt": 8}',
    ]
    payloads_df = make_payloads_df(
        spark,
        epochs,
        mixed_types,
        duplicate_keys,
        nested_duplicates,
        [],
        ['{"valid_time_gmt": 9'],
    )
    expected = collect(
        weather.parse_observations(payloads_df).select(*OBSERVATION_COLUMNS)
    )
    assert sorted(row.valid_time_gmt for row in expected) == [-1, 1, 4, 6, 7, 8]
    assert_rows(parse_variant_observations(payloads_df).drop("fields"), expected)


def test_fields_are_cast_to_requested_types_or_null(spark):
    elements = [
        '{"valid_time_gmt": 1, "vis": 9.5, "cloud base": [300, 900]}',
        '{"valid_time_gmt": 2, "vis": "far", "cloud base": 300}',
        '{"valid_time_gmt": 3, "vis": 1, "vis": "2"}',
    ]
    observations_df = parse_variant_observations(make_payloads_df(spark, elements))
    rows = (
        extract_typed_fields(observations_df, "vis DOUBLE, `cloud base` ARRAY<INT>")
        .orderBy("pos")
        .collect()
    )
    assert [(row["vis"], row["cloud base"]) for row in rows] == [
        (9.5, [300, 900]),
        (None, None),
        (2.0, None),
    ]
    with pytest.raises(ValueError, match="Pos"):
        extract_typed_fields(observations_df, "Pos INT")


def test_stored_fields_are_queryable_with_sql_and_overwritten_on_rerun(spark, tmp_path):
    for amounts in (["T", "T", 1], ["T", 0.5]):
        elements = [
            json.dumps({"valid_time_gmt": 1, "precip_total": amount})
            for amount in amounts
        ]
        tables = write_tables(
            tmp_path / "in", weather_payloads=make_monthly_fetches(elements)
        )
        weather_extra_fields(spark, tables.folder, str(tmp_path))
        trace_count_expr = "count_if(try_cast(fields['precip_total'] AS STRING) = 'T')"
        counts = spark.sql(
            f"SELECT {trace_count_expr}, count(*) FROM parquet.`{tmp_path}/open_observations`"
        ).first()
        assert tuple(counts) == (amounts.count("T"), len(amounts))


def test_distinguishes_strings_from_numbers_with_escaped_or_duplicate_keys(spark):
    fields = [
        '"r\\u0068": "1.0E-4"',
        '"rh": -0.0',
        '"rh": "0", "rh": 0',
        '"gust": {"a":1,"a":2}, "rh": ""',
        '"z": 1',
    ]
    elements = [f'{{"valid_time_gmt": 1, {field}}}' for field in fields]
    parsed_df = with_elements(
        make_payloads_df(spark, elements, ["7", *elements]), as_text=True
    )
    expected = [f"{STRING_MARKER}1.0E-4", "-0.0", "0", STRING_MARKER, None]
    actual = parsed_df.orderBy("fetch_id").select("elements.rh").collect()
    assert [row.rh for row in actual] == [expected, [None, *expected]]


def test_single_string_value_in_body_is_exported_unchanged(spark):
    strings = [
        '"0"',
        '"-0.0"',
        '"\\u0030"',
        '"1.0E-4"',
        '"1.0\\u0045-4"',
        '"NE5"',
        '"\'T"',
        '"T"',
        '"31"',
    ]
    monthly_elements = (
        [f'{{"valid_time_gmt": 1, "precip_total": {string}}}'] for string in strings
    )
    request = dict(
        request_id=1,
        station="QA",
        country_code="XA",
        start_date=day("01-01"),
        end_date=day("12-31"),
    )
    requested = RequestedWeather(
        make_input_df(spark, "weather_requests", [request]),
        make_payloads_df(spark, *monthly_elements),
        as_text=True,
    )
    assert [
        row.precip for row in collect(requested.history().orderBy("position"))
    ] == list(map(json.loads, strings))
