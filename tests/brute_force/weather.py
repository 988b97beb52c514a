"""Brute-force reference implementations for weather exports, whose value formatting SQL cannot express."""

import contextlib
import datetime
import json
import zoneinfo
from functools import cache

from tests.brute_force.listings import get_latest_fetches
from tests.support import Record, group_by_key, index_by_key
from transitloom.plans import weather_sql


def _parse_observations(body):
    with contextlib.suppress(TypeError, ValueError, KeyError):
        observations = json.loads(body)["observations"]
        return [
            obs
            for obs in observations
            if isinstance(obs, dict) and isinstance(obs.get("valid_time_gmt"), int)
        ]
    return []


def _format_observation(obs):
    def get_numeric_field(name):
        return obs[name] if isinstance(obs.get(name), int | float) else None

    return Record(
        tempf=get_numeric_field("temp"),
        wspd=get_numeric_field("wspd"),
        gust=str(obs.get("gust") or 0),
        precip=str(obs.get("precip_total") or 0.0),
        **{name: str(obs.get(name)) for name in ("dewPt", "rh", "pressure")},
        **{name: obs.get(name) for name in ("wdir_cardinal", "wx_phrase")},
    )


@cache
def answers(tables):
    """Return each request that has observations, with its location and formatted observation rows."""
    payloads = get_latest_fetches(
        tables.rows("weather_payloads"), "location_key", "month_start"
    )
    requests = index_by_key(tables.rows("weather_requests"), "request_id")
    result = []
    for key, months in sorted(
        group_by_key(tables.sql(weather_sql.REQUEST_MANIFEST), "request_id").items()
    ):
        month_keys = sorted(
            month.key("location_key", "month_start") for month in months
        )
        monthly_batches = list(
            filter(
                None,
                (
                    _parse_observations(payloads[month].body)
                    for month in month_keys
                    if month in payloads
                ),
            )
        )
        observations = [
            obs
            for batch in monthly_batches
            for obs in sorted(batch, key=lambda obs: obs["valid_time_gmt"])
        ]
        zone = zoneinfo.ZoneInfo(months[0].timezone)
        lines = [
            _format_observation(obs).plus(
                position=position,
                Time=str(datetime.datetime.fromtimestamp(obs["valid_time_gmt"], zone)),
            )
            for position, obs in enumerate(observations, 1)
        ]
        if lines:
            location = str(monthly_batches[-1][0].get("obs_name")).replace("/", "_")
            result.append(requests[key].plus(location=location, lines=lines))
    return result


def spelled_histories(tables):
    return [
        line.without("Time").plus(request_id=row.request_id)
        for row in answers(tables)
        for line in row.lines
    ]


def exports(tables):
    name_template = (
        "{location}_{station}_{country_code}_{start_date:%Y%m%d}_{end_date:%Y%m%d}"
    )
    lines_by_export = {
        name_template.format(**row): row.lines for row in answers(tables)
    }
    return [
        line.plus(
            export_name=name,
            wdir_cardinal=line.wdir_cardinal or None,
            wx_phrase=line.wx_phrase or None,
        )
        for name, lines in lines_by_export.items()
        for line in lines
    ]
