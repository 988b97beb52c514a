"""Generators for small input tables with many ties, missing values, duplicates and corrupt records.

All data here is synthetic, including the malformed archives, pages and JSON bodies.
"""

import csv
import datetime
import io
import itertools
import random
import zipfile

from tests.support import DAY, day, parse_timestamp, make_zip

AGENCIES = ["metro", "Metro", "_büs line", "polar"]
ROUTES = ["18", "018", "N 8/9"]
STOPS = ["1", "01", "a", "A", "é", "6", "7", "8", "9"]
TRIPS = ["t1", "T1", "007", "7", "t5", "t6"]
SERVICES = ["wk", "07", "7"]

# Dates around the DST transitions: clocks go forward in Adelaide (10-01) and back in Chicago (11-05).
APC_DATES = "09-02 09-05 09-12 09-19 09-30 10-01 10-06 10-07 10-13 10-14 10-20 10-23 10-24 11-04 11-05 11-06".split()

# Two agencies share a city, one is on the antimeridian and one is at the North Pole.
CENTRES = {
    "metro": (36.1, -86.7),
    "Metro": (36.105, -86.7),
    "_büs line": (-17.0, 180.0),
    "polar": (89.995, 0.0),
}

SITE = "https://feeds.example"


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    pages = list(_make_listing_pages(rng))
    return {
        "apc_records": _make_apc_records(rng),
        "feed_archives": list(_archives(rng)),
        "feed_registry": _make_registry(),
        "download_requests": _make_download_requests(rng),
        "listing_pages": pages,
        "download_responses": list(_make_download_responses(rng)),
        "weather_requests": _make_weather_requests(),
        "weather_payloads": list(_payloads(rng)),
        "weather_stations": _make_stations(),
        "agency_directory": [
            {"agency": "metro", "location_key": "QA:2:XA"},
            {"agency": "Metro", "location_key": "QB:4:XB"},
            {"agency": "_büs line", "location_key": "QC:2:XA"},
            {"agency": "polar", "location_key": None},
        ],
        "route_shapes": list(_make_shapes(rng)),
    }


def _maybe_replace(rng, value, *replacements, chance=0.06):
    return rng.choice(replacements or [None]) if rng.random() < chance else value


def _make_apc_records(rng):
    ids = iter(rng.sample(range(-50, 50_000), 20_000))
    rows = []
    for agency, date in itertools.product([*AGENCIES, "unlisted"], map(day, APC_DATES)):
        for trip_index in rng.sample(
            range(len(TRIPS)), rng.choice([3, 4]) if agency in AGENCIES[:2] else 1
        ):
            rows += _make_trip_records(rng, ids, agency, date, trip_index)
    rows += rng.choices(rows, k=60) + [rows[3]] * 30
    rng.shuffle(rows)
    return rows


def _make_trip_records(rng, ids, agency, date, trip_index):
    midnight = datetime.datetime.combine(date, datetime.time())
    start_time = midnight + datetime.timedelta(
        minutes=rng.choice([70, 125, 425, 430, 465, 700, 1000, 1435])
    )
    trip = {
        "agency": agency,
        "transit_date": date,
        "year": date.year,
        "month": date.month,
        "day": date.day,
        "route_id": _maybe_replace(
            rng, ROUTES[trip_index // 4], None, ROUTES[2], chance=0.1
        ),
        "trip_id": _maybe_replace(rng, TRIPS[trip_index], None, "unplanned"),
        "vehicle_id": _maybe_replace(rng, rng.choice([1, 2**40])),
        "vehicle_capacity": _maybe_replace(rng, 9, chance=0.2),
    }
    first_sequence = rng.choice([0, 1, 1, 1, 61, -2, 2**31 - 9])
    counts_missing = rng.random() < 0.08
    sequences = list(range(first_sequence, first_sequence + rng.choice([1, 3, 7, 8])))
    sequences = _maybe_replace(
        rng,
        sequences + rng.sample(sequences, rng.randint(0, 1)),
        [None, None],
        chance=0.03,
    )
    for stop_index, sequence in enumerate(sequences):
        scheduled_time = start_time + datetime.timedelta(minutes=5 * stop_index)
        arrival_time = scheduled_time + datetime.timedelta(
            seconds=rng.choice([-61, -60, 0, 0, 45, 300, 301, 1500])
        )
        yield trip | {
            "record_id": next(ids),
            "direction_id": _maybe_replace(rng, 0, None, 1),
            "stop_sequence": _maybe_replace(rng, sequence, chance=0.02),
            "stop_id": _maybe_replace(
                rng, STOPS[stop_index % 6], None, *STOPS, "10", "11", "12", chance=0.15
            ),
            "overload_id": _maybe_replace(rng, 0, None, 1, 2, -1, chance=0.04),
            "disrupted": _maybe_replace(rng, False, None, None, True),
            "remark": _maybe_replace(rng, None, "", 'door "stuck",\nreopened'),
            "scheduled_time": _maybe_replace(rng, scheduled_time, chance=0.03),
            "arrival_time": _maybe_replace(rng, arrival_time, chance=0.03),
            "departure_time": _maybe_replace(
                rng,
                arrival_time + datetime.timedelta(seconds=rng.choice([0, 20, 20, -5])),
            ),
            "boardings": (
                None
                if counts_missing
                else _maybe_replace(rng, rng.randint(0, 7), None, -1, 255, chance=0.04)
            ),
            "alightings": (
                None
                if counts_missing
                else _maybe_replace(rng, rng.randint(0, 5), None, -2, chance=0.04)
            ),
            "received_at": midnight + DAY * rng.choice([0, 0, 0, 0, 1, 2, 3, 20]),
        }


def _make_csv(rng, header, rows):
    column_order = rng.sample(range(len(header.split())), len(header.split()))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header.split()[i] for i in column_order)
    for row in rng.sample(rows, len(rows)):
        fields = [row[i] for i in column_order]
        writer.writerows(
            [
                _maybe_replace(
                    rng, fields, fields[:-1], [*fields, "surplus"], chance=0.03
                )
            ]
        )
        writer.writerows([[]] * _maybe_replace(rng, 0, 1))
    return (
        buffer.getvalue()
        .encode(rng.choice(["utf-8", "utf-8-sig"]))
        .replace(b"~", b"\xff")
    )


def _make_time_text(rng, seconds):
    text = f"{seconds // 3600:{rng.choice(['', '02'])}}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    return _maybe_replace(
        rng, text, "", "7:60:00", "100:00:00", " 07:00:00", "07:00", chance=0.04
    )


def _make_stops(rng, agency):
    rows = []
    for stop_index, stop in enumerate([*STOPS[:-1], STOPS[0], "", "depot", "yard"]):
        lat = CENTRES[agency][0] + 0.0016 * (stop_index % 4)
        lon = (
            CENTRES[agency][1]
            + (40 if agency == "polar" else 0.0031) * (stop_index - 3)
            + 180
        ) % 360 - 180
        coordinates = _maybe_replace(
            rng,
            [f"{lat:.5f}", f"{lon:.5f}"],
            ["", ""],
            ["91", "0"],
            ["NaN", "1"],
            ["5d", "1"],
            [1, 2],
        )
        rows.append(
            [
                stop,
                _maybe_replace(
                    rng, f"Stop {stop}", "", ' Main, "North"\r\nside ', "Caf~"
                ),
                *coordinates,
            ]
        )
    return rng.sample(rows, len(rows) - rng.randint(0, 1))


def _make_feed(rng, agency):
    start_date = day("08-20") + DAY * rng.choice([0, 0, 10, 23, 24, 40, 41, 60, 75])
    end_date = start_date + DAY * rng.choice([0, 1, 12, 30, 30, 60, 100])
    calendar_rows = [
        [
            service,
            *rng.choices("1110", k=7),
            f"{start_date:%Y%m%d}",
            f"{end_date:%Y%m%d}",
        ]
        for service in [*SERVICES, "", "wk"]
    ]
    calendar_rows.append(
        [
            "draft",
            *"1111111",
            f"{start_date:%Y%m%d}",
            rng.choice(["TBD", "20230231", "00000101", ""]),
        ]
    )
    exceptions = [
        [
            rng.choice([*SERVICES, "fête"]),
            f"{start_date + (end_date - start_date) * rng.random():%Y%m%d}",
            rng.choice("11223"),
        ]
        for _ in range(6)
    ]
    trips = [["x", "none", "t1", ""], ["18", "wk", "", "0"]]
    stop_times = [["ghost", "25:00:00", "", "1", "x"]]
    for trip_index, trip in enumerate(TRIPS):
        if rng.random() < 0.92:
            trips.append(
                [
                    _maybe_replace(rng, ROUTES[trip_index // 4], ""),
                    SERVICES[trip_index % 3],
                    trip,
                    "0012 0"[trip_index],
                ]
            )
        trip_stops = [
            STOPS[(trip_index + step * (1, 1, -1)[trip_index % 3]) % len(STOPS)]
            for step in range(3)
        ]
        for stop_index, stop in enumerate(_maybe_replace(rng, trip_stops, [])):
            arrival_seconds = (
                25_200
                + 300 * stop_index
                + _maybe_replace(rng, 400 * trip_index, 0, 66_000)
            )
            times = [
                _make_time_text(rng, arrival_seconds),
                _make_time_text(rng, arrival_seconds + 30),
            ]
            stop_times += [
                [
                    trip,
                    *times,
                    _maybe_replace(rng, stop, ""),
                    _maybe_replace(rng, stop_index + 1, 1, "-1", "1234567890"),
                ]
            ]
    members = {
        "routes.txt": _make_csv(
            rng, "route_id route_type", [[route, 3] for route in ROUTES]
        ),
        "stops.txt": _make_csv(
            rng, "stop_id stop_name stop_lat stop_lon", _make_stops(rng, agency)
        ),
        "trips.txt": _make_csv(rng, "route_id service_id trip_id direction_id", trips),
        "stop_times.txt": _make_csv(
            rng,
            "trip_id arrival_time departure_time stop_id stop_sequence",
            stop_times + stop_times[-1:],
        ),
        "calendar.txt": _make_csv(
            rng,
            "service_id monday tuesday wednesday thursday friday saturday sunday start_date end_date",
            calendar_rows,
        ),
        "calendar_dates.txt": _make_csv(
            rng,
            "service_id date exception_type",
            [*exceptions, ["wk", "2023-09-12", "1"]],
        ),
    }
    return {
        name: _maybe_replace(rng, content, b"", chance=0.02)
        for name, content in members.items()
        if rng.random() < 0.97
    }


def _make_archive_content(rng, agency):
    members = _make_feed(rng, agency)
    subfolder_zip = make_zip(
        {f"export/{name}": content for name, content in members.items()}
    )
    valid_zip = make_zip(members)
    return _maybe_replace(
        rng,
        valid_zip,
        b"",
        b"<html>Not found</html>",
        valid_zip[:-30],
        subfolder_zip,
        make_zip({}),
        chance=0.2,
    )


def _archives(rng):
    date_stems = [
        f"{day('08-10') + DAY * offset:%Y%m%d}"
        for offset in (0, 10, 20, 33, 34, 50, 52, 70, 82, 130)
    ]
    names = [
        f"{stem}.zip"
        for stem in [
            *date_stems,
            f"{date_stems[6]}-1",
            f"{date_stems[6]}-1-1-1",
            f"_v2_{date_stems[2]}0430",
        ]
    ]
    names += [
        "current.zip",
        "horaire été.zip",
        "a:b#%20?.zip",
        "20231341_20231001.zip",
        "autumn-1.zip",
    ]
    names += ["20230901.ZIP", "20230901.zip.tmp", "._20230901.zip", "notes.txt"]
    files = {
        f"{agency}/{name}": _make_archive_content(rng, agency)
        for agency in AGENCIES
        for name in rng.sample(names, 13)
    }
    members = _make_feed(rng, "metro")
    files["metro/20230905.zip"] = files["metro/20230905-1.zip"] = files[
        "Metro/20230905.zip"
    ] = make_zip(members)
    files["metro/again.zip"] = make_zip(
        dict(reversed(members.items())), zipfile.ZIP_STORED
    )
    files["broken/20230101.zip"] = b""
    files["bare/20230101.zip"] = make_zip({"calendar_dates.txt": "date\n20230102\n"})
    for path, content in files.items():
        yield {
            "path": path,
            "modified_at": parse_timestamp("2023-12-01") + DAY * rng.randint(0, 9),
            "content": content,
        }


def _listing_url(agency):
    return f"{SITE}/p/{agency}/7"


def _make_registry():
    companies = {agency: agency for agency in AGENCIES} | {
        "metro ltd": "metro",
        "never fetched": "elsewhere",
    }
    return [
        {"company": name, "base_url": SITE, "listing_url": _listing_url(agency)}
        for name, agency in companies.items()
    ]


def _make_download_requests(rng):
    companies = [
        *AGENCIES,
        *AGENCIES,
        "metro ltd",
        "metro ltd",
        "never fetched",
        "METRO",
        "metro ",
        None,
    ]
    bounds = [None, None, day("09-30"), day("10-01"), day("10-05"), day("10-31")]
    requests = [
        dict(company=name, start_date=rng.choice(bounds), end_date=rng.choice(bounds))
        for name in companies
    ]
    return [
        row | {"request_id": request_id}
        for request_id, row in enumerate([*requests, requests[0], {"company": "Metro"}])
    ]


_URL_SUFFIXES = [
    "latest",
    "20231001",
    "20231001-1",
    "2023-10-01",
    "20231031",
    "2023-02-30",
    "autumn",
    "Autumn",
    "-1",
    "",
]


def _make_anchor(rng, agency):
    valid_labels = [
        "1 October 2023",
        "01 OCT 2023",
        "October 31, 2023",
        "2023-09-30",
        "<b>5</b> oct 2023",
        "\n 5 May 2023 ",
    ]
    invalid_labels = [
        "31 September 2023",
        "Oct 5, 2023",
        "5 Sept 2023",
        "2023-10-5",
        "5.10.2023",
        "",
        "About &amp; help",
    ]
    href = _maybe_replace(
        rng,
        f"/p/{agency}/7/{rng.choice(_URL_SUFFIXES)}",
        "#",
        "/find?kind=bus&amp;group=1",
        "",
        chance=0.12,
    )
    templates = ['<a href="{}">{}</a>'] * 6 + [
        "<A title='a > b' HREF='{}' class=' '>{}</A>"
    ]
    templates += [
        '<a class=" btn small " href="{}">{}</a>',
        '<a name="{}">{}</a>',
        '<!-- <a href="{}">{}</a> -->',
    ]
    templates += [
        "<script>'</div><a href=\"{}\">{}</a>'</script>",
        '<div><p><a href="{}">{}<br></a></div>',
    ]
    return rng.choice(templates).format(
        href, _maybe_replace(rng, rng.choice(valid_labels), *invalid_labels, chance=0.2)
    )


def _make_listing_pages(rng):
    ids = iter(rng.sample(range(1_000), 200))
    for agency, page_number in itertools.product(AGENCIES, range(5)):
        for _ in range(rng.choice([1, 1, 1, 2, 3] if page_number != 3 else [0, 1])):
            pagination = "".join(
                f'<a href="/p/{agency}/7?p={target_page}">{target_page}</a>'
                for target_page in (1, page_number + 1)
            )
            links = "".join(_make_anchor(rng, agency) for _ in range(9)) + pagination
            prefix = '<div class="row-top Row"><a href="/skip">1 May 2023</a></div><DIV class="wide\nrow">'
            suffix = rng.choice(
                [
                    '</div><div class="row"><a href="/late">2 May 2023</a></div>',
                    "</body></html>",
                ]
            )
            yield {
                "fetch_id": next(ids),
                "agency": agency,
                "url": _listing_url(agency)
                + (f"?p={page_number}" if page_number else ""),
                "fetched_at": parse_timestamp("2023-12-01") + DAY * rng.randint(0, 1),
                "html": _maybe_replace(
                    rng, f"<html><body>{prefix}{links}{suffix}", None, "<h1>503</h1>"
                ),
            }


def _make_download_responses(rng):
    ids = iter(rng.sample(range(1_000), 400))
    for agency, suffix in itertools.product(AGENCIES, _URL_SUFFIXES):
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            content = _maybe_replace(
                rng, _make_archive_content(rng, agency), chance=0.2
            )
            yield {
                "fetch_id": next(ids),
                "download_url": f"{_listing_url(agency)}/{suffix}/download",
                "fetched_at": parse_timestamp("2023-12-02") + DAY * rng.randint(0, 1),
                "http_status": (
                    None if content is None else rng.choice([200, 200, 503, None])
                ),
                "content": content,
            }


def _make_stations():
    rows = [
        ("QA:2:XA", "US/Central", 36.4, -86.7),
        ("QB:4:XB", "Australia/Adelaide", 36.4, -86.7),
        ("QD:2:XD", "Pacific/Fiji", -17.9, -179.99),
        ("QE:2:XE", "UTC", 89.5, 170.0),
        ("QF:2:XE", "UTC", 89.5, -10.0),
        ("QG:2:XE", "UTC", 90.2, 0.0),
        ("QH:2:XE", "UTC", None, -86.7),
    ]
    return [
        dict(zip(("location_key", "timezone", "latitude", "longitude"), row))
        for row in rows
    ]


def _make_weather_requests():
    rows = [
        ("QA", "XA", None, "09-15", "12-30", None),
        ("QA", "XA", 2, "09-15", "12-30", "Asia/Kathmandu"),
        ("QA", "XA", 2, "09-15", "12-30", "Nowhere/Town"),
        ("QA", "XA", 2, "10-31", "11-30", None),
        ("QA", "XA", 2, "10-31", "10-31", "UTC"),
        ("QA", "XA", 2, "10-01", "10-30", "UTC"),
        ("QA", "XA", 2, "11-30", "09-01", "UTC"),
        ("qa", "XA", 2, "09-01", "09-30", "UTC"),
        ("QB", "XB", 4, "08-01", "2024-02-29", "Australia/Adelaide"),
        ("QB", "XB", 4, "09-01", "10-31", "+05:00"),
        ("QB", "XB", 4, "09-01", "11-30", "ROC"),
        ("QC", "XA", 2, "01-01", "12-31", "America/St_Johns"),
        ("QZ", "XA", 2, "01-01", "12-31", "EST"),
    ]
    return [
        dict(
            request_id=request_id,
            station=station,
            country_code=country,
            number=location_number,
            timezone=timezone,
        )
        | {"start_date": day(start), "end_date": day(end)}
        for request_id, (
            station,
            country,
            location_number,
            start,
            end,
            timezone,
        ) in enumerate(rows)
    ]


_BAD_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"observations": []}',
    '{"errors": ["nothing recorded"]}',
    '{"observations": {"valid_time_gmt": 1}}',
    '{"observations": [{"valid_time_gmt": null}]}',
    '{"observations": [{"valid_time_gmt": 1696118400, "temp": 1}, {"valid_ti',
    '{"observations": [{"valid_time_gmt": 1696118400}]} trailing',
    '[{"observations": [{"valid_time_gmt": 1696118400}]}]',
    "null",
    "7",
]


def _make_observation(rng, epoch):
    is_rainy_day = epoch // 86_400 % 3 == 0
    fields = {
        "valid_time_gmt": _maybe_replace(
            rng, epoch, "null", f"{epoch}.5", f'"{epoch}"', chance=0.02
        ),
        "obs_name": rng.choice(
            ['"North/S\\u00fcd"', '"North/Süd"', '"A=b: c"', "null"]
        ),
        "temp": _maybe_replace(
            rng,
            rng.choice([50, 55.5, 60, 61]),
            "null",
            85.51,
            90.004,
            120,
            -20,
            '"hot"',
            chance=0.15,
        ),
        "dewPt": rng.choice([40, -3, "null", "1e2"]),
        "rh": rng.choice([64, 100, '"n/a"']),
        "wdir_cardinal": rng.choice(['"N"', '""', "null"]),
        "wspd": rng.choice([0, 9, 12.5, "null"]),
        "gust": rng.choice(["null", 0, "0.0", 23]),
        "pressure": rng.choice([30, "30.10", "30.00", 29.91, "null"]),
        "precip_total": rng.choice(
            [0.12, 0.12, 1, "0.0005", '"T"'] if is_rainy_day else ["null", 0, "0.00"]
        ),
        "wx_phrase": rng.choice(
            [
                '"Fair"',
                '" Fair "',
                '"Fog, \\"thin\\"\\\\"',
                '"a\\r\\nb\\nc"',
                '""',
                "null",
            ]
        ),
    }
    text = (
        "{"
        + ", ".join(
            f'"{name}": {value}'
            for name, value in fields.items()
            if rng.random() < 0.97
        )
        + "}"
    )
    return _maybe_replace(rng, text, "null", "5", "{}", chance=0.02)


def _make_weather_body(rng, month):
    epochs = []
    for date in (
        date
        for date in map(day, APC_DATES)
        if month in (date.month, (date + DAY).month)
    ):
        midnight = (date - datetime.date(1970, 1, 1)).days * 86_400
        hours = [-9, -8, -7.5, 0, 3, 5, 6, 6, 6.5, 7, 7.25, 9, 12, 18, 21]
        epochs += [midnight + int(hour * 3600) for hour in hours if rng.random() < 0.85]
    rng.shuffle(epochs)
    return (
        '{"metadata": {}, "observations": ['
        + ", ".join(_make_observation(rng, epoch) for epoch in epochs)
        + "]}"
    )


def _payloads(rng):
    ids = iter(rng.sample(range(1_000), 200))
    fetches = [("QZ:2:XA", month, body) for month, body in enumerate(_BAD_BODIES, 1)]
    for location_key, month in itertools.product(
        ["QA:2:XA", "QB:4:XB", "QC:2:XA"], [9, 10, 11]
    ):
        bodies = [
            _maybe_replace(
                rng, _make_weather_body(rng, month), *_BAD_BODIES, chance=0.15
            )
            for _ in range(rng.randint(1, 3))
        ]
        fetches += [(location_key, month, body) for body in bodies]
    for location_key, month, body in fetches:
        yield {
            "fetch_id": next(ids),
            "location_key": location_key,
            "month_start": datetime.date(2023, month, 1),
            "fetched_at": parse_timestamp(
                rng.choice(["2023-10-31 23:59:59", "2023-11-01", "2023-12-01"])
            ),
            "body": body,
        }


def _make_shapes(rng):
    for shape_id in range(60):
        points = [
            {"lat": rng.uniform(36, 36.1), "lon": rng.uniform(5, 5.1)}
            for _ in range(rng.randint(0, 6))
        ]
        dirty_points = [
            _maybe_replace(
                rng, point, None, point | {"lat": 91.0}, point | {"lon": None}
            )
            for point in points
        ]
        yield {
            "shape_id": shape_id,
            "agency": rng.choice(AGENCIES),
            "route_id": rng.choice(ROUTES),
            "direction_id": rng.choice([0, 0, 1, 1, None]),
            "valid_from": day(rng.choice(["08-01", "08-01", "09-12", "10-14"])),
            "points": _maybe_replace(
                rng, dirty_points, None, points[:1] * 3, chance=0.1
            ),
        }
