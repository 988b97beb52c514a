"""Tests for listing pages, download plans and file naming, using hand-computed cases."""

import contextlib
import datetime
import itertools
import random
import re

from tests.brute_force import listings as brute_force
from tests.support import (
    Record,
    assert_rows,
    collect,
    day,
    make_input_df,
    group_by_key,
    parse_timestamp,
    write_tables,
)
from transitloom.operators.crawl import reachable_pages
from transitloom.operators.downloads import with_unique_names
from transitloom.operators.free_text_dates import free_text_date_links
from transitloom.plans.downloads import feed_download_plan
from transitloom.plans.listings import listing_free_text_dates, listing_links
from transitloom.sources.html_anchors import read_anchors, register_anchor_function

LISTING = "https://feeds.example/p/metro/7"

FIRST_PAGE = """
<div class="row"><div>
  <a href="/p/metro/7/latest">31 October 2023</a>
  <a href="/p/metro/7/20231001"><b>1 October 2023</b></a> <a href="/p/metro/7/20231001">1 October 2023</a>
  </div>
  <a href="/p/metro/7/autumn">5 Oct 2023</a> <a href="/p/metro/7/20230930">30 September 2023</a>
  <a class="btn" href="/p/metro/7/20231002">2 October 2023</a> <a href="#">9 October 2023</a>
  <a href="/about">About</a> <a name="top"></a> <a href="/p/metro/7?p=2">2</a> <a href="/x?group=1">3 October 2023</a>
</div><div class="row"><a href="/p/metro/7/second-block">4 October 2023</a></div>
"""
PAGES = {
    LISTING: FIRST_PAGE,
    f"{LISTING}?p=2": '<div class=row><a href="/p/metro/7/2023-10-07">2023-10-08</a><a href="/p/metro/7?p=3">3</a>',
    f"{LISTING}?p=3": '<div class=row><a href="/p/metro/7/two-hops-away">6 October 2023</a>',
}


def make_page_fetches(html_by_url):
    fetch = {"agency": "metro", "fetched_at": parse_timestamp("2023-12-15 10:00")}
    return [
        fetch | {"fetch_id": n, "url": url, "html": html}
        for n, (url, html) in enumerate(html_by_url.items())
    ]


def test_download_plan_follows_one_hop_and_rejects_unknown_companies(spark, tmp_path):
    october = {"start_date": day("10-01"), "end_date": day("10-31")}
    tables = write_tables(
        tmp_path / "tables",
        listing_pages=make_page_fetches(PAGES),
        feed_registry=[{"company": "Metro Ltd", "listing_url": LISTING}],
        download_requests=[
            {"request_id": 1, "company": "Metro Ltd", **october},
            {"request_id": 2, "company": "metro"},
        ],
    )
    plan_df = feed_download_plan(spark, tables.folder, str(tmp_path))
    names = sorted(row.gtfs_file for row in collect(plan_df))
    assert names == ["20231001.zip", "20231007.zip", "20231031.zip", "autumn.zip"]
    assert [
        row.request_id
        for row in collect(
            spark.read.parquet(str(tmp_path / "rejected_download_requests"))
        )
    ] == [2]

    links = collect(listing_links(spark, tables.folder, day("10-05"), day("10-08")))
    dates = sorted(row.link_date for row in links if row.kind == "download")
    assert dates == [day("10-05"), day("10-06"), day("10-08")]
    assert sum(row.kind == "page" for row in links) == 3


def test_read_anchors_tolerates_malformed_html(spark):
    # Synthetic, deliberately malformed HTML.
    html = "<div class=row></span><td><a href>one</td> outside <a href=2>two <a href=3>three</a></a><![x><a href=4>four"
    anchors = collect(
        read_anchors(
            make_input_df(spark, "listing_pages", make_page_fetches({LISTING: html}))
        )
    )
    assert [row.href for row in anchors] == ["", "2", "3", "4"]
    assert [row.text for row in anchors] == ["one", "two three", "three", "four"]


def test_crawl_depth_uses_shortest_path_across_listings(spark):
    chain = ["a", *(f"a?p={page}" for page in range(1, 300))]
    edges = [*itertools.pairwise(chain), ("a", "b"), ("b", "a"), ("b", "a?p=298")]
    links_df = spark.createDataFrame(
        [(*edge, "page") for edge in edges], ["url", "link_url", "kind"]
    )
    reachable = collect(
        reachable_pages(
            spark.createDataFrame([("a",), ("a",)], ["listing_url"]), links_df
        )
    )
    expected = {url: depth for depth, url in enumerate(chain)} | {
        "b": 1,
        "a?p=298": 2,
        "a?p=299": 3,
    }
    assert sorted(row.key("url", "depth") for row in reachable) == sorted(
        expected.items()
    )


def test_unique_names_match_sequential_collision_resolution(spark):
    rng = random.Random(3)

    def random_name():
        return (
            rng.choice(["X", "X-11", "x", "", "a.zip"])
            + "-1" * rng.choice([0, 0, 0, 1, 2, 5, 9])
            + ".zip"
        )

    stored = {(rng.choice("ab"), random_name()) for _ in range(20)}
    planned = [
        (rng.choice("ab"), random_name(), day(f"10-0{rng.randint(1, 3)}"), f"link {i}")
        for i in range(150)
    ]
    columns = ["agency", "gtfs_file", "link_date", "link_url"]
    expected = brute_force.resolve_name_collisions(
        *([Record(zip(columns, row)) for row in rows] for rows in (planned, stored))
    )
    df = with_unique_names(
        spark.createDataFrame(planned, columns),
        spark.createDataFrame(list(stored), columns[:2]),
    )
    assert_rows(df, expected)


def test_parses_free_text_dates_across_formats_and_locales(spark):
    cases = {
        "5 Oct 2023": None,
        "5\n  OCT\u00a02023": "10-05",
        "2e fevr. 2023": "02-02",
        "4.Mrz.2023": "03-04",
        "1.º de sep. de 2023": "09-01",
        "Juil-14-2023": "07-14",
        "05Oct2023": "10-05",
        "5 jui 2023": None,
        "Thursday, October 5th, 2023": "10-05",
        "Oct. 5, 2023 at 14:30": "10-05",
        "mar. 3 décembre 2023": "12-03",
        "1er août 2023": "08-01",
        "3. MÄRZ 2023": "03-03",
        "7 de enero de 2023": "01-07",
        "12 октября 2023 г.": "10-12",
        "2023年10月5日": "10-05",
        "2023. október 6.": "10-06",
        "２０２３年１０月７日": "10-07",
        "٨ أكتوبر ٢٠٢٣": "10-08",
        "2023/10/5": "10-05",
        "20231005": "10-05",
        "Feed 20231005": None,
        "15.4.2023": "04-15",
        "5.4.23": "05-04",
        "4/5/2023": "04-05",
        "25/12/2023 ": "12-25",
        "12/25/2023": "12-25",
        "Yesterday": "12-14",
        "vorgestern": "12-13",
        "3 weeks ago": "11-24",
        "il y a 2 mois": "10-15",
        "a year ago": "2022-12-15",
        "5.4.69": "1969-05-04",
        "13-4-68": "2068-04-13",
        "1200 days ago": "2020-09-01",
        "Last 30 days": None,
        "Last bus runs in 2 days": None,
        "Route 5 was cancelled 3 weeks ago": None,
        "9000 years ago": None,
        "5 Oct 23": "10-05",
        "05-Oct-23": "10-05",
        "Mar. 3, 2023": "03-03",
        "2023-10-05T14:30:00Z": "10-05",
        "Updated on 2023-10-05": None,
        "Data set 3 (2023)": None,
        "Route 12 may change in 2024": None,
        "Version 1.2.10": None,
        "10.3.20.23": None,
        "Ligne 2 mars 2023": None,
        "Changes from 4 October 2023": None,
        "Yesterday's news": None,
        "8 stops ago": None,
        "31 September 2023": None,
        "October 2023": None,
        "version 1.2.3": None,
        "valid for 3 weeks": None,
        "About": None,
    }
    html = "<div class=row>" + "".join(f'<a href="/file">{text}</a>' for text in cases)
    links = collect(
        free_text_date_links(
            read_anchors(
                make_input_df(
                    spark, "listing_pages", make_page_fetches({LISTING: html})
                )
            )
        )
    )
    expected = {text.strip(): day(date) for text, date in cases.items() if date}
    assert {row.text: row.link_date for row in links} == expected


def test_free_text_download_plan_skips_links_that_only_mention_a_duration(
    spark, tmp_path
):
    texts = [
        "3 weeks ago",
        "Last 30 days",
        "Last bus runs in 2 days",
        "Route 5 was cancelled 3 weeks ago",
    ]
    html = "<div class=row>" + "".join(
        f'<a href="/file{i}">{text}</a>' for i, text in enumerate(texts)
    )
    tables = write_tables(
        tmp_path,
        listing_pages=make_page_fetches({LISTING: html}),
        feed_registry=[{"company": "Metro", "listing_url": LISTING}],
        download_requests=[{"request_id": 1, "company": "Metro"}],
    )
    plan = collect(feed_download_plan(spark, tables.folder, free_text_dates=True))
    assert [row.key("gtfs_file", "link_date") for row in plan] == [
        ("file0.zip", day("11-24"))
    ]


def test_anchor_udtf_lateral_join_matches_read_anchors(spark):
    register_anchor_function(spark)
    pages_df = make_input_df(
        spark,
        "listing_pages",
        make_page_fetches(
            {**PAGES, "failed": None, "other": "<div class=side><a href=1>one"}
        ),
    )
    for block_class, udtf_call in (
        ("row", "page_anchors(html)"),
        ("side", "page_anchors(html, 'side')"),
    ):
        joined_df = spark.sql(
            f"SELECT url, anchor.* FROM {{saved}}, LATERAL {udtf_call} AS anchor",
            saved=pages_df,
        )
        assert_rows(
            joined_df,
            collect(read_anchors(pages_df.select("url", "html"), block_class)),
        )


def test_free_text_dates_match_dates_in_link_urls(spark, table_set):
    tables = table_set("sf0.01")
    by_source = group_by_key(
        collect(listing_free_text_dates(spark, tables.folder)), "source"
    )
    listing_rows = by_source["listing_pages",]
    agency_rows = by_source["agency_pages",]
    # On the sample agency pages, all /files links have a date, while /info links only have date-like text.
    agency_pages = brute_force.get_latest_fetches(
        tables.rows("agency_pages"), "url"
    ).values()
    anchors = [
        anchor
        for page in agency_pages
        for anchor in brute_force.extract_anchors(page)
        if anchor.css_class is None
    ]
    file_keys = {
        anchor.key("url", "pos")
        for anchor in anchors
        if (anchor.href or "").startswith("/files/")
    }
    file_keys -= {link.key("url", "pos") for link in brute_force.extract_links(anchors)}
    assert {
        row.key("url", "pos")
        for row in agency_rows
        if re.search("/(files|info)/", row.link_url)
    } == file_keys
    fixed_format_keys = {
        link.key("url", "pos") for link in brute_force.links(tables, "download")
    }
    assert fixed_format_keys.isdisjoint(row.key("url", "pos") for row in listing_rows)
    verifiable_rows = [
        row
        for row in listing_rows
        if row.text[-4:].isdigit() and row.link_url[-8:].isdigit()
    ]
    assert verifiable_rows
    for row in verifiable_rows:
        expected_date = datetime.date.fromisoformat(row.link_url[-8:])
        # These listings use day-first numeric dates, but the parser prefers month-first whenever that is valid.
        with contextlib.suppress(ValueError):
            if re.fullmatch("[0-9.]+", row.text):
                expected_date = expected_date.replace(
                    month=expected_date.day, day=expected_date.month
                )
        assert row.link_date == expected_date
