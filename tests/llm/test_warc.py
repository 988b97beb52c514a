"""Tests for WARC archive round trips and the merged capture index."""

import datetime
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import collect, group_by_key
from transitloom.llm.capture_index import (
    with_capture_history,
    build_capture_index,
    loser_tree_merge,
    url_key,
)
from transitloom.llm.warc import read_archives, write_archives

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, seconds BIGINT"


@given(st.lists(st.lists(st.binary(max_size=2), max_size=8).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    readers = list(map(iter, runs))
    assert [next(readers[run_index]) for run_index in loser_tree_merge(runs)] == sorted(
        sum(runs, [])
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org/a?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@example.org:80": "org,example)/",
        "http://m.example.org:8080/?": "org,example,m:8080)/",
        "No Host": "no host",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url STRING")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_edge_case_pages_round_trip_as_valid_records(spark, tmp_path):
    # Synthetic inputs: a page body that resembles a WARC record, and a URL that attempts header injection.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    injection_url = "http://a.example/ b\r\nWARC-Page-ID: 99"
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    html_by_id = {
        1: large_html,
        3: large_html,
        2: large_html,
        4: small_html,
        5: small_html,
        6: None,
        7: "",
        8: warc_like_html,
        None: large_html,
    }
    html_by_id[9] = random.Random(9).randbytes(3_000_000).hex()
    urls = {1: injection_url, 2: None, 3: "http://a.example/é"}
    rows = [
        (page_id, urls.get(page_id, "http://a.example/"), html, page_id)
        for page_id, html in html_by_id.items()
    ]
    pages_df = spark.createDataFrame(rows + rows[:2], PAGES_SCHEMA).withColumn(
        "digest", F.lit("other")
    )
    archives_df = write_archives(
        pages_df, str(tmp_path / "with space"), F.timestamp_seconds("seconds")
    )
    records = collect(read_archives(archives_df))

    assert len(records) == sum(row.records for row in archives_df.collect()) == 12
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {1: 3, 2: 3}
    assert {"about:blank", "http://a.example/%20b%0D%0AWARC-Page-ID:%2099", urls[3]} < {
        row.url for row in records
    }
    record_ids = {}
    for row in records:
        payload = (html_by_id[row.page_id] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        assert row.payload == (payload if row.record_type == "response" else b"")
        assert row.captured_at == datetime.datetime.fromtimestamp(
            row.page_id or 0, datetime.UTC
        )
        compressed = (tmp_path / "with space" / Path(row.archive).name).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, block = gzip.decompress(compressed).partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        record_ids[row.page_id] = fields["WARC-Record-ID"], fields.get("WARC-Refers-To")
    assert (
        record_ids[1][1] == record_ids[2][1] == record_ids[3][0]
        and record_ids[3][1] is None
    )


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the gzip stream.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\n\r\n")[:-5])
    with pytest.raises(PythonException, match="ends within the record"):
        read_archives(
            spark.createDataFrame(
                [((tmp_path / "cut.warc.gz").as_uri(),)], "archive STRING"
            )
        ).collect()


@pytest.mark.usefixtures("scattered")
def test_capture_histories_are_sorted_across_archives_and_ranges(spark, tmp_path):
    rng = random.Random(10)
    urls = ["http://hot.example/"] * 20 + [
        f"https://www.s{n % 7}.example/{'é' * (n % 5)}" for n in range(40)
    ]
    rows = [
        (page_id, rng.choice(urls), str(page_id), rng.randint(-20, 20))
        for page_id in range(-600, 600)
    ]
    archives_df = write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path),
        F.col("seconds"),
        archive_bytes=9000,
    )
    index_df = build_capture_index(read_archives(archives_df), range_captures=60)
    actual = collect(with_capture_history(index_df).orderBy("index_position"))
    assert archives_df.count() > 24
    assert [row.index_position for row in actual] == list(range(1200))
    assert actual == sorted(
        actual, key=lambda row: row.key("url_key", "captured_at", "page_id")
    )
    assert sorted((row.page_id, row.url) for row in actual) == [row[:2] for row in rows]
    for history in group_by_key(actual, "url_key").values():
        assert [row.key("capture_number", "n_captures") for row in history] == [
            (i + 1, len(history)) for i in range(len(history))
        ]
