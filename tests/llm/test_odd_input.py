"""Tests for duplicate rows, nulls, collisions with internal column names, and concurrent operators."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import make_unique_words, write_corpus
from tests.support import collect
from transitloom.llm import staging
from transitloom.llm.capture_index import with_capture_history, build_capture_index
from transitloom.llm.recipe import mix_corpus
from transitloom.llm.tables import SCHEMAS

INTERNAL_COLUMN_NAMES = (
    "doc",
    "_doc",
    "PLAN",
    "_plan",
    "sort_key",
    "first",
    "_first",
    "part",
    "_part",
    "before",
    "_before",
)


def with_literal_columns(df, *names):
    return df.withColumns({name: F.lit(name) for name in names})


def test_internal_columns_do_not_overwrite_input_columns(spark):
    df = with_literal_columns(spark.range(3), *INTERNAL_COLUMN_NAMES)
    docs = df.selectExpr("*", "id AS doc_id", "'web' AS source")
    capture_exprs = (
        "id AS page_id",
        "id AS offset",
        "'a' AS archive",
        "'http://a.example' AS url",
    )
    captures = df.selectExpr("*", *capture_exprs, "timestamp_seconds(0) AS captured_at")
    for result in (
        mix_corpus(docs, F.lit(10)),
        with_capture_history(build_capture_index(captures)),
    ):
        assert [row.key(*INTERNAL_COLUMN_NAMES) for row in collect(result)] == [
            INTERNAL_COLUMN_NAMES
        ] * 3


def test_all_stages_handle_nulls_duplicate_rows_and_extra_columns(spark, tmp_path):
    text, long_text = (" ".join(make_unique_words(size, size)) for size in (60, 20_000))
    rows = (
        [(1, text, None, None, None)] * 2
        + [(2, text, "en", None, 5)] * 2
        + [(None, text, "en", None, 5)]
    )
    rows += [
        (3, None, None, None, None),
        (4, " ", "en", None, 1),
        (5, long_text, "en", "books", 7),
    ]
    extra_columns = (
        *INTERNAL_COLUMN_NAMES,
        "kept",
        "copies",
        "spans",
        "removed_words",
        "size",
        "count",
        "target",
    )
    docs = with_literal_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"]), *extra_columns
    )
    tables = write_corpus(spark, tmp_path)
    with ThreadPoolExecutor(len(corpus_pipeline.STAGES)) as pool:
        results = pool.map(
            lambda stage: collect(stage[1](spark, docs, tables.folder)),
            corpus_pipeline.STAGES,
        )
        *doc_results, packed = results
    assert {tuple(row) for result in doc_results for row in result} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    filtered, deduplicated, trimmed, mixed = (
        Counter(row.doc_id for row in result) for result in doc_results
    )
    assert filtered == {1: 2, 2: 2, None: 1, 5: 1}
    assert deduplicated == {1: 1, None: 1, 3: 1, 4: 1, 5: 1}
    assert trimmed == {1: 2, None: 1, 3: 1, 4: 1, 5: 1}
    assert mixed == {1: 4, 2: 4, None: 2, 3: 2, 4: 2, 5: 1}
    assert Counter(row.doc_id for row in packed) == {1: 2, 2: 2, None: 1, 5: 3}


def test_concurrent_operators_restore_session_config(spark):
    original_conf = spark.conf.get(staging._SHUFFLE_CLEANUP_CONF)
    first_started = threading.Event()
    second_started = threading.Event()

    @staging.keeps_only_result
    def signal_and_wait(df, started, wait):
        started.set()
        wait(60)
        return df

    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(
            signal_and_wait, spark.range(1), first_started, second_started.wait
        )
        first_started.wait(60)
        signal_and_wait(spark.range(1), second_started, first_future.result)
    assert spark.conf.get(staging._SHUFFLE_CLEANUP_CONF) == original_conf
