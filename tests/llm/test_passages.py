"""Tests for compact windows and repeated passage removal against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_words,
    make_templated_texts,
    make_unique_words,
    shingles_of,
    meets_jaccard_threshold,
    split_on_whitespace,
)
from tests.support import collect
from transitloom.llm import excerpt_search, shared_keys
from transitloom.llm.compact_windows import compact_windows
from transitloom.llm.passages import remove_repeated_passages, repeated_spans


def sliding_windows(words):
    return [tuple(words[start : start + 50]) for start in range(len(words) - 49)]


def word_spans(row):
    return [(span["first_word"], span["stop_word"]) for span in row.spans]


def assert_no_duplicate_windows(texts, rows):
    doc_id_by_hash = {}
    for row in rows:
        words = [
            word.encode().lower() for word in split_on_whitespace(texts[row.doc_id])
        ]
        for start, window in enumerate(sliding_windows(words)):
            if not any(first <= start <= stop - 50 for first, stop in word_spans(row)):
                assert doc_id_by_hash.setdefault(hash(window), row.doc_id) == row.doc_id


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1, max_size=3),
    st.integers(1, 7),
)
@example(
    [random.Random(size).choices(range(500), k=size) for size in (45, 46, 20_000)], 46
)
def test_compact_windows_cover_each_sliding_window_once_with_its_min_hash(texts, width):
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = np.array(sum(texts, []), np.uint64)
    windows = zip(*compact_windows(hashes, bounds[:-1], bounds[1:], width))
    starts = [
        start
        for first, stop in zip(bounds, bounds[1:])
        for start in range(first, stop - width + 1)
    ]
    actual = [
        (start, min_hash)
        for min_hash, first, last in windows
        for start in range(first, last + 1)
    ]
    assert actual == [(start, hashes[start : start + width].min()) for start in starts]


@pytest.mark.usefixtures("scattered")
def test_removes_repeated_passages_at_exact_word_boundaries(spark):
    passage = make_unique_words("passage", 130)
    long_text = make_unique_words("long", 40_000)
    cases = [
        (make_unique_words(0, 70) + passage + make_unique_words(1, 70), []),
        (make_unique_words(2, 30) + passage + make_unique_words(3, 5), [(30, 160)]),
        (
            make_unique_words(4, 60) + passage[20:70] + make_unique_words(5, 60),
            [(60, 110)],
        ),
        (make_unique_words(6, 60) + passage[20:69] + make_unique_words(7, 60), []),
        (
            make_unique_words(8, 9)
            + edit_words(passage, 40, 90)
            + make_unique_words(9, 9),
            [(9, 139)],
        ),
        (edit_words(passage, *range(3, 130, 7)), []),
        (
            passage[70:] + make_unique_words(10, 80) + passage[:60],
            [(0, 60), (140, 200)],
        ),
        ("\r\n\t".join(passage).replace("a", "A"), [(0, 130)]),
        (make_unique_words(11, 90) * 2, []),
        (long_text, []),
        (long_text[-70:], [(0, 70)]),
        (["again"] * 3000, []),
        (["once", *["again"] * 200], [(1, 201)]),
        *((text, []) for text in EDGE_CASE_TEXTS * 2),
    ]
    docs_df = make_documents_df(spark, [text for text, _ in cases])
    texts = dict(docs_df.collect())
    for row in collect(remove_repeated_passages(docs_df)):
        words, spans = split_on_whitespace(texts[row.doc_id]), cases[row.doc_id][1]
        remaining = [
            word
            for pos, word in enumerate(words)
            if not any(first <= pos < stop for first, stop in spans)
        ]
        assert (word_spans(row), split_on_whitespace(row.text), row.removed_words) == (
            spans,
            remaining,
            len(words) - len(remaining),
        )
        assert spans or row.text == texts[row.doc_id]


def test_deduplicates_texts_built_from_common_sentences(spark):
    rng = random.Random(3)
    sentences = [make_unique_words(("sentence", n), 9) for n in range(24)]
    common_words = sum(sentences, [])
    short_overlaps = [
        make_unique_words(n, 40)
        + common_words[n : n + 10]
        + make_unique_words(-n - 1, 40)
        for n in range(0, len(common_words), 3)
    ]
    long_overlaps = [
        make_unique_words(("own", n), 8)
        + common_words[(offset := rng.randrange(150)) : offset + 55]
        for n in range(12)
    ]
    docs_df = make_documents_df(spark, short_overlaps + long_overlaps)
    texts = dict(docs_df.collect())
    rows = collect(remove_repeated_passages(docs_df))
    assert_no_duplicate_windows(texts, rows)
    shingle_sets = {
        doc_id: list(map(shingles_of, sliding_windows(split_on_whitespace(text))))
        for doc_id, text in texts.items()
    }
    for row in (row for row in rows if row.spans):
        earlier_sets = [
            shingle_set
            for doc_id in range(row.doc_id)
            for shingle_set in shingle_sets[doc_id]
        ]
        repeat_starts = [
            start
            for start, shingle_set in enumerate(shingle_sets[row.doc_id])
            if any(
                meets_jaccard_threshold(shingle_set, candidate)
                for candidate in earlier_sets
            )
        ]
        removed = {pos for first, stop in word_spans(row) for pos in range(first, stop)}
        assert removed <= {
            pos for start in repeat_starts for pos in range(start, start + 50)
        }


def brute_force_repeated_positions(texts):
    """Yield each text's word positions in spans of 50+ words covered by near-duplicate windows from earlier texts."""
    earlier_sets = set()
    for words in texts:
        shingle_sets, covered = [
            frozenset(shingles_of(window)) for window in sliding_windows(words)
        ], set()
        shingles = [
            shingles_of(words[start : start + 5]) for start in range(len(words) - 4)
        ]
        for start, shingle_set in enumerate(shingle_sets):
            for matched_set in (
                candidate
                for candidate in earlier_sets
                if 4 * len(shingle_set & candidate) >= 3 * len(shingle_set)
                and meets_jaccard_threshold(shingle_set, candidate)
            ):
                shared = [
                    pos
                    for pos in range(start, start + 46)
                    if shingles[pos] <= matched_set
                ]
                covered.update(range(shared[0], shared[-1] + 5))
        earlier_sets.update(shingle_sets)
        spans = (set(range(start, start + 50)) for start in covered)
        yield set().union(*(span for span in spans if span <= covered))


def test_removes_near_duplicate_with_high_frequency_shingles(spark):
    passage = make_unique_words("passage", 60)
    fragments = [passage[offset : offset + 20] for offset in range(0, 41, 10)] * 40
    distractors = [
        make_unique_words(n, 30) + fragment + make_unique_words(-n - 1, 30)
        for n, fragment in enumerate(fragments)
    ]
    near_duplicate = (
        make_unique_words("before", 20)
        + edit_words(passage, 30)
        + make_unique_words("after", 20)
    )
    rows = collect(
        remove_repeated_passages(
            make_documents_df(spark, [*distractors, passage, near_duplicate])
        )
    )
    assert {row.doc_id: word_spans(row) for row in rows if row.spans} == {
        len(distractors) + 1: [(20, 80)]
    }


def test_finds_all_near_duplicates_among_common_sentences(spark):
    rng = random.Random(5)
    sentences = [
        make_unique_words(("sentence", n), rng.randint(6, 24)) for n in range(9)
    ]
    texts = [sum(rng.choices(sentences, k=6), []) for _ in range(30)] + [
        sum(rng.choices(sentences, k=25), [])
    ]
    for n, source in enumerate(
        rng.choices([text for text in texts if len(text) >= 60], k=20)
    ):
        offset = rng.randint(0, len(source) - 60)
        texts.append(
            make_unique_words(n, 7)
            + edit_words(source[offset : offset + 60], 30)
            + make_unique_words(-n - 1, 7)
        )
    expected = list(brute_force_repeated_positions(texts))
    assert all(expected[-20:])
    for row in collect(remove_repeated_passages(make_documents_df(spark, texts))):
        removed = {pos for first, stop in word_spans(row) for pos in range(first, stop)}
        assert removed == expected[row.doc_id]


@pytest.fixture
def shuffled_excerpts(monkeypatch):
    """Record the row count of every block the excerpt search shuffles during a test."""
    block_sizes = []
    original_blocks = excerpt_search._blocks

    def spy_blocks(*args):
        blocks_df = original_blocks(*args)
        block_sizes.extend(
            row["count"] for row in blocks_df.groupBy("block").count().collect()
        )
        return blocks_df

    monkeypatch.setattr(excerpt_search, "_blocks", spy_blocks)
    return block_sizes


def test_small_blocks_match_brute_force_on_templated_texts_and_near_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(excerpt_search, "_TURN_GROWTH", 4)
    monkeypatch.setattr(excerpt_search, "_BLOCK_EXCERPTS", 3)
    monkeypatch.setattr(shared_keys, "_PART_ENTRIES", 50)
    rng = random.Random(8)
    base = make_unique_words("base", 80)
    texts = make_templated_texts(40, runs=6, run_words=12, fillers=5)
    texts += [edit_words(base, *rng.sample(range(80), 3)) for _ in range(25)]
    expected = list(brute_force_repeated_positions(texts))
    for row in collect(remove_repeated_passages(make_documents_df(spark, texts))):
        assert {
            pos for first, stop in word_spans(row) for pos in range(first, stop)
        } == expected[row.doc_id]


def test_shuffle_size_scales_linearly_with_corpus_size(spark, shuffled_excerpts):
    rng = random.Random(9)
    base = make_unique_words("base", 150)
    shuffle_sizes = []
    for count in (400, 1600):
        near_duplicates = [
            [f"own{n}" if rng.random() < 0.03 else word for word in base]
            for n in range(count)
        ]
        repeated_spans(
            make_documents_df(
                spark,
                make_templated_texts(count, runs=10, run_words=14) + near_duplicates,
            )
        )
        shuffle_sizes.append(sum(shuffled_excerpts) - sum(shuffle_sizes))
    assert (
        shuffle_sizes[1] < 1.5 * 4 * shuffle_sizes[0] and max(shuffled_excerpts) < 600
    ), shuffle_sizes


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = " ".join(make_unique_words("text", 60))
    docs_df = spark.createDataFrame(
        [(doc_id, text) for doc_id in (-5, -5, 7, 7, None)],
        "doc_id BIGINT, text STRING",
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit("other")
            for name in ("spans", "removed_words", "start", "source_id")
        }
    )
    rows = sorted(
        collect(remove_repeated_passages(docs_df)), key=lambda row: row.doc_id or 0
    )
    assert [(row.text, row.removed_words) for row in rows] == [(text, 0)] * 3 + [
        ("", 60)
    ] * 2
    assert {(row.start, row.source_id) for row in rows} == {("other", "other")}
