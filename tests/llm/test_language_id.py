"""Tests for lattice forward-backward sums against enumeration, and language prediction on edge cases."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect
from transitloom.llm import piece_lattice
from transitloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from transitloom.llm.piece_lattice import Vocabulary

VOCABULARY = Vocabulary(
    piece.encode() for piece in (" a", "ab", "ba", "aba", " abab", "é", "éb", "bbbb")
)
PROBABILITIES = (
    np.random.default_rng(12).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T.copy()
)
WORDS = st.lists(st.text("aAbé字", max_size=7), min_size=1, max_size=6)


def segmentations(suffix):
    if not suffix:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if suffix.startswith(piece):
            yield from (
                [piece_id, *tail_ids]
                for tail_ids in segmentations(suffix[len(piece) :])
            )


def segmentation_probabilities(word, lang_id):
    return [
        (pieces, PROBABILITIES[pieces, lang_id].prod())
        for pieces in segmentations(f" {word.lower()}".encode())
    ]


@given(WORDS)
def test_forward_pass_sums_over_all_segmentations(words):
    expected = [
        [
            math.log(sum(prob for _, prob in segmentation_probabilities(word, lang_id)))
            for lang_id in (0, 1)
        ]
        for word in words
    ]
    assert VOCABULARY.log_likelihoods(pa.array(words), PROBABILITIES) == pytest.approx(
        np.array(expected)
    )


@given(WORDS)
def test_expected_counts_weight_segmentations_by_probability(words):
    lang_ids = np.arange(len(words)) % 2
    counts = np.arange(len(words)) + 1
    expected = np.zeros(PROBABILITIES.shape)
    for word, lang_id, count in zip(words, lang_ids, counts):
        paths = segmentation_probabilities(word, lang_id)
        total = sum(prob for _, prob in paths)
        for pieces, prob in paths:
            np.add.at(expected[:, lang_id], pieces, count * prob / total)
    assert np.allclose(
        VOCABULARY.expected_counts(pa.array(words), lang_ids, counts, PROBABILITIES),
        expected,
    )


def plain_sums(word):
    """Return a word's lattice edges and its forward and backward log probabilities, computed byte by byte."""
    word_bytes = f" {word.lower()}".encode()
    candidates = itertools.product(range(len(word_bytes)), enumerate(VOCABULARY.pieces))
    edges = [
        (start, start + len(piece), n)
        for start, (n, piece) in candidates
        if word_bytes.startswith(piece, start)
    ]
    forward, backward = np.full((2, len(word_bytes) + 1, 2), -np.inf)
    forward[0] = backward[-1] = 0
    for start, stop, piece_id in edges:
        forward[stop] = np.logaddexp(
            forward[stop], forward[start] + np.log(PROBABILITIES[piece_id])
        )
    for start, stop, piece_id in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], backward[stop] + np.log(PROBABILITIES[piece_id])
        )
    return edges, forward, backward


@pytest.mark.parametrize("sums_at_once", [20, 2**15])
def test_counts_pieces_spanning_chunk_boundaries_in_long_words(
    monkeypatch, sums_at_once
):
    monkeypatch.setattr(piece_lattice, "_SUMS_AT_ONCE", sums_at_once)
    words = [
        "".join(random.Random(size).choices("aabbé", k=size))
        for size in (*range(24, 70), 900)
    ] + ["b" * 700]
    lattices = list(map(plain_sums, words))
    expected = np.array([forward[-1] for _, forward, _ in lattices])
    assert VOCABULARY.log_likelihoods(pa.array(words), PROBABILITIES) == pytest.approx(
        expected, rel=1e-12
    )

    lang_ids = np.arange(len(words)) % 2
    counts = np.arange(len(words)) + 1
    expected_counts = np.zeros(PROBABILITIES.shape)
    for (edges, forward, backward), lang_id, count in zip(lattices, lang_ids, counts):
        for start, stop, piece_id in edges:
            posterior = PROBABILITIES[piece_id] * np.exp(
                forward[start] + backward[stop] - forward[-1]
            )
            expected_counts[piece_id, lang_id] += count * posterior[lang_id]
    assert VOCABULARY.expected_counts(
        pa.array(words), lang_ids, counts, PROBABILITIES
    ) == pytest.approx(expected_counts, rel=1e-9)


def test_score_is_posterior_and_ties_break_by_language_name(spark):
    texts = ["ab", "ba aBa", "bbbb é\n字", "a b a b", "ab"]
    docs = spark.createDataFrame([(text,) for text in texts], "text STRING")
    model = LanguageModel(
        VOCABULARY, ["one", "two"], np.array([0.3, 0.7]), PROBABILITIES
    )
    for row in collect(identify_languages(docs, model)):
        likelihoods = [
            math.prod(
                sum(p for _, p in segmentation_probabilities(word, n))
                for word in row.text.split()
            )
            for n in (0, 1)
        ]
        joint = model.priors * likelihoods
        assert (row.lang_pred, row.score) == (
            model.languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum()),
        )
    tied_model = LanguageModel(
        VOCABULARY,
        ["one", "two"],
        np.array([0.5, 0.5]),
        PROBABILITIES[:, [0, 0]].copy(),
    )
    assert [
        row.key("lang_pred", "score")
        for row in collect(identify_languages(docs, tied_model))
    ] == [("one", 0.5)] * 5


def test_long_word_is_scored_without_truncation():
    shorter, longer = VOCABULARY.log_likelihoods(
        pa.array(["字" * 5000, "字" * 5001]), PROBABILITIES
    )
    extra_piece_ids = [VOCABULARY.pieces.index(bytes([byte])) for byte in "字".encode()]
    assert longer - shorter == pytest.approx(
        np.log(PROBABILITIES[extra_piece_ids]).sum(axis=0)
    )


@pytest.mark.usefixtures("scattered")
def test_distinguishes_languages_with_same_alphabet_by_subwords(spark):
    # Synthetic languages.
    rng = random.Random(13)
    syllables = {"one": ["ab", "abab"], "two": ["bbbb", "aaaa"]}

    def make_text(lang, num_words):
        return " ".join(
            "".join(rng.choices(syllables[lang], k=2)) for _ in range(num_words)
        )

    train_rows = [
        (doc_id, make_text(lang, 20), lang)
        for doc_id, lang in enumerate(["one", "two"] * 40)
    ]
    train_rows += [
        train_rows[0],
        (None, "ab", "one"),
        (90, "zzz", None),
        (91, None, "wordless"),
    ]
    schema = "doc_id BIGINT, text STRING, lang STRING"
    model = fit_language_model(
        spark.createDataFrame(train_rows, schema), VOCABULARY, docs_per_language=30
    )
    assert model.languages == ["one", "two"]

    cases = {
        make_text("one", 3).upper(): "one",
        make_text("one", 200) + " " + make_text("two", 20_000): "two",
    }
    cases |= dict.fromkeys([None, "", " \n", "12 %"], "und")
    docs = spark.createDataFrame(
        [(1, text, "misleading") for text in cases], schema
    ).withColumn("score", F.lit("other"))
    for row in collect(identify_languages(docs, model)):
        assert row.lang_pred == cases[row.text]
        assert row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1
