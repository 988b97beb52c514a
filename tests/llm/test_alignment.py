"""Tests for perfect hashing and cross-tokenizer alignment against a brute-force reference."""

import functools
import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_unique_words
from tests.support import Record, assert_rows
from transitloom.llm import alignment
from transitloom.llm.alignment import AlignedCorpus
from transitloom.llm.perfect_hash import PerfectHash
from transitloom.llm.tokenizer import Tokenizer, vocabulary_path
from transitloom.llm.vocabularies import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    encode_texts,
)

BYTE_LEVEL = vocabulary_path("byte_bpe_50k.json")
PIECES = vocabulary_path("piece_bpe_32k.model")

# Synthetic inputs: literal special tokens, the SentencePiece space marker, and runs of mixed whitespace.
TRICKY_TEXTS = [
    "a <|endoftext|> b <s></s> <unk> <0x41>",
    "low ▁ line",
    " ",
    "  two before, three after   ",
    "it's they'll 'S   x   y 　z \x85 w \x1c v \n\n  end",
    "� \U0001f469‍\U0001f467 ꙮ 12345 ½",
]


@functools.cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(str(BYTE_LEVEL))
    tokenizer_a.encode_special_tokens = True
    a_bytes = {
        rank: piece
        for piece, rank in Tokenizer(
            vocabulary_path("byte_bpe_50k.tiktoken")
        ).ranks.items()
    }
    return (
        tokenizer_a,
        a_bytes,
        sentencepiece.SentencePieceProcessor(model_file=str(PIECES)),
    )


@pytest.fixture(scope="module")
def vocabularies():
    return ByteLevelVocabulary(BYTE_LEVEL), SentencePieceVocabulary(PIECES)


@pytest.fixture(scope="module")
def encoders(vocabularies):
    return [vocabulary.word_encoder() for vocabulary in vocabularies]


def piece_bytes(piece):
    return (
        bytes.fromhex(piece[3:5])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def map_bytes_to_tokens(text):
    """Return the (position, token ID) of the token containing each byte, for tokenizers A and B."""
    tokenizer_a, a_bytes, tokenizer_b = libraries()
    encodings = (
        [
            (token_id, a_bytes[token_id])
            for token_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ],
        [
            (token_id, piece_bytes(tokenizer_b.id_to_piece(token_id)))
            for token_id in tokenizer_b.encode(text or "")
        ],
    )
    if not text or any(
        b"".join(piece for _, piece in encoding) != f" {text}".encode()
        for encoding in encodings
    ):
        return [], []
    return (
        [
            (pos, token_id)
            for pos, (token_id, piece) in enumerate(encoding)
            for _ in piece
        ]
        for encoding in encodings
    )


def brute_force_alignment(rows):
    rows = sorted(rows, key=lambda row: row[0] or 0)
    links = [list(dict.fromkeys(zip(*map_bytes_to_tokens(text)))) for _, text in rows]
    links_by_doc = {
        (i,) if doc_id is None else doc_id: links[i]
        for i, (doc_id, _) in enumerate(rows)
    }
    counts = Counter(
        pair
        for doc_links in links_by_doc.values()
        for pair in {(a[1], b[1]) for a, b in doc_links}
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    for (doc_id, _), doc_links in zip(rows, links):
        groups = []
        for prev_link, (a, b) in itertools.pairwise([(None, None), *doc_links]):
            if a != prev_link[0] and b != prev_link[1]:
                groups.append(({}, {}))
            groups[-1][0][a], groups[-1][1][b] = str(a[1]), str(b[1])
        yield Record(
            doc_id=doc_id,
            n_a=len({a for a, _ in doc_links}),
            n_b=len({b for _, b in doc_links}),
            n_groups=len(groups),
            n_links=len(doc_links),
            n_best=sum(counts[a[1], b[1]] == max_counts[a[1]] for a, b in doc_links),
            count_sum=sum(counts[a[1], b[1]] for a, b in doc_links),
            groups=";".join(
                "|".join(",".join(side.values()) for side in group) for group in groups
            ),
        )


def run_alignment(docs, vocabularies, **options):
    corpus = AlignedCorpus(docs, *vocabularies)
    return corpus.groups().join(corpus.link_scores(**options), "row").drop("row")


@given(st.sets(st.integers(-(2**63), 2**63 - 1)))
@example(set(range(0, 3_000_000, 7)))
def test_perfect_hash_maps_keys_to_contiguous_indices(keys):
    keys = np.array(list(keys), np.int64)
    table = PerfectHash(keys)
    assert np.sort(table.index(keys)).tolist() == list(range(len(keys)))


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_perfect_hash_rejects_unknown_keys(size):
    table = PerfectHash(np.arange(size))
    for unknown_key in range(1000, 1200):
        with pytest.raises(KeyError):
            table.index(np.array([unknown_key]))


@given(
    texts=st.lists(
        st.text(" \n\t\x1f\x85   　'sa1.é日") | st.text(), min_size=1, max_size=4
    )
)
def test_deduplicated_word_encoding_matches_full_text_encoding(encoders, texts):
    texts, (tokenizer_a, _, tokenizer_b) = [
        text.replace("▁", "") or "x" for text in texts
    ], libraries()
    expected = [
        [
            tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
            for text in texts
        ],
        tokenizer_b.encode(texts),
    ]
    assert [
        ids.to_pylist()
        for ids in encode_texts(pa.array(texts).cast(pa.binary()), encoders)
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level tokenizer"):
        ByteLevelVocabulary(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("pairs_at_once", [3000, alignment.MAX_PAIRS_PER_PASS])
@pytest.mark.usefixtures("scattered")
def test_aligns_edge_case_long_and_duplicate_rows_for_any_pass_count(
    spark, monkeypatch, vocabularies, pairs_at_once
):
    monkeypatch.setattr(alignment, "_TREE_FAN_IN", 2)
    monkeypatch.setattr(alignment, "_SEGMENT_COUNTS", 1000)
    texts = [
        " ".join(make_unique_words(n % 7, 30) + make_unique_words(n, 10))
        for n in range(40)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *TRICKY_TEXTS,
                *texts,
                " ".join(make_unique_words("long", 50_000)),
            ],
            -3,
        )
    )
    rows += [rows[20], rows[20], rows[0], (None, texts[0]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    docs = docs.withColumns(
        {name: F.lit("other") for name in ("row", "a_ids", "groups", "n_links")}
    )
    assert_rows(
        run_alignment(docs, vocabularies, pairs_at_once=pairs_at_once),
        brute_force_alignment(rows),
    )


def test_handles_invalid_utf8_and_empty_input(spark, vocabularies):
    # Synthetic input: bytes that are not valid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_rows(run_alignment(docs, vocabularies), brute_force_alignment([(1, None)]))
    assert_rows(run_alignment(docs.limit(0), vocabularies), [])
