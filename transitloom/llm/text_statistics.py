"""Text statistics for quality filtering: counts of words, symbols, duplicate lines and repeated phrases."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from transitloom.llm.arrays import (
    map_chunks,
    changes,
    interval_coverage,
    group_sums,
    splitmix64,
    sizes_to_group_ids,
    rolling_hashes,
    struct_array,
)
from transitloom.llm.words import Words, is_ascii_upper

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation",
    "n_capitals",
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of the `COUNTS` for the full text. All counts are 0 for null input.

    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_punctuation``, ``n_capitals``: `SYMBOLS`, all ASCII punctuation, and A to Z.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line. Lines are split on line feeds only.
    - ``n_repeat_words``: words in any 8-gram that occurs more than once, including its first occurrence.
    """

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in COUNTS))
    def count_text(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, _compute_counts)

    return count_text(text)


def text_ratios(counts: Column) -> dict[str, Column]:
    """Derive the statistics used by quality rules, keyed by name, from a `text_counts` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeated_lines_per_word": ratio("n_dup_lines", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = Words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    def count_chars(characters: str) -> np.ndarray:
        return count_bytes(
            np.isin(np.arange(256), list(characters.encode()))[words.data]
        )

    continuation_bytes = count_bytes(words.data >> 6 == 0b10)
    return struct_array(
        n_words=words.counts,
        word_chars=group_sums(words.stops - words.starts, words.bounds)
        - continuation_bytes,
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=pa.array(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        ),
        n_repeat_words=_count_repeated_words(words),
        n_punctuation=count_chars(string.punctuation),
        n_capitals=count_bytes(is_ascii_upper(words.data)),
    )


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    salted_hashes = words.hashes(fold_case=False) + splitmix64(
        sizes_to_group_ids(words.counts).astype(np.uint64)
    )
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    window_hashes = rolling_hashes(salted_hashes, REPEAT_WINDOW_WORDS)[starts]
    order = np.argsort(window_hashes)
    is_first = changes(window_hashes[order])
    repeated = starts[order[~(is_first & np.roll(is_first, -1))]]
    return group_sums(
        interval_coverage(repeated, repeated + REPEAT_WINDOW_WORDS, len(salted_hashes))
        > 0,
        words.bounds,
    )
