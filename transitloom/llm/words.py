"""Words and word shingles, as column expressions and for whole Arrow batches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from transitloom.llm.arrays import splitmix64, ranges, text_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# With its space, for sizing work by the length of texts.
TYPICAL_WORD_BYTES = 6

# Longer words are rare enough to be hashed one by one.
_VECTOR_HASH_BYTES = 32


@dataclass(frozen=True)
class Similarity:
    """When two texts are near duplicates: their sets of word shingles have this Jaccard similarity or more."""

    shingle_words: int = 5
    percent: int = 75

    def holds(self, shared, size, other_size):
        """Whether two sets of these sizes that share so many shingles are similar. Takes numbers or columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)


def word_count(text: Column | str) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    """Which bytes are A to Z."""
    return (data >= ord("A")) & (data <= ord("Z"))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + is_ascii_upper(data) * np.uint8(32)


def find_run_bounds(
    kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of one kind start and stop. Kind 0 is skipped, and no run crosses an offset."""
    edges = np.zeros(len(kinds) + 1, bool)
    edges[1:-1] = kinds[1:] != kinds[:-1]
    edges[offsets] = True
    cuts = np.flatnonzero(edges)
    runs = np.flatnonzero(kinds[cuts[:-1]])
    return cuts[runs], cuts[runs + 1]


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes. All spans advance together, eight bytes at a time."""
    eights = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    sizes = stops - starts
    hashes = splitmix64(eights[starts] & masks[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    )
    longer = np.flatnonzero(sizes > 8)
    for done in range(8, _VECTOR_HASH_BYTES, 8):
        left = sizes[longer] - done
        hashes[longer] += splitmix64(
            eights[starts[longer] + done] & masks[np.minimum(left, 8)], done
        )
        longer = longer[left > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : stops[span]])
    return hashes


class Words:
    """The words of a batch of texts, laid end to end.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` has the bytes from ``offsets[t]`` to
    ``offsets[t + 1]``, and the ``counts[t]`` words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.stops = find_run_bounds(
            ~is_whitespace(self.data), self.offsets
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, by default with A to Z in lower case."""
        return span_hashes(
            lower_ascii(self.data) if fold_case else self.data, self.starts, self.stops
        )

    def window_starts(self, width: int) -> np.ndarray:
        """The words that begin a run of ``width`` words within one text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
