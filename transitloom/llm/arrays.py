"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are tens of times larger than their text, so a batch is taken this many bytes at a time.
CHUNK_BYTES = 2**19

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """The SplitMix64 hash of unsigned 64-bit values. Each seed gives another one-to-one function."""
    mixed = values + np.uint64(_GOLDEN_RATIO * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes, in the order of their starts."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = splitmix64(hashes[:-step], covered) + hashes[step:]
        covered += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """The number of the group of each element, for groups of these sizes laid end to end."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group of values that lie end to end; 0 for an empty group."""
    filled = bounds[:-1] < bounds[1:]
    sums = np.zeros(len(filled), np.result_type(values, np.int64))
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def interval_coverage(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """How many of the half-open intervals hold each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    )[:size]


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it, as the first one does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Groups of values that lie end to end, as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Named columns as one Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts laid end to end, and their bounds. A null is an empty text."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = raw.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(raw) + 1, raw.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut the rows into slices of about ``chunk_bytes`` of text. No text is cut."""
    return slice_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), chunk_bytes
    )


def slice_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Cut rows of these sizes into slices that add up to about ``total``."""
    firsts = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // total)).tolist()
    return (
        slice(first, stop) for first, stop in pairwise([0, *firsts[1:], len(sizes)])
    )


def map_chunks(
    texts: pa.Array,
    compute: Callable[[pa.Array], pa.Array],
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Compute one value per text, a chunk at a time."""
    return pa.concat_arrays(
        [compute(texts[rows]) for rows in chunks(texts, chunk_bytes)]
    )
