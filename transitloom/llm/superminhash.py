"""Compute shingle sets and their SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from transitloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    group_sums,
    splitmix64,
    sizes_to_group_ids,
    ranges,
    rolling_hashes,
)
from transitloom.llm.words import Words

# Signature values are fixed-point numbers, with the rank in the high bits and a fraction in the low bits.
FRACTION_BITS = 40


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = Words(texts)
    text_starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(words.bounds[-1] + len(texts) * (width - 1), np.uint64)
    padded[ranges(text_starts, words.counts)] = words.hashes()
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = rolling_hashes(padded, width)[ranges(text_starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = changes(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], sizes_to_offsets(group_sums(is_first, offsets))


def superminhash(elements: np.ndarray, offsets: np.ndarray, n_slots: int) -> np.ndarray:
    """Return ``n_slots`` values per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element seeds its own permutation of the slots and gives the slot at rank ``j`` a candidate value of ``j``
    plus a random fraction; each slot keeps the minimum. One element therefore rarely determines two slots, which
    gives lower variance than independent MinHash. The permutations advance one rank at a time, and a set stops
    early once all its slots are filled, because later ranks cannot produce smaller values.
    """
    empty_value = np.uint64(n_slots << FRACTION_BITS)
    signatures = np.full((len(offsets) - 1, n_slots), empty_value)
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
    )
    permutation_starts = np.arange(len(elements)) * n_slots
    set_ids = sizes_to_group_ids(np.diff(offsets))
    for rank in range(n_slots):
        random_bits = splitmix64(elements, rank)
        swap_offsets = ((random_bits >> FRACTION_BITS) * np.uint64(n_slots - rank)) >> (
            64 - FRACTION_BITS
        )
        current_indices = permutation_starts + rank
        swap_indices = current_indices + swap_offsets.view(np.int64)
        slot = permutations[swap_indices]
        permutations[swap_indices] = permutations[current_indices]
        candidates = (random_bits & np.uint64(2**FRACTION_BITS - 1)) | np.uint64(
            rank << FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, candidates)
        active = (signatures.max(axis=1) == empty_value)[set_ids]
        if not active.any():
            break
        elements = elements[active]
        set_ids = set_ids[active]
        permutation_starts = permutation_starts[active]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band, together with its index, to a signed 64-bit key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = splitmix64(keys) + values
    return keys.view(np.int64)
