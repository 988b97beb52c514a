"""Minimal perfect hashing of 64-bit keys using cascading bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

import numpy as np

from transitloom.llm.arrays import sizes_to_offsets, splitmix64

_WORD_BITS = 64


class PerfectHash:
    """Maps ``n`` distinct keys to unique indices in ``[0, n)``. ``keys`` stores each key at its index.

    Each level hashes the remaining keys into at least twice as many bits. Keys without a collision set their bit,
    and colliding keys move on to the next level. A key's index is its bit's rank: the number of set bits before it.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        keys = remaining = np.unique(keys.astype(np.int64))
        while len(remaining):
            n_words = 1 << (2 * len(remaining) // _WORD_BITS).bit_length()
            positions = _bit_positions(remaining, len(self._levels), n_words)
            is_unique = np.bincount(positions, minlength=n_words * _WORD_BITS) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            self._levels.append(
                (
                    words,
                    len(keys)
                    - len(remaining)
                    + sizes_to_offsets(np.bitwise_count(words)),
                )
            )
            remaining = remaining[~is_unique[positions]]
        self.keys = np.empty_like(keys)
        self.keys[self._numbers(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. The hash can give false positives for unknown keys, so every key is verified."""
        indices = self._numbers(keys)
        if (indices < 0).any() or (self.keys[indices] != keys).any():
            raise KeyError("a key is not among those that the hash was built for")
        return indices

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        indices = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_index, bit_index = np.divmod(
                _bit_positions(keys[remaining], level, len(words)), _WORD_BITS
            )
            prefix_bits = words[word_index] << (_WORD_BITS - 1 - bit_index).astype(
                np.uint64
            )
            is_set = prefix_bits >= 2 ** (_WORD_BITS - 1)
            indices[remaining[is_set]] = (
                rank_offsets[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            remaining = remaining[~is_set]
        return indices


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        splitmix64(keys.view(np.uint64), level) & np.uint64(n_words * _WORD_BITS - 1)
    ).view(np.int64)
