"""Signature trees (Deppisch, 1986) and their similarity self-join, run within a single task.

A set's signature is a bitmap in which each shingle sets one bit. A node stores the bitwise OR of its descendants'
signatures and a size range. The overlap of two sets is at most the number of bits their bitmaps share, plus the
number of shingles that collided with a bit already set. The same bound holds for their ancestors, so the
traversal prunes a node pair as soon as the bound falls below the similarity threshold.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from transitloom.llm.arrays import sizes_to_group_ids
from transitloom.llm.words import Similarity

_FAN_OUT = 4
_BITS_PER_SHINGLE = 8
_WORD_BITS = 64

# Node pairs are evaluated in batches of about this many bitmap words.
_WORDS_PER_BATCH = 2**16


class Level(NamedTuple):
    """The nodes at one height. The children of node ``i`` start at index ``i * _FAN_OUT`` in the level below."""

    bitmaps: np.ndarray
    most_hidden: np.ndarray
    least_size: np.ndarray
    largest_partner: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level."""
        child_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.maximum, np.minimum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, child_starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def prune(
        self, left: np.ndarray, right: np.ndarray, similarity: Similarity
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the node pairs whose size ranges and overlap upper bound allow a similar pair of sets."""
        min_sizes = self.least_size
        max_partner_sizes = self.largest_partner
        in_range = (min_sizes[left] <= max_partner_sizes[right]) & (
            min_sizes[right] <= max_partner_sizes[left]
        )
        left, right = left[in_range], right[in_range]
        max_overlap = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap += np.minimum(self.most_hidden[left], self.most_hidden[right])
        is_candidate = similarity.holds(max_overlap, min_sizes[left], min_sizes[right])
        return left[is_candidate], right[is_candidate]


class SignatureTree:
    """A signature tree built over sets in input order. Similar sets should be adjacent.

    ``shingles`` may omit shingles unique to one set, but ``sizes`` must count them. A set is never matched with
    one larger than its entry in ``max_partner_sizes``.
    """

    def __init__(
        self,
        shingles: Sequence[np.ndarray],
        sizes: np.ndarray,
        max_partner_sizes: np.ndarray,
    ):
        self._shingles = shingles
        self._sizes = sizes.tolist()
        lengths = np.array([len(shingle_set) for shingle_set in shingles])
        n_bits = _WORD_BITS * (
            1 + int(lengths.mean() * _BITS_PER_SHINGLE) // _WORD_BITS
        )
        bits = np.zeros((len(shingles), n_bits), bool)
        bits[sizes_to_group_ids(lengths), np.concatenate(shingles) % n_bits] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [
            Level(
                bitmaps,
                lengths - np.count_nonzero(bits, axis=1),
                sizes,
                max_partner_sizes,
            )
        ]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def similar_pairs(
        self, similarity: Similarity, groups: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the indices of each pair of similar sets and the number of shingles they share.

        If ``groups`` is given, only pairs that connect two groups are yielded, and those groups are then merged.
        Nodes within the same group are not compared, so near-duplicates take roughly linear time.
        """
        groups = None if groups is None else groups.copy()
        for left, right in self.candidates(similarity, groups):
            for i, j in zip(left.tolist(), right.tolist()):
                if groups is not None and groups[i] == groups[j]:
                    continue
                n_shared = len(
                    np.intersect1d(
                        self._shingles[i], self._shingles[j], assume_unique=True
                    )
                )
                if similarity.holds(n_shared, self._sizes[i], self._sizes[j]):
                    yield i, j, n_shared
                    if groups is not None:
                        groups[groups == groups[j]] = groups[i]

    def candidates(
        self, similarity: Similarity, groups: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse node pairs depth-first and yield batches of the leaf pairs that remain after pruning."""
        root = np.zeros(1, np.int64)
        batch_size = 1 + _WORDS_PER_BATCH // self.levels[0].bitmaps.shape[1]
        stack = [(len(self.levels) - 1, root, root)] if len(self.levels) > 1 else []
        while stack:
            height, left, right = stack.pop()
            if groups is not None:
                leaf_starts = np.arange(0, len(groups), _FAN_OUT**height)
                min_group = np.minimum.reduceat(groups, leaf_starts)
                max_group = np.maximum.reduceat(groups, leaf_starts)
                spans_groups = np.minimum(
                    min_group[left], min_group[right]
                ) < np.maximum(max_group[left], max_group[right])
                left = left[spans_groups]
                right = right[spans_groups]
            left, right = self.levels[height].prune(left, right, similarity)
            if not height:
                yield left, right
                continue
            left, right = self._children(height, left, right)
            for start in reversed(range(0, len(left), batch_size)):
                stack.append(
                    (
                        height - 1,
                        left[start : start + batch_size],
                        right[start : start + batch_size],
                    )
                )

    def _children(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unordered pair of children once, including self-pairs for internal nodes but not for leaves."""
        left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left = left[:, None] * _FAN_OUT + left_offsets
        right = right[:, None] * _FAN_OUT + right_offsets
        is_valid = (left + (height == 1) <= right) & (
            right < len(self.levels[height - 1].bitmaps)
        )
        return left[is_valid], right[is_valid]
