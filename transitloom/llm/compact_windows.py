"""Task-local compact window generation (Peng, Wang and Deng, 2023) and excerpt verification.

A span is a sequence of `PassageRule.words` consecutive words, and its tokens are its word shingles. A text has
almost as many spans as words, but adjacent spans usually share the same min-hash. One compact window represents
all of them, so a text of ``n`` words has about ``2 n / words`` windows per hash function.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    sizes_to_group_ids,
    ranges,
    rolling_hashes,
)
from transitloom.llm.words import Similarity

_SMALL_HASHES_PER_RUN = 6


@dataclass(frozen=True)
class PassageRule:
    """Match criteria and recall settings for duplicate passage detection.

    Two spans of ``words`` words form a candidate pair if ``agreeing`` of their ``hashes`` min-hashes match. The
    defaults give 99.5% recall at exactly 75% similarity and always find identical spans.
    """

    words: int = 50
    similarity: Similarity = Similarity()
    hashes: int = 6
    agreeing: int = 2

    @property
    def tokens(self) -> int:
        """The number of shingles in a span."""
        return self.words - self.similarity.shingle_words + 1


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Group spans of ``width`` hashes by their minimum within each range. Ranges must be in ascending order.

    Returns each group's minimum and the start positions of its first and last span, ordered by position.

    In the Cartesian tree of the hashes, a node's subtree extends to the nearest smaller hash on either side. The
    node is the minimum of exactly those spans that contain it and lie within that subtree. For equal hashes, the
    first is the ancestor, and their groups are merged if adjacent.
    """
    nodes = _candidate_minima(hashes, width)
    minima = hashes[nodes]
    range_ids = np.searchsorted(starts, nodes, "right") - 1
    left_extent = _subtree_extent(minima, nodes, width, np.greater)
    right_extent = _subtree_extent(minima[::-1], -nodes[::-1], width, np.greater_equal)[
        ::-1
    ]
    first_starts = np.maximum(nodes - left_extent, starts[range_ids])
    last_starts = np.minimum(nodes + right_extent + 1, stops[range_ids]) - width
    non_empty = np.flatnonzero(first_starts <= last_starts)
    minima = minima[non_empty]
    first_starts = first_starts[non_empty]
    last_starts = last_starts[non_empty]
    is_group_start = changes(minima) | changes(range_ids[non_empty])
    return (
        minima[is_group_start],
        first_starts[is_group_start],
        last_starts[np.roll(is_group_start, -1)],
    )


def _candidate_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return candidate positions for span minima: small hashes, plus every position in gaps that fit a span."""
    small_positions = np.flatnonzero(
        hashes <= hashes.max(initial=0) // (1 + width // _SMALL_HASHES_PER_RUN)
    )
    edges = np.concatenate([[-1], small_positions, [len(hashes)]])
    gaps = np.flatnonzero(np.diff(edges) > width)
    return np.sort(
        np.concatenate(
            [
                small_positions,
                ranges(edges[gaps] + 1, edges[gaps + 1] - edges[gaps] - 1),
            ]
        ),
        kind="stable",
    )


def _subtree_extent(
    values: np.ndarray, positions: np.ndarray, width: int, is_descendant: np.ufunc
) -> np.ndarray:
    """Count the positions before each node that belong to its subtree, capped at ``width - 1``.

    Uses vectorized pointer jumping: after passing a descendant, a node skips to that descendant's current pointer.
    """
    values = np.concatenate([values[:1], values])
    positions = np.concatenate([positions[:1] - width, positions])
    pointers = np.arange(-1, len(values) - 1)
    active = np.arange(1, len(values))
    while len(active):
        targets = pointers[active]
        in_range = positions[active] - positions[targets] < width
        advancing = np.flatnonzero(
            in_range & is_descendant(values[targets], values[active])
        )
        active = active[advancing]
        pointers[active] = pointers[targets[advancing]]
    return np.minimum(positions - positions[pointers], width)[1:] - 1


def verified_extents(
    tokens: np.ndarray,
    sizes: np.ndarray,
    source_tokens: np.ndarray,
    source_sizes: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify a batch of excerpts, each against its own source. Both are given as flat arrays of shingle hashes.

    A span is a duplicate if the source contains it verbatim, or contains enough of its shingles in the same order
    within one span length. Returns the positions of the first and last matching shingle of each duplicate span, so
    the words around a copied passage are preserved. Spans that are similar in other ways remain unverified.
    """
    width = rule.tokens
    excerpt_ids = sizes_to_group_ids(sizes)
    excerpt_keys = tokens + excerpt_ids.view(np.uint64)
    source_keys = source_tokens + sizes_to_group_ids(source_sizes).view(np.uint64)
    source_pos = pc.fill_null(
        pc.index_in(excerpt_keys, pa.array(source_keys)), -1
    ).to_numpy()
    match_pos = np.flatnonzero(source_pos >= 0)
    cum_matches = sizes_to_offsets(source_pos >= 0)
    starts = ranges(
        sizes_to_offsets(sizes)[:-1],
        np.maximum(sizes - width + 1, 0) * (source_sizes >= width),
    )
    starts = starts[
        rule.similarity.holds(
            cum_matches[starts + width] - cum_matches[starts], width, width
        )
    ]
    first_match = cum_matches[starts]
    last_match = cum_matches[starts + width] - 1
    source_pos = source_pos[match_pos]
    cum_out_of_order = sizes_to_offsets(np.diff(source_pos) <= 0)
    is_duplicate = (cum_out_of_order[first_match] == cum_out_of_order[last_match]) & (
        source_pos[last_match] - source_pos[first_match] < width
    )

    ambiguous = np.flatnonzero(~is_duplicate & (last_match - first_match == width - 1))
    source_span_hashes = rolling_hashes(
        source_keys[
            np.isin(sizes_to_group_ids(source_sizes), excerpt_ids[starts[ambiguous]])
        ],
        width,
    )
    is_exact_match = pc.is_in(
        rolling_hashes(excerpt_keys, width)[starts[ambiguous]],
        pa.array(source_span_hashes),
    )
    is_duplicate[ambiguous] = is_exact_match.to_numpy(zero_copy_only=False)
    return match_pos[first_match[is_duplicate]], match_pos[last_match[is_duplicate]]


def label_overlapping_intervals(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Assign a zero-based label to each cluster of overlapping or adjacent intervals in the same group."""
    starts = (groups << 32) + starts
    stops = (groups << 32) + stops
    order = np.argsort(starts)
    labels = np.zeros(len(starts), np.int64)
    labels[order[1:]] = np.cumsum(
        starts[order[1:]] > np.maximum.accumulate(stops[order[:-1]])
    )
    return labels


def max_overlap_depths(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the maximum number of closed intervals covering any one point per group, in ascending group order."""
    starts = np.sort((groups << 32) + starts)
    ends = np.sort((groups << 32) + ends)
    depths = np.arange(1, len(starts) + 1) - np.searchsorted(ends, starts)
    return np.maximum.reduceat(depths, np.flatnonzero(changes(starts >> 32)))
