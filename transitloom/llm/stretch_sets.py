"""Exact bounds and comparisons for the shingle sets of an excerpt's sliding windows, run within a single task."""

import bisect

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from transitloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    interval_coverage,
    sizes_to_group_ids,
)
from transitloom.llm.compact_windows import PassageRule


def rolling_distinct_counts(
    tokens: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Count distinct tokens in the ``width``-token window starting at each index, considering only ``positions``."""
    # Packing each position into its token's low bits and sorting is many times faster than a stable argsort.
    position_mask = np.uint64((1 << len(tokens).bit_length()) - 1)
    order = (
        np.sort(tokens[positions] & ~position_mask | positions.view(np.uint64))
        & position_mask
    ).view(np.int64)
    order = order[np.argsort(tokens[order], kind="stable")]
    previous = np.where(changes(tokens[order]), -1, np.roll(order, 1))
    return interval_coverage(
        np.maximum(previous, order - width) + 1, order + 1, len(tokens)
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum over the trailing window of ``width`` values at each position."""
    minima, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        minima[step:] = np.minimum(minima[step:], minima[:-step])
        covered += step
    return minima


def choose_probes(
    tokens: np.ndarray,
    repeated: np.ndarray,
    frequencies: np.ndarray,
    min_sizes: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, ...]:
    """Select probe shingles from an excerpt so that every similar window that could add ``repeated`` words has one.

    For each token, ``frequencies`` gives its frequency (0 if no earlier document contains it) and ``min_sizes`` the
    minimum set size of a window containing it. Returns each probe's position, the maximum set size of a window it
    must find, and the start and stop of the word range that such windows could mark as repeated.

    A window missing the ``r`` rarest of a set's ``n`` shingles shares at most ``n - r``, so probing the rarest few
    is sufficient. Around a known repeated passage, the boundary shingles that extend beyond it are also sufficient.
    A window with several probes is found by the rarest, so each probe only covers the words that can be matched
    without the rarer ones.
    """
    width = rule.tokens
    shingle_words = rule.similarity.shingle_words
    percent = rule.similarity.percent
    cum_unmatched = sizes_to_offsets(~repeated)
    seen = frequencies > 0
    has_unmatched = cum_unmatched[shingle_words:] > cum_unmatched[:-shingle_words]
    span_starts, span_stops = _extents(sliding_window_view(seen, width), shingle_words)
    window_starts = np.flatnonzero(
        cum_unmatched[span_stops] > cum_unmatched[span_starts]
    )
    if not len(window_starts):
        return (window_starts,) * 4

    order = np.lexsort((tokens, frequencies))
    is_first = changes(tokens[order])
    positions = order[is_first]
    ranks = (np.cumsum(is_first) - 1)[np.argsort(order)]
    sets = _sets(ranks, len(positions), width, window_starts)
    sizes = sets.sum(1, keepdims=True)
    n_rarer = sets.cumsum(1) - 1
    max_sizes = 100 * (sizes - n_rarer) // percent - n_rarer
    max_sizes *= (
        sets
        & seen[positions]
        & (max_sizes >= np.maximum(sizes - n_rarer, min_sizes[positions]))
    )

    boundary_sets = _sets(
        np.where(seen & has_unmatched, ranks, len(positions)),
        len(positions),
        width,
        window_starts,
    )
    inner_starts, inner_stops = _extents(
        sliding_window_view(seen & ~has_unmatched, width), shingle_words
    )
    is_contiguous = (cum_unmatched[inner_stops] == cum_unmatched[inner_starts])[
        window_starts
    ]
    use_boundary = is_contiguous & (
        boundary_sets @ frequencies[positions]
        < (max_sizes > 0) @ frequencies[positions]
    )
    max_sizes[use_boundary] = boundary_sets[use_boundary] * max_sizes[use_boundary].max(
        1, keepdims=True
    )

    probe_ranks = np.flatnonzero(max_sizes.any(0))
    probes, windows = np.nonzero(max_sizes[:, probe_ranks].T)
    max_sizes = max_sizes[windows, probe_ranks[probes]]
    not_rarer = seen & (ranks >= probe_ranks[:, None])
    usable = np.concatenate([not_rarer, not_rarer | (seen & ~has_unmatched)])
    span_starts, span_stops = _selected_extents(
        usable,
        probes + use_boundary[windows] * len(probe_ranks),
        window_starts[windows],
        rule,
    )

    candidates, group_keys = np.flatnonzero(
        cum_unmatched[span_stops] > cum_unmatched[span_starts]
    ), 2 * probes + (max_sizes < width)
    candidates = candidates[np.argsort(group_keys[candidates])]
    group_starts = np.flatnonzero(changes(group_keys[candidates]))
    reductions = (
        (np.maximum, max_sizes),
        (np.minimum, span_starts),
        (np.maximum, span_stops),
    )
    return positions[probe_ranks[probes[candidates[group_starts]]]], *(
        reducer.reduceat(values[candidates], group_starts)
        for reducer, values in reductions
    )


class SourceBatch:
    """A bounded batch of source excerpts to compare against. Sources must be added in document order."""

    def __init__(self, rule: PassageRule):
        self._rule = rule
        self._ids = []
        self._tokens = []
        self._sizes = []
        self._least_sizes = []

    def add(
        self, doc_id: int, tokens: np.ndarray, sizes: np.ndarray, min_size: int
    ) -> None:
        """Add a source with the set ``sizes`` of its windows. Relevant windows have at least ``min_size`` shingles."""
        self._ids.append(doc_id)
        self._tokens.append(tokens)
        self._sizes.append(sizes)
        self._least_sizes.append(min_size)

    def gains(
        self, doc_id: int, tokens: np.ndarray, repeated: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the excerpt's words that repeat an earlier document and are not already ``repeated``.

        A single matrix product gives the overlap of every window with every source. A source is compared window by
        window only where that overlap could mark a new word. A match spans from the first to the last shingle that
        a window shares with a similar window.
        """
        earlier_sources = self._tokens[: bisect.bisect_left(self._ids, doc_id)]
        covered = repeated.copy()
        if not earlier_sources:
            return np.zeros_like(repeated)
        vocab, token_ids = np.unique(tokens, return_inverse=True)
        source_tokens = np.concatenate(earlier_sources)
        lengths = list(map(len, earlier_sources))
        source_token_ids = np.searchsorted(vocab[:-1], source_tokens)
        offsets = sizes_to_offsets(lengths)
        source_token_ids[vocab[source_token_ids] != source_tokens] = len(vocab)
        in_source = np.zeros((len(earlier_sources), len(vocab) + 1), bool)
        in_source[sizes_to_group_ids(lengths), source_token_ids] = True

        rule = self._rule
        cum_unmatched = sizes_to_offsets(~covered)
        window_starts = np.flatnonzero(
            cum_unmatched[rule.words :] > cum_unmatched[: -rule.words]
        )
        sets = _sets(token_ids, len(vocab), rule.tokens, window_starts).astype(
            np.float32
        )
        overlaps = in_source[:, :-1].astype(np.float32) @ sets.T
        sizes = sets.sum(1)
        min_sizes = np.maximum(
            np.array(self._least_sizes[: len(earlier_sources)], np.float32)[:, None],
            overlaps,
        )
        sources, windows = np.nonzero(rule.similarity.holds(overlaps, sizes, min_sizes))
        span_starts, span_stops = _selected_extents(
            in_source[:, token_ids], sources, window_starts[windows], rule
        )
        candidates = np.flatnonzero(
            cum_unmatched[span_stops] > cum_unmatched[span_starts]
        )
        while len(candidates):
            source = sources[candidates[0]]
            query_windows = windows[candidates[sources[candidates] == source]]
            candidates = candidates[sources[candidates] > source]
            source_sets = _sets(
                source_token_ids[offsets[source] : offsets[source + 1]],
                len(vocab),
                rule.tokens,
            ).astype(np.float32)
            is_similar = rule.similarity.holds(
                sets[query_windows] @ source_sets.T,
                sizes[query_windows, None],
                self._sizes[source],
            )
            matched = np.flatnonzero(is_similar.any(1))
            spans = _selected_extents(
                (is_similar @ source_sets > 0)[:, token_ids],
                matched,
                window_starts[query_windows[matched]],
                rule,
            )
            covered |= interval_coverage(*spans, len(covered)) > 0
            cum_unmatched = sizes_to_offsets(~covered)
            candidates = candidates[
                cum_unmatched[span_stops[candidates]]
                > cum_unmatched[span_starts[candidates]]
            ]
        return covered & ~repeated


def _sets(
    token_ids: np.ndarray,
    vocab_size: int,
    width: int,
    starts: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Multi-hot encode each window of ``width`` token ids. The out-of-vocabulary id ``vocab_size`` is ignored."""
    windows = sliding_window_view(token_ids, width)[starts]
    sets = np.zeros((len(windows), vocab_size + 1), bool)
    sets.reshape(-1)[
        np.arange(len(windows))[:, None] * (vocab_size + 1) + windows
    ] = True
    return sets[:, :vocab_size]


def _extents(mask: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop word of each window's flagged shingles, or an empty range if none are flagged."""
    starts = np.arange(len(mask))
    stop_offsets = mask.shape[1] - mask[:, ::-1].argmax(1) + shingle_words - 1
    return starts + mask.argmax(1), starts + stop_offsets * mask.any(1)


def _selected_extents(
    mask: np.ndarray, rows: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Compute `_extents` for selected windows, each using one row of ``mask``. Each must have a flagged shingle."""
    flat_indices = np.flatnonzero(mask)
    cum_counts = sizes_to_offsets(mask.reshape(-1))
    row_offsets = rows * mask.shape[1]
    lo = cum_counts[row_offsets + starts]
    hi = cum_counts[row_offsets + starts + rule.tokens]
    return (
        flat_indices[lo] - row_offsets,
        flat_indices[hi - 1] - row_offsets + rule.similarity.shingle_words,
    )
