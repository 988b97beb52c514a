"""Subword segmentation lattices and the forward-backward algorithm, computed locally within a task.

Pieces never span whitespace, so the marginal likelihood of a text factorises over its words, and each distinct
word in a batch is scored once. The computation is vectorised across words, one byte position at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.llm.arrays import changes, sizes_to_group_ids, ranges, text_bytes

# Longer words are split into consecutive parts of this size to avoid floating-point underflow.
PART_BYTES = 32

# Approximate number of sums per byte position in a block of parts, regardless of the number of languages.
_SUMS_AT_ONCE = 2**15
_DEAD, _ROOT = 0, 1


class Edges(NamedTuple):
    """Lattice edges for one span: bytes ``start`` to ``stop`` of word part ``rows[i]`` match ``pieces[i]``."""

    start: int
    stop: int
    rows: np.ndarray
    pieces: np.ndarray


class Vocabulary:
    """Byte-level subword vocabulary that includes all single bytes. A leading space marks the start of a word."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = sorted(
            {piece[:size] for piece in self.pieces for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        self._arrivals = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]], np.int32
        )
        self._piece_at = np.full(len(nodes) + _ROOT, -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, per column of piece probabilities."""
        trie, (data, starts, sizes) = self._trie(), _encode_words(words)
        log_probs = np.zeros((len(words), probabilities.shape[1]))
        short_ids = np.flatnonzero(sizes <= PART_BYTES)
        long_ids = np.flatnonzero(sizes > PART_BYTES)
        for block in _blocks(
            short_ids[_argsort_by_size_desc(sizes[short_ids])], probabilities.shape[1]
        ):
            forward = np.zeros(
                (sizes[block[0]] + 1, len(block), probabilities.shape[1])
            )
            forward[0] = 1
            _forward_pass(
                forward,
                self._edges(trie, data, starts[block], sizes[block]),
                probabilities,
            )
            log_probs[block] = np.log(forward[sizes[block], np.arange(len(block))])
        log_probs[long_ids] = self._chained_parts(
            trie, data, starts[long_ids], sizes[long_ids], probabilities
        )
        return log_probs

    def expected_counts(
        self,
        words: pa.Array,
        columns: np.ndarray,
        counts: np.ndarray,
        probabilities: np.ndarray,
    ) -> np.ndarray:
        """Return expected piece counts, where word ``i`` occurs ``counts[i]`` times under column ``columns[i]``.

        Forward and backward sums propagate across the parts of a long word, so every segmentation is counted.
        """
        trie, (data, starts, sizes) = self._trie(), _encode_words(words)
        (word_ids, offsets), max_len = _split_word_parts(sizes), max(
            map(len, self.pieces)
        )
        remaining = sizes[word_ids] - offsets
        spans = np.minimum(remaining, PART_BYTES + max_len - 1)
        expected = np.zeros(probabilities.size)

        def build_lattice(
            block: np.ndarray,
        ) -> tuple[list[Edges], tuple[np.ndarray, np.ndarray]]:
            """Return the parts' edges and exit positions. Piece ids become flat indices into ``probabilities``."""
            matches = self._edges(
                trie, data, starts[word_ids[block]] + offsets[block], spans[block]
            )
            column = columns[word_ids[block]]
            in_part = takewhile(lambda edges: edges.start < PART_BYTES, matches)
            lattice = [
                e._replace(pieces=e.pieces * probabilities.shape[1] + column[e.rows])
                for e in in_part
            ]
            return lattice, (
                np.minimum(spans[block], PART_BYTES) + np.arange(max_len)[:, None],
                np.arange(len(block)),
            )

        def iter_transfer_matrices(
            parts: np.ndarray,
        ) -> Iterator[tuple[int, np.ndarray]]:
            """Yield each part with its transfer matrix from entry positions (columns) to exit positions (rows)."""
            for block in _blocks(parts, max_len):
                order = _argsort_by_size_desc(spans[block])
                (lattice, exits), forward = build_lattice(block[order]), np.zeros(
                    (PART_BYTES + max_len, len(block), max_len)
                )
                forward[np.arange(max_len), :, np.arange(max_len)] = 1
                _forward_pass(forward, lattice, probabilities.reshape(-1, 1))
                yield from zip(block, forward[exits].swapaxes(0, 1)[np.argsort(order)])

        forward_in, backward_out = np.zeros((2, len(offsets), max_len))
        forward_in[:, 0] = backward_out[:, 0] = 1
        for part, matrix in iter_transfer_matrices(
            np.flatnonzero(remaining > PART_BYTES)
        ):
            propagated = matrix @ forward_in[part]
            forward_in[part + 1] = propagated / propagated.sum()
        for part, matrix in iter_transfer_matrices(np.flatnonzero(offsets)[::-1]):
            backward_in = backward_out[part] @ matrix * (forward_in[part] > 0)
            backward_out[part - 1] = backward_in / (backward_in @ forward_in[part])

        for block in _blocks(_argsort_by_size_desc(spans), 4):
            (lattice, exits), (forward, backward) = build_lattice(block), np.zeros(
                (2, PART_BYTES + max_len, len(block))
            )
            forward[:max_len] = forward_in[block].T
            _forward_pass(forward, lattice, probabilities.reshape(-1))
            normalisers = (forward[exits] * backward_out[block].T).sum(axis=0)
            backward[exits] = (
                backward_out[block].T * counts[word_ids[block]] / normalisers
            )
            for start, stop, rows, flat_indices in reversed(lattice):
                propagated = probabilities.take(flat_indices) * backward[stop][rows]
                backward[start][rows] += propagated
                np.add.at(expected, flat_indices, forward[start][rows] * propagated)
        return expected.reshape(probabilities.shape)

    def _chained_parts(
        self,
        trie: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        probabilities: np.ndarray,
    ) -> np.ndarray:
        """Compute `log_likelihoods` for long words, whose pieces may cross part boundaries.

        Each part yields a transfer matrix from its own entry positions to those of the next part. The forward
        pass is vectorised across parts; only the matrix multiplications are sequential.
        """
        n_languages, (word_ids, offsets) = probabilities.shape[1], _split_word_parts(
            sizes
        )
        log_probs = np.zeros((len(sizes), n_languages))
        max_len = max(map(len, self.pieces))
        n_states, prev_state = 1, None
        for block in _blocks(np.arange(len(offsets)), 4 * n_languages):
            spans = np.minimum(
                sizes[word_ids[block]] - offsets[block], PART_BYTES + max_len - 1
            )
            first_word = word_ids[block[0]]
            starts_mid_word = offsets[block[0]] > 0
            block = block[_argsort_by_size_desc(spans)]
            spans = spans[_argsort_by_size_desc(spans)]
            block_words = word_ids[block]
            block_offsets = offsets[block]
            matches = self._edges(
                trie, data, starts[block_words] + block_offsets, spans
            )
            lattice = [
                edges
                for edges in takewhile(lambda edges: edges.start < PART_BYTES, matches)
                if len(edges.rows)
            ]
            n_states = max(
                n_states, *(edges.stop - PART_BYTES + 1 for edges in lattice)
            )
            forward = np.zeros(
                (PART_BYTES + n_states, len(block), n_states, n_languages)
            )
            forward[np.arange(n_states), :, np.arange(n_states)] = 1
            _forward_pass(forward, lattice, probabilities[:, None])
            matrices = forward[
                np.minimum(spans, PART_BYTES) + np.arange(n_states)[:, None],
                np.arange(len(block)),
            ]

            state = np.zeros((block_words.max() - first_word + 1, max_len, n_languages))
            state[:, 0] = 1
            if starts_mid_word:
                state[0] = prev_state
            order = np.argsort(block_offsets)
            for rows in np.split(
                order, np.flatnonzero(changes(block_offsets[order]))[1:]
            ):
                updated = np.einsum(
                    "wil,owil->wol",
                    state[block_words[rows] - first_word, :n_states],
                    matrices[:, rows],
                )
                log_probs[block_words[rows]] += np.log(updated.sum(axis=1))
                state[block_words[rows] - first_word, :n_states] = (
                    updated / updated.sum(axis=1, keepdims=True)
                )
            prev_state = state[-1]
        return log_probs

    def _trie(self) -> np.ndarray:
        """Build the trie's (node, byte) transition table, which is too large to serialise with a task."""
        transitions = np.zeros(
            len(self._piece_at) * 256, np.min_scalar_type(len(self._piece_at))
        )
        transitions[self._arrivals] = np.arange(len(self._arrivals)) + _ROOT + 1
        return transitions

    def _edges(
        self, trie: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[Edges]:
        """Yield edges by traversing the trie from every byte of every part. Parts must be sorted longest first."""
        bytes_by_pos = [data[starts[sizes > pos] + pos] for pos in range(sizes[0])]
        for start in range(len(bytes_by_pos)):
            rows = np.arange(len(bytes_by_pos[start]))
            nodes = np.full(len(rows), _ROOT)
            for pos in range(start, len(bytes_by_pos)):
                n_in_bounds = np.searchsorted(rows, len(bytes_by_pos[pos]))
                nodes = trie[
                    nodes[:n_in_bounds] * 256 + bytes_by_pos[pos][rows[:n_in_bounds]]
                ]
                active = np.flatnonzero(nodes != _DEAD)
                if not len(active):
                    break
                rows = rows[active]
                nodes = nodes[active].astype(np.int64)
                pieces = self._piece_at[nodes]
                matched = np.flatnonzero(pieces >= 0)
                yield Edges(start, pos + 1, rows[matched], pieces[matched])


def _encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase each word and prepend a space. Return the bytes, start offsets and sizes."""
    data, bounds = text_bytes(pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, " "))
    return data, bounds[:-1], np.diff(bounds)


def _split_word_parts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split words of the given sizes into parts. Return each part's word index and offset within the word."""
    n_parts = -(-sizes // PART_BYTES)
    return (
        sizes_to_group_ids(n_parts),
        ranges(np.zeros_like(n_parts), n_parts) * PART_BYTES,
    )


def _argsort_by_size_desc(sizes: np.ndarray) -> np.ndarray:
    return np.argsort(-sizes.astype(np.int16), kind="stable")


def _blocks(parts: np.ndarray, sums_per_part: int) -> Iterator[np.ndarray]:
    block_size = 1 + _SUMS_AT_ONCE // sums_per_part
    return (
        parts[start : start + block_size] for start in range(0, len(parts), block_size)
    )


def _forward_pass(
    forward: np.ndarray, lattice: Iterable[Edges], probabilities: np.ndarray
) -> None:
    """Run the forward algorithm in place, propagating probability from the start of each edge to its end."""
    for start, stop, rows, pieces in lattice:
        forward[stop][rows] += forward[start].take(rows, axis=0) * probabilities.take(
            pieces, axis=0
        )
