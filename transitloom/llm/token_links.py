"""Executor-side alignment of two tokenizations of the same texts by byte offset."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.llm.arrays import (
    changes,
    chunks,
    list_array,
    sizes_to_group_ids,
    text_bytes,
)
from transitloom.llm.vocabularies import SubwordVocabulary

# Bit flags marking which tokenizations have a token ending at a byte offset.
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3

# Delimiter after an id in serialized groups: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


class Aligner:
    """Aligns tokens from vocabularies A and B using only the byte length of each token.

    Token ids are packed as ``id_type``. An id pair is encoded as the single integer ``a * n_b_ids + b``.
    """

    def __init__(self, a: SubwordVocabulary, b: SubwordVocabulary):
        self.a_lengths, self.b_lengths = (
            pc.binary_length(vocab.entries).to_numpy() for vocab in (a, b)
        )
        self.n_b_ids = len(b.entries)
        self._n_ids = max(len(a.entries), len(b.entries))
        self.id_type = np.dtype("<u2" if self._n_ids <= 2**16 else "<u4")

    def pack(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Pack each list of token ids into a single binary value."""
        offsets = ids.offsets.to_numpy() * np.int32(self.id_type.itemsize)
        data = ids.values.to_numpy().astype(self.id_type)
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )

    def unpack(self, packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data, offsets = text_bytes(packed)
        return (
            data.view(self.id_type).astype(np.int64),
            offsets // self.id_type.itemsize,
        )

    def align(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, "Alignment"]]:
        """Yield size-limited chunks of a batch with packed ``a_ids`` and ``b_ids``, each with its alignment."""
        return (
            (batch[chunk], Alignment(self, batch[chunk]))
            for chunk in chunks(batch["a_ids"])
        )

    @cached_property
    def spellings(self) -> pa.StringArray:
        """Lookup table of decimal strings for every combination of token id and separator."""
        return pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(self._n_ids)
                for separator in _SEPARATORS
            ]
        )


class Alignment:
    """Token alignment over concatenated texts. Both sides decode to the same bytes, so they share byte offsets."""

    def __init__(self, aligner: Aligner, batch: pa.RecordBatch):
        self._aligner = aligner
        self._a, self.a_bounds = aligner.unpack(batch["a_ids"])
        self._b, self.b_bounds = aligner.unpack(batch["b_ids"])
        a_ends = np.cumsum(aligner.a_lengths[self._a])
        b_ends = np.cumsum(aligner.b_lengths[self._b])
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = _A_ENDS
        end_flags[b_ends] += _B_ENDS
        # The span between adjacent token boundaries falls within one token on each side, so it forms one link.
        self._link_ends = end_flags[np.flatnonzero(end_flags != 0)]

    def groups(self) -> tuple[np.ndarray, pa.StringArray]:
        """Return each text's group count and its groups serialized as ``a1,a2|b1;a3|b2,b3``."""
        a_ends_group, b_ends_group = (
            self._link_ends[self._last_links(side)] == _BOTH_END
            for side in (_A_ENDS, _B_ENDS)
        )
        a_stops = np.flatnonzero(a_ends_group) + 1
        b_stops = np.flatnonzero(b_ends_group) + 1
        n_b_before = np.append(0, b_stops)[np.cumsum(a_ends_group) - a_ends_group]
        n_a_before = a_stops[np.cumsum(b_ends_group) - b_ends_group]
        lookup_indices = np.empty(len(self._a) + len(self._b), np.int64)
        lookup_indices[np.arange(len(self._a)) + n_b_before] = (
            self._a * len(_SEPARATORS) + a_ends_group
        )
        lookup_indices[np.arange(len(self._b)) + n_a_before] = (
            self._b * len(_SEPARATORS) + b_ends_group * 2
        )
        bounds = self.a_bounds + self.b_bounds
        lookup_indices[bounds[1:][np.diff(bounds) > 0] - 1] += 1
        serialized = pc.binary_join(
            list_array(self._aligner.spellings.take(lookup_indices), bounds), ""
        )
        return np.diff(np.searchsorted(a_stops, self.a_bounds, "right")), serialized

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded id pair and text index of every link, sorted by pair and then by text."""
        a_links, b_links = (
            np.append(0, self._last_links(side) + 1) for side in (_A_ENDS, _B_ENDS)
        )
        pairs = np.repeat(
            self._a * self._aligner.n_b_ids, np.diff(a_links)
        ) + np.repeat(self._b, np.diff(b_links))
        text_bits = len(self.a_bounds).bit_length()
        sorted_keys = np.sort(
            (pairs << text_bits) | sizes_to_group_ids(np.diff(a_links[self.a_bounds]))
        )
        return sorted_keys >> text_bits, sorted_keys & ((1 << text_bits) - 1)

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct linked id pairs and the number of texts containing each."""
        pairs, text_indices = self.links()
        pair_starts = np.flatnonzero(changes(pairs))
        return pairs[pair_starts], np.add.reduceat(
            changes(pairs) | changes(text_indices), pair_starts, dtype=np.int64
        )

    def _last_links(self, side: int) -> np.ndarray:
        """Return the index of the last link of each token on the given side."""
        return np.flatnonzero(self._link_ends & side != 0)
