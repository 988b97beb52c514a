"""A common interface to public byte-level BPE and SentencePiece tokenizers: batch encoding and id-to-bytes lookup.

Both add a prefix space to the text and treat special token strings as plain text. A vocabulary is loaded on the
driver and serialized with the tasks, so executors do not need access to its file.
"""

import abc
import itertools
import json
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from transitloom.llm.arrays import sizes_to_offsets, list_array, text_bytes

WordEncoder = Callable[[list[str]], pa.ListArray]

_WORDS_PER_CALL = 256

# Bytes that byte-level vocabularies represent as the Latin-1 character with the same code point.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class SubwordVocabulary(abc.ABC):
    """A tokenizer whose token ``i`` decodes to the bytes ``entries[i]``. Tokens never cross word boundaries."""

    entries: pa.BinaryArray

    @abc.abstractmethod
    def word_encoder(self) -> WordEncoder:
        """Build a function that encodes space-prefixed words as lists of token ids. Call this on the executor."""


class ByteLevelVocabulary(SubwordVocabulary):
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer with the standard word pattern"
            )
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin1 = dict(enumerate(non_printable_bytes, 256))
        vocab = tokenizers.Tokenizer.from_str(self._definition).get_vocab()
        token_bytes = {
            token_id: token.translate(to_latin1).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        self.entries = pa.array(
            [
                token_bytes.get(token_id, b"")
                for token_id in range(max(token_bytes) + 1)
            ],
            pa.binary(),
        )

    def word_encoder(self) -> WordEncoder:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        lengths = pc.binary_length(self.entries).to_numpy()
        tokenizer.encode_special_tokens = True

        def encode(words: list[str]) -> pa.ListArray:
            id_batches = (
                tokenizer.encode_batch_fast(
                    [batch], is_pretokenized=True, add_special_tokens=False
                )[0].ids
                for batch in itertools.batched(words, _WORDS_PER_CALL)
            )
            ids = np.fromiter(itertools.chain.from_iterable(id_batches), np.int32)
            return list_array(
                ids,
                np.searchsorted(
                    sizes_to_offsets(lengths[ids]), text_bytes(pa.array(words))[1]
                ),
            )

        return encode


class SentencePieceVocabulary(SubwordVocabulary):
    """A vocabulary loaded from a ``sentencepiece`` model file. The model adds the prefix space itself."""

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=self._model)
        pieces = enumerate(model.id_to_piece(list(range(len(model)))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in pieces
        ]
        if any(b" " in piece.lstrip(b" ") for piece in token_bytes):
            raise ValueError(f"{path} has pieces that join words")
        self.entries = pa.array(token_bytes, pa.binary())

    def word_encoder(self) -> WordEncoder:
        model = sentencepiece.SentencePieceProcessor(model_proto=self._model)

        def encode(words: Sequence[str]) -> pa.ListArray:
            return pa.array(
                model.encode([word[1:] for word in words], num_threads=1),
                pa.list_(pa.int32()),
            )

        return lambda words: pa.concat_arrays(
            [encode(batch) for batch in itertools.batched(words, 16 * _WORDS_PER_CALL)]
        )


def encode_texts(
    texts: pa.BinaryArray, encoders: Sequence[WordEncoder]
) -> Iterator[pa.ListArray]:
    """Yield each encoder's token ids for non-null UTF-8 texts. Tokenizers are slow, so words are deduplicated first."""
    words, bounds = _pretokenize(add_prefix_space(texts))
    dict_encoded = words.dictionary_encode()
    distinct_words = [
        word.decode(errors="replace")
        for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    for encode in encoders:
        ids = encode(distinct_words).take(dict_encoded.indices)
        yield list_array(ids.values, ids.offsets.to_numpy()[bounds])


def add_prefix_space(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Prepend a space to each text, giving the bytes its tokens should decode to."""
    return pc.binary_replace_slice(texts, 0, 0, b" ")


def _pretokenize(texts: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each single space not followed by whitespace. Neither tokenizer type merges across these."""
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[1:-1] == ord(" ")) & (data[:-2] != ord(" "))) + 1
    is_boundary[spaces] = (data[spaces + 1] > ord(" ")) & ~np.isin(
        data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, offsets)
