"""A public byte-level BPE tokenizer that executors can use without access to its vocabulary file."""

import base64
import functools
import itertools
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-tokenization regex that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pre-tokenizer fails on runs of about a million whitespace characters. This pattern matches the piece it should
# produce for a long run: the whole run, minus a final character that attaches to the next word. The separators
# 0x1C to 0x1F are excluded because only Python treats them as whitespace.
_BLANK = r"[^\S\x1c-\x1f]"
_NO_BLANK = r"[\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_BLANK})({_BLANK}{{10000,}})(?!{_NO_BLANK})"
)


def vocabulary_path(name: str) -> Path:
    """Return the path of a vocabulary file, resolving relative names against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


class Tokenizer:
    """A tokenizer loaded from a ``.tiktoken`` file. The next unused id, ``separator``, marks the end of a document."""

    def __init__(self, path: str | Path):
        lines = Path(path).read_bytes().splitlines()
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.separator = max(self.ranks.values()) + 1
        self.id_type = "<u2" if self.separator < 2**16 else "<u4"

    def encoder(self) -> Callable[[bytes | None], np.ndarray]:
        """Return a function encoding UTF-8 text as token ids. Null yields no ids; the separator is never emitted."""

        @functools.cache
        def get_encoding(pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "corpus", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )

        def encode(utf8: bytes | None) -> np.ndarray:
            text = (utf8 or b"").decode(errors="replace")
            try:
                return get_encoding(SPLIT_PATTERN).encode_to_numpy(text)
            except ValueError:
                parts = zip(
                    _LONG_WHITESPACE_PATTERN.split(text),
                    itertools.cycle([SPLIT_PATTERN, r"\s+"]),
                )
                return np.concatenate(
                    [
                        get_encoding(pattern).encode_to_numpy(part)
                        for part, pattern in parts
                    ]
                )

        return encode

    def count(self, text: Column) -> Column:
        """Count the tokens in a text, excluding the document separator."""

        @F.arrow_udf("BIGINT")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                yield pa.array(
                    [len(encode(value.as_py())) for value in texts], pa.int64()
                )

        return count_tokens(text.cast("binary"))
