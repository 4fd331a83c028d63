"""Byte-level BPE tokenization using a published vocabulary in the ``tiktoken`` rank format."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pre-tokenization regex that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORDS_PER_CALL = 1 << 16


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. The vocabulary is serialized with the tasks, so executors do not need the file."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> Tokenizer:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs. Null text yields an empty array."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                token_ids = [
                    np.array(encoding.encode_ordinary(value.as_py() or ""), np.int32)
                    for value in texts
                ]
                yield pa.array(token_ids, pa.list_(pa.int32()))

        return encode(text)

    def count(self, text: Column | str) -> Column:
        """Return the exact number of tokens that ``encode`` would produce.

        Several times faster than ``encode``, because each distinct word is encoded only once per batch.
        """

        @arrow_udf("long")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            return (pa.array(_count_tokens(texts, encoding)) for texts in batches)

        return count(text)


def _count_tokens(texts: pa.Array, encoding: tiktoken.Encoding) -> np.ndarray:
    filled = texts.cast(pa.string()).fill_null("")
    _, offsets, buffer = filled.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    split_offsets = _find_safe_split_offsets(
        np.frombuffer(buffer, np.uint8, text_offsets[-1]), text_offsets
    )
    words = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), buffer
    ).dictionary_encode()
    distinct_words = (
        word
        for start in range(0, len(words.dictionary), _WORDS_PER_CALL)
        for word in words.dictionary.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        )
    )
    token_counts = np.fromiter(
        map(len, map(encoding.encode_ordinary, distinct_words)), np.int32
    )
    cumulative_counts = np.zeros(len(split_offsets), np.int32)
    np.cumsum(token_counts[words.indices.to_numpy()], out=cumulative_counts[1:])
    return np.diff(
        cumulative_counts[np.searchsorted(split_offsets, text_offsets)]
    ).astype(np.int64)


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: between texts, and before a space that follows a visible ASCII character."""
    is_split = np.zeros(len(data) + 1, bool)
    interior = is_split[1:-1]
    np.equal(data[1:], 0x20, out=interior)
    interior &= data[:-1] > 0x20
    interior &= data[:-1] < 0x7F
    is_split[text_offsets] = True
    return np.flatnonzero(is_split).astype(np.int32)
