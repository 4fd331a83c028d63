"""Vectorized 64-bit hashing of words and word n-grams on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the intermediate arrays for one slice of text fit in the CPU cache.
_SLICE_BYTES = 512 << 10
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts, with the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so memory use scales with the longest ``text`` rather than the batch size."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, slice_starts = np.unique(
            np.cumsum(byte_lengths) // _SLICE_BYTES, return_index=True
        )
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> Hashes:
    """Hash every word in each text, reading it in 8-byte chunks."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return splitmix64(
            uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )

    hashes = hash_chunks(starts, lengths) + lengths.astype(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_tail_chunks)
    offsets = 8 * (_concat_ranges(n_tail_chunks) + 1)
    tail_hashes = splitmix64(
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets)
        + offsets.astype(np.uint64)
    )
    hashes[long_word_idx] += np.add.reduceat(
        tail_hashes, np.cumsum(n_tail_chunks) - n_tail_chunks
    )

    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return Hashes(hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0))


def hash_ngrams(words: Hashes, n: int) -> Hashes:
    """Hash every word n-gram. A text with fewer than ``n`` words yields a single n-gram, or none if it has no words."""
    pad_offsets = (n - 1) * np.arange(len(words.counts))
    padded = np.zeros(len(words.values) + (n - 1) * (len(words.counts) + 1), np.uint64)
    padded[np.arange(len(words.values)) + np.repeat(pad_offsets, words.counts)] = (
        words.values
    )
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        hashes *= _MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(words.counts - n + 1, np.minimum(words.counts, 1))
    return Hashes(
        splitmix64(
            hashes[
                np.repeat(words.starts() + pad_offsets, counts) + _concat_ranges(counts)
            ]
        ),
        counts,
    )


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
