"""MinHash signatures of word n-gram sets, split into bands for locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farebox.llm.hashing import Hashes, hash_ngrams, hash_words, splitmix64


class Banding(NamedTuple):
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the banding with the most rows (fewest false positives) that reaches ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"Need 0 < threshold <= 1 and 0 < recall < 1, not {threshold} and {recall}"
        )
    best = None
    for rows in range(1, max_hashes + 1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )
        if bands * rows > max_hashes:
            break
        best = Banding(bands, rows)
    if best is None:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )
    return best


def shingles(texts: pa.Array, n: int) -> Hashes:
    """Hash the lowercase word n-grams of each text, preserving order and duplicates."""
    return hash_ngrams(hash_words(pc.utf8_lower(texts)), n)


def band_hashes(ngrams: Hashes, banding: Banding, seed: int) -> np.ndarray:
    """Return a (texts, bands) matrix of 64-bit hashes. Rows for texts with no n-grams are meaningless."""
    has_ngrams = ngrams.counts > 0
    starts = ngrams.starts()[has_ngrams]
    values = ngrams.values.astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = (
        np.random.default_rng(seed).integers(
            2**32, size=banding.rows * banding.bands, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.zeros((len(permutations), len(has_ngrams)), np.uint64)
    minhashes[:, has_ngrams] = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in permutations
    ]
    hashes = np.arange(1, banding.bands + 1, dtype=np.uint64)[:, None] << np.uint64(32)
    for row in minhashes.reshape(banding.rows, banding.bands, -1):
        hashes = splitmix64(hashes + row)
    return np.ascontiguousarray(hashes.T).view(np.int64)
