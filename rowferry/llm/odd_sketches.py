"""Shingle sets, and the LSH band keys and odd sketches derived from their MinHash samples.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014) flips one bit per sample. Samples shared by two sets cancel in the XOR of their
sketches, so the remaining bits reflect only the differing samples. The more similar the sets, the
more accurate the estimate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowferry.llm.words import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    RaggedArray,
    sizes_to_offsets,
    hash_ngrams,
    hash_words,
    mix64,
)

# A pair is pruned if its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


class Signatures(NamedTuple):
    """LSH band keys and 64-bit sketch words, with one row per set."""

    bands: np.ndarray
    sketches: np.ndarray


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the defaults, a pair exactly at the threshold is missed
    (no shared band, or pruned by its sketches) about 3 times in a million. A lower threshold needs
    fewer ``band_rows``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.sketch_bits) < 1:
            raise ValueError("shingles, bands and sketches need a positive size")
        if self.sketch_bits % 64 or not 0 < self.percent <= 100:
            raise ValueError(
                "sketch_bits must be a multiple of 64, and percent from 1 to 100"
            )

    @property
    def n_samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.band_rows

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair is still verified exactly."""
        threshold = self.percent / 100
        return threshold - _STANDARD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.n_samples
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        ngrams = hash_ngrams(hash_words(texts, WHITE_SPACE), self.shingle_words)
        for i in range(len(texts)):
            ngrams[i].sort()
        is_first = np.ones(len(ngrams.values) + 1, bool)
        is_first[1:-1] = ngrams.values[1:] != ngrams.values[:-1]
        is_first[ngrams.bounds] = True
        return RaggedArray(
            ngrams.values[is_first[:-1]], sizes_to_offsets(is_first)[ngrams.bounds]
        )

    def sign(self, sets: RaggedArray) -> Signatures:
        """Compute each set's band keys and odd sketch (parity bitmap) from its MinHash samples."""
        n_sets = len(sets.sizes)
        sample_ids = np.arange(1, self.n_samples + 1, dtype=np.uint64)
        samples = mix64(self._min_hashes(sets).astype(np.uint64) + (sample_ids << 32))
        bands = samples.reshape(n_sets, self.bands, self.band_rows).sum(axis=2)

        bits = samples % self.sketch_bits
        sketches = np.zeros((n_sets, self.sketch_bits // 64), np.uint64)
        np.bitwise_xor.at(
            sketches, (np.arange(n_sets)[:, None], bits >> 6), 1 << (bits & 63)
        )
        return Signatures(bands.view(np.int64), sketches.view(np.int64))

    def estimate(self, sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance of each sketch to ``other``."""
        hamming_distance = np.bitwise_count((sketches ^ other).view(np.uint64)).sum(
            axis=-1
        )
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two complete shingle sets are non-empty and meet the Jaccard threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and self.suffices(overlap, len(left) + len(right))

    def suffices(
        self, overlap: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _min_hashes(self, sets: RaggedArray) -> np.ndarray:
        """Compute each set's MinHash values, permuting with odd multipliers. Empty sets get 0."""
        multipliers = mix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        values = (sets.values >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        min_hashes = np.zeros((len(sets.sizes), self.n_samples), np.uint32)
        for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return min_hashes


def compute_set_digests(sets: RaggedArray) -> np.ndarray:
    """Return two 64-bit checksums per set. Equal sets have equal checksums."""
    prefix_sums = np.zeros((len(sets.values) + 1, 2), np.uint64)
    np.cumsum(sets.values, out=prefix_sums[1:, 0])
    np.cumsum(mix64(sets.values), out=prefix_sums[1:, 1])
    return np.diff(prefix_sums[sets.bounds], axis=0).view(np.int64)
