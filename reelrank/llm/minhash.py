"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from the signatures.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples that two sets share
cancel in the XOR of their sketches, so the Hamming distance measures only how the sets differ. A few hundred bits
are therefore enough for a precise estimate when similarity is high.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.llm.batches import (
    count_per_segment,
    segment_ids,
    mix64,
    split_words,
    window_hashes,
)

SUMMARY_FIELDS = (
    "n_shingles long, set_key binary, bands array<long>, sketch array<long>"
)

# Number of hash values computed per chunk, sized to fit in the CPU cache.
_CACHED_VALUES = 1 << 17


class ShingleSets(NamedTuple):
    """The sorted 64-bit shingle hashes of each text in one flat array, with the offsets that delimit the texts."""

    shingles: np.ndarray
    bounds: np.ndarray

    def bitmaps(self) -> np.ndarray:
        """Return one bitmap per set over the shingles in multiple sets. ANDing two gives their exact intersection."""
        _, codes, counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[codes]
        bits = (np.cumsum(counts > 1) - 1)[codes[is_shared]].astype(np.uint64)
        return _build_parity_bitmaps(
            segment_ids(self.bounds)[is_shared],
            bits,
            len(self.bounds) - 1,
            int((counts > 1).sum()),
        )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and hashing operations for near-duplicate detection.

    Two texts match if their sets of ``shingle_words`` consecutive words have a Jaccard similarity of at least
    ``threshold``. Banding and the sketch filter are each tuned to a false negative rate of at most ``miss_chance``
    for pairs at the threshold; the rate falls steeply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_samples: int = 256
    sketch_bits: int = 512
    miss_chance: float = 5e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def band_width(self) -> int:
        """Return the largest number of samples per band that keeps the false negative rate within ``miss_chance``."""
        widths = range(1, self.n_samples + 1)
        valid_widths = [
            w
            for w in widths
            if (1 - self.threshold**w) ** (self.n_samples // w) <= self.miss_chance
        ]
        return max(valid_widths, default=1)

    def max_distance(self) -> int:
        """Return the sketch distance that a pair at the threshold exceeds with probability at most ``miss_chance``."""
        set_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def apply_flip(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_fraction), 1) + np.roll(
                probs * set_fraction, -1
            )

        # A sample is either shared, or it flips one random bit in each of the two sketches.
        probs = (set_fraction == 0).astype(float)
        for _ in range(self.n_samples):
            probs = self.threshold * probs + (1 - self.threshold) * apply_flip(
                apply_flip(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - self.miss_chance))

    def estimate(self, distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        bias = 1 - 2 * distance / self.sketch_bits
        return (
            max(0.0, 1 + self.sketch_bits / (4 * self.n_samples) * math.log(bias))
            if bias > 0
            else 0.0
        )

    def links(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        """Return whether each pair's Jaccard similarity reaches the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersections * ratio.denominator >= unions * ratio.numerator

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return the distinct shingles of each text after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        text_ids = segment_ids(words.bounds)
        padded = np.zeros(len(text_ids) + padding * len(texts), np.uint64)
        positions = np.arange(len(text_ids)) + padding * text_ids
        padded[positions] = words.hashes()
        last_starts = np.maximum(
            words.bounds[:-1], words.bounds[1:] - self.shingle_words
        )
        is_start = np.arange(len(text_ids)) <= last_starts[text_ids]
        shingles = window_hashes(padded, self.shingle_words)[positions[is_start]]
        text_ids = text_ids[is_start]
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
        return ShingleSets(
            shingles[is_first],
            np.append(0, np.cumsum(count_per_segment(is_first, bounds))),
        )

    def samples(self, sets: ShingleSets) -> np.ndarray:
        """Return each set's signature: its minimum under each permutation, hashed with the permutation's index."""
        salts = np.arange(1, self.n_samples + 1, dtype=np.uint64) << 32
        multipliers = mix64(salts + np.uint64(self.seed)).astype(np.uint32)[:, None] | 1
        values = sets.shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(sets.bounds))
        minima = np.zeros((self.n_samples, len(sets.bounds) - 1), np.uint64)
        step = max(1, _CACHED_VALUES // max(1, len(values)))
        for start in range(0, self.n_samples if len(values) else 0, step):
            permuted = multipliers[start : start + step] * values
            minima[start : start + step, non_empty] = np.minimum.reduceat(
                permuted, sets.bounds[non_empty], axis=1
            )
        return mix64(np.ascontiguousarray(minima.T) + salts)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH band keys per signature."""
        width = self.band_width()
        n_bands = self.n_samples // width
        return (
            signatures[:, : n_bands * width]
            .reshape(len(signatures), n_bands, width)
            .sum(axis=2)
        )

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return the odd sketch of each signature as a row of 64-bit words."""
        rows = np.repeat(np.arange(len(signatures)), self.n_samples)
        return _build_parity_bitmaps(
            rows,
            signatures.ravel() % np.uint64(self.sketch_bits),
            len(signatures),
            self.sketch_bits,
        )

    def summarize(self, texts: pa.Array) -> dict:
        """Compute the ``SUMMARY_FIELDS`` columns. Identical shingle sets get the same ``set_key``."""
        sets = self.sets(texts)
        signatures = self.samples(sets)
        return {
            "n_shingles": np.diff(sets.bounds),
            "set_key": [
                xxhash.xxh3_128_digest(sets.shingles[start:end])
                for start, end in pairwise(sets.bounds)
            ],
            "bands": _to_list_array(self.bands(signatures)),
            "sketch": _to_list_array(self.sketches(signatures)),
        }


def _build_parity_bitmaps(
    rows: np.ndarray, bits: np.ndarray, n_rows: int, n_bits: int
) -> np.ndarray:
    """Build zero-initialized bitmaps and flip one bit for each (row, bit) index pair."""
    words = np.zeros((n_rows, -(-n_bits // 64)), np.uint64)
    word_indices = rows * words.shape[1] + (bits >> 6).astype(np.int64)
    np.bitwise_xor.at(words.reshape(-1), word_indices, np.uint64(1) << (bits & 63))
    return words


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
