"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two documents cancel under XOR, so the Hamming distance between their sketches estimates the
number of differing samples. The estimate gets more precise as similarity increases.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wardlens.errors import InvalidSettingError
from wardlens.llm.arrays import (
    as_bytes,
    byte_view,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from wardlens.llm.words import Words

_SHINGLE_CHUNK_SIZE = 2**16
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Documents are similar if the Jaccard similarity of their shingle sets (n-grams of
    `shingle_words` words) is at least `threshold`. With the defaults, LSH banding and the sketch
    filter each have a false negative rate of about 1e-6 for pairs exactly at the threshold. At a
    similarity of 0.8, both rates are below 2e-9. Lower thresholds need more bands or fewer rows.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 51
    band_rows: int = 5
    samples: int = 512
    sketch_bits: int = 1024
    sketch_margin: float = 5.0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise InvalidSettingError(
                "threshold must lie in (0, 1] and shingle_words be at least 1"
            )
        if not 0 < self.bands * self.band_rows <= self.samples or self.sketch_bits % 64:
            raise InvalidSettingError(
                "The bands must fit the samples, and 64 must divide sketch_bits"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the set offsets.

        ASCII letters are lowercased. A text with fewer words than a shingle becomes one shingle.
        """
        words = Words.of(texts, fold_case=True)
        ngram_hashes = words.gram_hashes(self.shingle_words)
        for size in np.intersect1d(words.counts, np.arange(1, self.shingle_words)):
            short_text_starts = words.bounds[:-1][words.counts == size]
            ngram_hashes[short_text_starts] = words.gram_hashes(size)[short_text_starts]
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = ngram_hashes[concat_ranges(words.bounds[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        unique_indices = run_offsets(shingles, np.repeat(np.arange(len(sizes)), sizes))[
            :-1
        ]
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each shingle set using `samples` permutations."""
        multipliers = splitmix64(np.arange(1, self.samples + 1)).astype(np.uint32) | 1
        values = shingles.astype(np.uint32) | 1
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        min_hashes = np.full((len(offsets) - 1, self.samples), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_CHUNK_SIZE):
            chunk = slice(start, start + _SHINGLE_CHUNK_SIZE)
            set_starts = run_offsets(set_ids[chunk])[:-1]
            chunk_mins = [
                np.minimum.reduceat(values[chunk] * factor, set_starts)
                for factor in multipliers
            ]
            chunk_set_ids = set_ids[chunk][set_starts]
            min_hashes[chunk_set_ids] = np.minimum(
                min_hashes[chunk_set_ids], np.stack(chunk_mins, axis=1)
            )
        return splitmix64(min_hashes + (np.arange(self.samples, dtype=np.uint64) << 32))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per band of each document's signature."""
        banded = signatures[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build a packed bitmap per document, setting the bits hit by an odd number of samples."""
        n_docs, n_bits = len(signatures), self.sketch_bits
        bit_indices = (signatures % n_bits).astype(np.int64) + n_bits * np.arange(
            n_docs
        )[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=n_docs * n_bits
        ).astype(np.uint8)
        return np.packbits(flip_counts.reshape(n_docs, n_bits) & 1, axis=1)

    @property
    def max_sketch_distance(self) -> int:
        """Expected Hamming distance at the threshold, plus `sketch_margin` standard deviations."""
        n_flips = 2 * self.samples * (1 - self.threshold)
        n_bits = self.sketch_bits
        parity_bias = math.exp(-2 * n_flips / n_bits)
        sampling_variance = (
            parity_bias**2 * 4 * self.samples * self.threshold * (1 - self.threshold)
        )
        collision_variance = max(
            n_bits * (1 - parity_bias**2) / 4 - n_flips * parity_bias**2, 0
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(n_bits * (1 - parity_bias) / 2 + self.sketch_margin * stddev)

    def sketches_agree(
        self, left_sketches: pa.Array, right_sketches: pa.Array
    ) -> np.ndarray:
        """Return a Boolean matrix marking the sketch pairs within `max_sketch_distance`."""
        left, right = (
            byte_view(as_bytes(sketches))[0].view(np.uint64).reshape(len(sketches), -1)
            for sketches in (left_sketches, right_sketches)
        )
        distances = [
            np.bitwise_count(left[start : start + 64, None] ^ right).sum(axis=2)
            for start in range(0, len(left), 64)
        ]
        return np.concatenate(distances) <= self.max_sketch_distance

    def texts_agree(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return a Boolean matrix marking pairs whose exact Jaccard similarity meets `threshold`."""
        left = self.shingle_sets(left_texts)
        right = left if right_texts is left_texts else self.shingle_sets(right_texts)
        n_shared = _intersection_sizes(left, right)
        n_union = np.diff(left[1])[:, None] + np.diff(right[1]) - n_shared
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (n_shared * threshold.denominator >= n_union * threshold.numerator) & (
            n_shared > 0
        )


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of shingle sets by matrix multiplication.

    When `left is right`, only the off-diagonal entries are exact.
    """
    if left is right:
        shingles, counts = np.unique(left[0], return_counts=True)
        common = shingles[counts > 1]
    else:
        common = np.intersect1d(left[0], right[0])
    sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    for in_left, in_right in zip(
        _membership_matrices(*left, common), _membership_matrices(*right, common)
    ):
        sizes += (in_left @ in_right.T).astype(np.int64)
    return sizes


def _membership_matrices(shingles: np.ndarray, offsets: np.ndarray, common: np.ndarray):
    """Yield binary set-by-shingle matrices for the common shingles, in chunks of bounded width."""
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
    shingles = shingles[order]
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        chunk = common[start : start + _SHINGLES_PER_PRODUCT]
        run_starts = np.searchsorted(shingles, chunk)
        set_counts = np.searchsorted(shingles, chunk, side="right") - run_starts
        matrix = np.zeros((len(offsets) - 1, len(chunk)), np.float32)
        matrix[
            set_ids[concat_ranges(run_starts, set_counts)],
            np.repeat(np.arange(len(chunk)), set_counts),
        ] = 1
        yield matrix
