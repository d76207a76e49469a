"""FM-index over one shard's texts, used to find substrings that occur in an earlier text."""

import numpy as np

from wardlens.llm.arrays import run_offsets
from wardlens.llm.wavelet_tree import WaveletTree


class FMIndex:
    """Stores the Burrows-Wheeler transform and each suffix's text rank as wavelet trees.

    Text t is `symbols[bounds[t]:bounds[t + 1]]`, and a lower `text_ranks[t]` means an earlier text.
    Symbols and ranks must be dense and zero-based, and texts must be non-empty. Match lengths are
    capped at `depth` symbols. Neither the texts nor their suffix array are stored.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        text_ranks: np.ndarray,
        depth: int,
    ):
        n_texts = len(text_ranks)
        # Terminate each text with a unique sentinel so comparisons never cross text boundaries.
        sequence = np.insert(
            symbols.astype(np.int64) + n_texts, bounds[1:], np.arange(n_texts)
        )
        suffix_array = _build_suffix_array(sequence)
        self._depth = depth
        self._preceding = WaveletTree(
            np.maximum(sequence[suffix_array - 1] - n_texts + 1, 0)
        )
        self._ages = WaveletTree(
            np.repeat(text_ranks, np.diff(bounds) + 1)[suffix_array]
        )
        self._common = _build_lcp_array(sequence, suffix_array, depth)
        self._enclosing = _lcp_intervals(self._common)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, text_ranks: np.ndarray
    ) -> np.ndarray:
        """For each start position, return the length of the longest match in an earlier text.

        Runs a backward search vectorized across all texts. When a match cannot be extended to the
        left, it is truncated on the right to its parent LCP interval and the extension is retried.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        text_idx = np.arange(len(text_ranks))
        pos = bounds[1:] - 1
        length = np.zeros(len(text_idx), np.int64)
        ranges = np.stack((length, length + len(self._common) - 1))
        while len(text_idx):
            extended = self._preceding.after_sorting(ranges, symbols[pos] + 1)
            found = extended[0] < extended[1]
            found[found] = (
                self._ages.minimum(extended[:, found]) < text_ranks[text_idx[found]]
            )
            lcp_idx = np.where(
                self._common[ranges[0]] >= self._common[ranges[1]], ranges[0], ranges[1]
            )
            should_advance = found | (length == 0)
            ranges = np.where(found, extended, self._enclosing[:, lcp_idx])
            length = np.where(found, length + 1, self._common[lcp_idx])
            match_lengths[pos] = np.minimum(length, self._depth)
            pos = pos - should_advance
            active = pos >= bounds[text_idx]
            text_idx = text_idx[active]
            pos = pos[active]
            length = length[active]
            ranges = ranges[:, active]
        return match_lengths


def _build_suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling."""
    key, prefix_len = sequence, 1
    while True:
        sort_idx = np.argsort(key)
        bucket_sizes = np.diff(run_offsets(key[sort_idx]))
        if len(bucket_sizes) == len(sequence):
            return sort_idx
        rank = np.empty(len(sequence), np.int64)
        rank[sort_idx] = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
        key = rank * len(bucket_sizes)
        key[:-prefix_len] += rank[prefix_len:]
        prefix_len *= 2


def _build_lcp_array(
    sequence: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at `depth`."""
    lcp = np.zeros(len(suffix_array) + 1, np.min_scalar_type(depth))
    idx = np.arange(1, len(suffix_array))
    for offset in range(depth):
        idx = idx[
            sequence[suffix_array[idx - 1] + offset]
            == sequence[suffix_array[idx] + offset]
        ]
        lcp[idx] = offset + 1
    return lcp


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """For each LCP entry, return the range of suffixes that share its common prefix."""
    intervals = np.zeros((2, len(lcp)), np.int32)
    intervals[1] = len(lcp) - 1
    for length in range(1, int(lcp.max()) + 1):
        smaller_idx = np.flatnonzero(lcp < length)
        equal_idx = np.flatnonzero(lcp == length)
        next_smaller = np.searchsorted(smaller_idx, equal_idx)
        intervals[:, equal_idx] = (
            smaller_idx[next_smaller - 1],
            smaller_idx[next_smaller],
        )
    return intervals
