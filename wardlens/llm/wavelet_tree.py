"""A wavelet tree: a compressed symbol sequence that supports vectorized range queries."""

import numpy as np

from wardlens.llm.arrays import lengths_to_offsets


class WaveletTree:
    """A sequence compressed to roughly its entropy. Every symbol from 0 to the maximum must occur.

    Each node splits its alphabet at the frequency-weighted median, so frequent symbols are near the
    root. An internal node's ID is the first symbol of its right subtree; a leaf's ID is its negated
    symbol. Query ranges are passed as a two-row array with one (start, end) column per range.
    """

    def __init__(self, symbols: np.ndarray):
        cum_counts = lengths_to_offsets(np.bincount(symbols))
        alphabet_size = len(cum_counts) - 1

        def get_node_ids(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            median = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            )
            return np.where(high - low > 1, np.clip(median, low + 1, high - 1), -low)

        # Indexed by edge (2 * node + side): the child ID and the offset from rank to position.
        self._child = np.zeros(2 * alphabet_size, np.int64)
        self._shift = np.zeros(2 * alphabet_size, np.int64)
        low, high = np.array([0]), np.array([alphabet_size])
        node = get_node_ids(low, high)
        self._root = node[0]
        levels, num_zeros, num_ones = [], 0, 0
        while len(node) and self._root > 0:
            go_right = symbols >= np.repeat(node, cum_counts[high] - cum_counts[low])
            levels.append(go_right)
            zeros_before = num_zeros + lengths_to_offsets(
                cum_counts[node] - cum_counts[low]
            )
            ones_before = num_ones + lengths_to_offsets(
                cum_counts[high] - cum_counts[node]
            )
            num_zeros = zeros_before[-1]
            num_ones = ones_before[-1]
            edge = np.concatenate((2 * node, 2 * node + 1))
            low, high = np.concatenate((low, node)), np.concatenate((node, high))
            node = get_node_ids(low, high)
            sizes = cum_counts[high] - cum_counts[low]
            is_internal = node > 0
            start = np.where(
                is_internal,
                num_zeros + num_ones + lengths_to_offsets(sizes * is_internal)[:-1],
                cum_counts[low],
            )
            self._child[edge] = node
            self._shift[edge] = start - np.concatenate(
                (zeros_before[:-1], ones_before[:-1])
            )
            symbols = np.concatenate((symbols[~go_right], symbols[go_right]))[
                np.repeat(is_internal, sizes)
            ]
            low, high, node = low[is_internal], high[is_internal], node[is_internal]
        bits = np.concatenate(
            [*levels, np.zeros(64 - (num_zeros + num_ones) % 64, bool)]
        )
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def bits(self) -> int:
        """The size of the encoded sequence in bits."""
        return 64 * len(self._words)

    def after_sorting(self, ranges: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Map each symbol's occurrences in its query range to their range after a stable sort."""
        return self._descend(ranges, symbols)[1]

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each range. Ranges must be non-empty."""
        return self._descend(ranges, None)[0]

    def _descend(
        self, ranges: np.ndarray, symbols: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse each range to its symbol's leaf, or its leftmost leaf if `symbols` is None."""
        start, end = ranges.copy()
        node = np.full(len(start), self._root)
        active = np.flatnonzero(node > 0)
        while len(active):
            cur_node = node[active]
            cur_start = start[active]
            cur_end = end[active]
            start_rank = self._ones(cur_start)
            end_rank = self._ones(cur_end)
            if symbols is None:
                go_right = end_rank - start_rank == cur_end - cur_start
            else:
                go_right = symbols[active] >= cur_node
            edge = 2 * cur_node + go_right
            shift = self._shift[edge]
            child = self._child[edge]
            start[active] = (
                np.where(go_right, start_rank, cur_start - start_rank) + shift
            )
            end[active] = np.where(go_right, end_rank, cur_end - end_rank) + shift
            node[active] = child
            active = active[child > 0]
        return -node, np.stack((start, end))

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )
