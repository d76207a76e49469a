"""Whitespace tokenization of text batches, backed by flat arrays rather than Python strings."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import (
    as_bytes,
    binary_array,
    byte_view,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = 0x20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - 0x09 < 5)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, where a word is a maximal run of non-whitespace characters.

    `data` holds every word followed by one space. Word i starts at byte `offsets[i]`, and text t
    spans the words from `bounds[t]` up to `bounds[t + 1]` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> "Words":
        """Split the texts on whitespace. `fold_case` lowercases ASCII letters only."""
        data, text_offsets = byte_view(as_bytes(texts))
        data = np.insert(data, text_offsets[1:], SPACE)
        whitespace_mask = is_whitespace(data)
        word_end_mask = whitespace_mask & ~np.roll(whitespace_mask, 1)
        text_offsets = text_offsets + np.arange(len(text_offsets))
        bounds = np.searchsorted(np.flatnonzero(word_end_mask), text_offsets)
        keep_mask = word_end_mask | ~whitespace_mask
        data = data[keep_mask]
        ends = np.flatnonzero(word_end_mask[keep_mask])
        data[ends] = SPACE
        if fold_case:
            data |= (data - ord("A") < 26).view(np.uint8) * np.uint8(0x20)
        return cls(data, np.concatenate(([0], ends + 1)), bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow array, each with its trailing space."""
        return binary_array(self.data, self.offsets)

    def phrases(
        self, word_indices: np.ndarray, bounds: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Concatenate the selected words, with trailing spaces, into one value per `bounds` span."""
        data, offsets = byte_view(self.to_arrow().take(word_indices))
        return binary_array(data, offsets[bounds])

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over the whole word in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return splitmix64(
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        starts, ends = self.offsets[:-1], self.offsets[1:]
        hashes = hash_chunks(starts, ends)
        long_word_idx = np.flatnonzero(ends - starts > 8)
        num_tail_chunks = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        chunk_idx = concat_ranges(1, num_tail_chunks)
        tail_hashes = splitmix64(
            hash_chunks(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
            + chunk_idx.astype(np.uint64)
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
        )
        return hashes

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the `size`-word n-gram at each word. Only hashes at `window_starts` are valid."""
        ngram_hashes = np.zeros(len(self), np.uint64)
        for offset in range(size):
            shifted_hashes = self.hashes[offset:]
            ngram_hashes *= _NGRAM_HASH_BASE
            ngram_hashes[: len(shifted_hashes)] += shifted_hashes
        return splitmix64(ngram_hashes)
