"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) using a distributed join.

    n-grams = documents, exploded into n-grams of every size up to the model order
    counts  = n-grams, summed by key within each hash partition
    scores  = n-grams joined to counts partition by partition, then summed per document

The model is never collected on a single node. N-grams are pre-aggregated within each block of
documents, so frequent words do not cause key skew. Because there are about two distinct n-grams
per word, each row packs all keys for one (block, partition) pair into a compressed array.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wardlens.errors import InvalidSettingError
from wardlens.llm.arrays import run_offsets, segment_sums
from wardlens.llm.tasks import (
    Blocks,
    Columns,
    group_by_partition_id,
    apply_to_cogroups,
    apply_to_groups,
)
from wardlens.llm.words import Words

# A partition holds about a million keys, so about one n-gram in a million has a hash collision.
_KEY_BITS = 40

_NGRAMS_SCHEMA = "part int, block int, keys binary, counts binary"
_COUNTS_SCHEMA = "part int, keys binary, counts binary"
_JOINED_SCHEMA = "part int, block int, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, n_unknown long, log10_score double"


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Score each document using n-gram counts from `training`, or leave-one-out counts if omitted.

    A word's score is count(context, word) / count(context) for the longest context, up to
    `order` - 1 words, observed with it, multiplied by `backoff` for each context word dropped. The
    unigram fallback is (count + 1) / (total words + 1). Text is split on ASCII whitespace and ASCII
    letters are lowercased. Duplicate documents inflate each other's scores, so deduplicate first.

    Returns one row per input row: `doc_id`, `n_words`, `n_unknown` (out-of-vocabulary words),
    `log10_score` (summed over the words) and `perplexity`. Null text is treated as empty; a text
    with no words has score 0 and null perplexity. Each row is a separate document regardless of its
    id, and other columns are ignored. Each task processes about `block_bytes` of text.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise InvalidSettingError(
            "order must be at least 1, and backoff above 0 and at most 1"
        )
    doc_blocks = Blocks.of(docs, block_bytes)
    train_blocks = doc_blocks if training is None else Blocks.of(training, block_bytes)
    model = _NgramJoin(
        order, backoff, max(doc_blocks.count, train_blocks.count), training is None
    )
    ngrams = apply_to_groups(doc_blocks.groups, model.explode, _NGRAMS_SCHEMA)
    train_ngrams = (
        ngrams
        if training is None
        else apply_to_groups(train_blocks.groups, model.explode, _NGRAMS_SCHEMA)
    )
    counts = apply_to_groups(
        group_by_partition_id(train_ngrams, "part"), model.count, _COUNTS_SCHEMA
    )
    joined = apply_to_cogroups(
        group_by_partition_id(ngrams, "part"),
        group_by_partition_id(counts, "part"),
        model.join,
        _JOINED_SCHEMA,
    )
    scores = apply_to_cogroups(
        doc_blocks.groups,
        group_by_partition_id(joined, "block"),
        model.sum_scores,
        _SCORES_SCHEMA,
    )
    return scores.selectExpr(
        "*", "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    )


@dataclass(frozen=True)
class _NgramJoin:
    """Stages of the n-gram join. Each n-gram size has its own `partitions` hash partitions."""

    order: int
    backoff: float
    partitions: int
    counts_own_text: bool

    def explode(self, block: pa.Table) -> Iterator[Columns]:
        """Yield the block's distinct n-grams and their counts, one row per partition."""
        words = Words.of(block["text"], fold_case=True)
        codec = _Codec()
        for size in range(self.order + 1):
            keys, counts = np.unique(self._keys(words, size)[1], return_counts=True)
            offsets = run_offsets(keys >> _KEY_BITS)
            part_slices = [
                slice(start, end) for start, end in zip(offsets, offsets[1:])
            ]
            yield {
                "part": size * self.partitions + (keys[offsets[:-1]] >> _KEY_BITS),
                "block": pa.repeat(block["block"][0], len(part_slices)),
                "keys": [
                    codec.pack_keys(keys[part] % 2**_KEY_BITS) for part in part_slices
                ],
                "counts": [codec.pack(counts[part]) for part in part_slices],
            }

    def count(self, ngrams: pa.Table) -> Iterator[Columns]:
        """Aggregate one partition of the count table, omitting keys with the minimum count."""
        codec = _Codec()
        keys = np.concatenate([codec.unpack_keys(packed) for packed in ngrams["keys"]])
        counts = np.concatenate([codec.unpack(packed) for packed in ngrams["counts"]])
        sort_idx = np.argsort(keys)
        offsets = run_offsets(keys[sort_idx])
        totals = segment_sums(counts[sort_idx], offsets)
        above_min = totals > self._least_count
        yield {
            "part": [ngrams["part"][0].as_py()],
            "keys": [codec.pack_keys(keys[sort_idx[offsets[:-1][above_min]]])],
            "counts": [codec.pack(totals[above_min])],
        }

    def join(self, ngrams: pa.Table, count_table: pa.Table) -> Iterator[Columns]:
        """Replace each row's keys with their counts from the count table, preserving order."""
        codec = _Codec()
        sentinel = np.array([2**_KEY_BITS], np.int64)
        table_keys = np.concatenate(
            [*map(codec.unpack_keys, count_table["keys"]), sentinel]
        )
        totals = np.concatenate([*map(codec.unpack, count_table["counts"]), [0]])

        def lookup_counts(packed: pa.BinaryScalar) -> bytes:
            keys = codec.unpack_keys(packed)
            idx = np.searchsorted(table_keys, keys)
            return codec.pack(
                np.where(table_keys[idx] == keys, totals[idx], self._least_count)
            )

        yield {
            "part": ngrams["part"].combine_chunks(),
            "block": ngrams["block"].combine_chunks(),
            "counts": [lookup_counts(packed) for packed in ngrams["keys"]],
        }

    def sum_scores(self, block: pa.Table, joined: pa.Table) -> Iterator[Columns]:
        """Score each word from the joined counts and sum the log scores per document."""
        words = Words.of(block["text"], fold_case=True)
        joined = joined.sort_by("part")
        counts = self._counts(words, 1, joined)[1]
        is_unknown = counts == 0
        scores = (counts + 1) / (self._counts(words, 0, joined)[1] + 1)
        for size in range(2, self.order + 1):
            context_counts = np.roll(counts, 1)
            end_positions, counts = self._counts(words, size, joined)
            scores[end_positions] *= self.backoff
            is_observed = (counts > 0) & (context_counts >= counts)
            scores[is_observed] = counts[is_observed] / context_counts[is_observed]
        yield {
            "doc_id": block["doc_id"].combine_chunks(),
            "n_words": words.counts,
            "n_unknown": segment_sums(is_unknown, words.bounds),
            "log10_score": segment_sums(np.log10(scores), words.bounds),
        }

    @property
    def _least_count(self) -> int:
        return int(self.counts_own_text)

    def _keys(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last word position and hash key. A 0-gram ends at every word."""
        starts = words.window_starts(max(size, 1))
        keys = words.gram_hashes(size)[starts] % min(
            self.partitions << _KEY_BITS, 2**64 - 1
        )
        return starts + max(size - 1, 0), keys

    def _counts(
        self, words: Words, size: int, joined: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram end positions and the count of the n-gram ending at each word, or 0."""
        end_positions, keys = self._keys(words, size)
        counts = np.zeros(len(words), np.int64)
        codec = _Codec()
        if len(keys):
            rows = joined["counts"].filter(
                joined["part"].to_numpy() // self.partitions == size
            )
            sort_idx = np.argsort(keys, kind="stable")
            keys = keys[sort_idx]
            positions = end_positions[sort_idx]
            totals = np.concatenate([codec.unpack(packed) for packed in rows])
            totals = np.repeat(totals, np.diff(run_offsets(keys)))
            if self.counts_own_text:
                in_doc_counts = np.diff(run_offsets(keys, words.text_of[positions]))
                totals -= np.repeat(in_doc_counts, in_doc_counts)
            counts[positions] = totals
        return end_positions, counts


class _Codec:
    """Compresses integer arrays one byte plane at a time. Sorted keys are delta-encoded first."""

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        width = (int(values.max(initial=1)).bit_length() + 7) // 8
        stream = self._compressor.compressobj(width * len(values))
        packed = [bytes([width])]
        for byte_idx in range(width):
            packed.append(stream.compress((values >> 8 * byte_idx).astype(np.uint8)))
            packed.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*packed, stream.flush()])

    def unpack(self, packed: pa.BinaryScalar) -> np.ndarray:
        buffer = memoryview(packed.as_buffer())
        planes = np.frombuffer(self._decompressor.decompress(buffer[1:]), np.uint8)
        values = np.zeros((len(planes) // buffer[0], 8), np.uint8)
        for byte_idx, plane in enumerate(planes.reshape(buffer[0], len(values))):
            values[:, byte_idx] = plane
        return values.view("<i8").ravel()

    def pack_keys(self, keys: np.ndarray) -> bytes:
        return self.pack(np.diff(keys.astype(np.int64), prepend=0))

    def unpack_keys(self, packed: pa.BinaryScalar) -> np.ndarray:
        return np.cumsum(self.unpack(packed))
