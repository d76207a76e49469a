"""Exact substring deduplication across documents, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so text is sharded by content.
The anchor (minimizer) of a word window is the minimum hash of its shorter n-grams. Identical
windows have the same anchor and are routed to the same shard, so no duplicate can be missed:

1. Each block of documents emits its distinct anchors.
2. Anchors shared by multiple documents are assigned a shard. Adjacent anchors tend to get the same
   shard, which keeps passages long. Hot anchors are partitioned per window instead, to avoid skew.
3. Each block deduplicates the passages around shared anchors and sends them to their shards.
4. Each shard indexes its passages, queries the index with them, and emits the long matches.
5. Each block removes the matched spans from its documents.

Hashes are only used for routing. Matching compares the words themselves and is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.errors import InvalidSettingError
from wardlens.llm.arrays import (
    as_bytes,
    binary_array,
    byte_view,
    coverage_mask,
    list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from wardlens.llm.fm_index import FMIndex
from wardlens.llm.tasks import (
    Blocks,
    Columns,
    group_by_partition_id,
    apply_to_cogroups,
    apply_to_groups,
    apply_to_group_batches,
)
from wardlens.llm.words import Words

# An anchor is a bucket id followed by a 32-bit tag. Anchors are shuffled as packed records.
_OCCURRENCE_DTYPE = np.dtype(
    [("tag", "<u4"), ("home", "<u4"), ("windows", "u1"), ("shared", "?")]
)
_ROUTE_DTYPE = np.dtype([("tag", "<u4"), ("shard", "<i4")])
_SHARD_PER_WINDOW = -1

_HOT_WINDOWS = 255
_HOME_WORDS = 512
_PASSAGE_WINDOWS = 96
_PASSAGE_BATCH_SIZE = 100_000
_NO_ID = np.iinfo(np.int64).max

_RECORDS_SCHEMA = "bucket int, block int, records binary"
_PASSAGES_SCHEMA = (
    "shard int, block int, doc_id long, words binary, length long, starts array<long>"
)
_MATCHES_SCHEMA = "block int, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text binary, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Spans are matched against the original
    input, not the deduplicated text. Returns one row per input row: `doc_id`, `n_words`,
    `n_removed`, `text` (the remaining words, joined by single spaces) and `removed` (zero-based
    word ranges, end exclusive).

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are kept. Null ids sort last. Other columns are ignored. Each task holds about `block_bytes` of
    text, or one document if that is larger.
    """
    if min_words < 1:
        raise InvalidSettingError("min_words must be at least 1")
    blocks = Blocks.of(docs, block_bytes)
    search = _DuplicateSearch(min_words, blocks.count)
    occurrences = apply_to_groups(blocks.groups, search.list_anchors, _RECORDS_SCHEMA)
    routes = apply_to_groups(
        group_by_partition_id(occurrences, "bucket"),
        search.route_anchors,
        _RECORDS_SCHEMA,
    )
    passages = apply_to_cogroups(
        blocks.groups,
        group_by_partition_id(routes, "block"),
        search.passages,
        _PASSAGES_SCHEMA,
    )
    matches = apply_to_group_batches(
        group_by_partition_id(passages, "shard"), search.match_shard, _MATCHES_SCHEMA
    )
    result = apply_to_cogroups(
        blocks.groups,
        group_by_partition_id(matches, "block"),
        _remove_matched_spans,
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class _DuplicateSearch:
    """Stages of the duplicate search. The number of anchor buckets equals the number of shards."""

    min_words: int
    shards: int

    def list_anchors(self, block: pa.Table) -> Iterator[Columns]:
        """Emit one occurrence record per distinct anchor in the block."""
        block = Blocks.in_order(block)
        words = Words.of(block["text"])
        block_id = block["block"][0].as_py()
        anchors, starts, window_counts = self._anchor_runs(words)
        order = np.argsort(anchors)
        anchors, starts, doc_idx = (
            anchors[order],
            starts[order],
            words.text_of[starts[order]],
        )
        chunk_starts = starts - (starts - words.bounds[doc_idx]) % _HOME_WORDS
        run_starts = run_offsets(anchors)[:-1]
        records = np.empty(len(run_starts), _OCCURRENCE_DTYPE)
        records["tag"] = anchors[run_starts]
        records["home"] = np.minimum.reduceat(
            splitmix64(chunk_starts + (block_id << 32)) >> 32, run_starts
        )
        records["windows"] = np.minimum(
            np.add.reduceat(window_counts[order], run_starts), _HOT_WINDOWS
        )
        records["shared"] = np.minimum.reduceat(
            doc_idx, run_starts
        ) < np.maximum.reduceat(doc_idx, run_starts)
        buckets = anchors[run_starts] >> 32
        yield _pack_records(buckets, np.full(len(run_starts), block_id), records)

    def route_anchors(self, bucket: pa.Table) -> Iterator[Columns]:
        """Emit each block's shard assignments for anchors that occur in multiple documents."""
        occurrences, buckets, blocks = _unpack_records(bucket, _OCCURRENCE_DTYPE)
        _, anchor_idx, block_counts = np.unique(
            occurrences["tag"], return_inverse=True, return_counts=True
        )
        locality_hashes = np.full(len(block_counts), 2**32 - 1, np.uint32)
        np.minimum.at(
            locality_hashes, anchor_idx, np.ascontiguousarray(occurrences["home"])
        )
        is_hot = np.bincount(anchor_idx, occurrences["windows"]) >= _HOT_WINDOWS
        shards = np.where(
            is_hot, _SHARD_PER_WINDOW, locality_hashes.astype(np.int64) % self.shards
        )
        is_shared = occurrences["shared"] | (block_counts[anchor_idx] > 1)
        routes = np.empty(is_shared.sum(), _ROUTE_DTYPE)
        routes["tag"], routes["shard"] = (
            occurrences["tag"][is_shared],
            shards[anchor_idx[is_shared]],
        )
        yield _pack_records(buckets[is_shared], blocks[is_shared], routes)

    def passages(self, block: pa.Table, routes: pa.Table) -> Iterator[Columns]:
        """Emit the passages around shared anchors. Known duplicates are shuffled without text."""
        if not len(routes):
            return
        block = Blocks.in_order(block)
        words = Words.of(block["text"])
        block_id = block["block"][0].as_py()
        shards, starts, lengths = self._passage_ranges(words, routes)
        doc_ids = block["doc_id"].fill_null(_NO_ID).to_numpy()[words.text_of[starts]]
        is_duplicate = np.zeros(len(starts), bool)
        for batch_start in range(0, len(starts), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            texts = words.phrases(
                concat_ranges(starts[batch], lengths[batch]),
                lengths_to_offsets(lengths[batch]),
            )
            codes = texts.dictionary_encode().indices.to_numpy()
            is_duplicate[batch] = _has_earlier_copy(codes, doc_ids[batch])
            candidate_idx = np.flatnonzero(~is_duplicate[batch])
            candidate_idx = candidate_idx[
                np.argsort(codes[candidate_idx], kind="stable")
            ]
            group_offsets = run_offsets(codes[candidate_idx])
            distinct_idx = batch_start + candidate_idx[group_offsets[:-1]]
            yield {
                "shard": shards[distinct_idx],
                "block": np.full(len(distinct_idx), block_id),
                "doc_id": doc_ids[distinct_idx],
                "words": texts.take(distinct_idx - batch_start),
                "length": lengths[distinct_idx],
                "starts": list_array(
                    starts[batch_start + candidate_idx], group_offsets
                ),
            }
        starts, ends = _find_runs(
            coverage_mask(
                starts[is_duplicate], (starts + lengths)[is_duplicate], len(words)
            )
        )
        yield {
            "shard": np.full(len(starts), block_id),
            "block": np.full(len(starts), block_id),
            "doc_id": pa.nulls(len(starts)),
            "words": pa.nulls(len(starts)),
            "length": ends - starts,
            "starts": list_array(starts, np.arange(len(starts) + 1)),
        }

    def match_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Emit the duplicate spans in a shard.

        Exact copies are emitted as they arrive, so only distinct passages are buffered.
        """
        buffered = []
        for batch in batches:
            yield _full_passage_ranges(batch.filter(batch["words"].is_null()))
            batch = pa.concat_batches(
                [*buffered, batch.filter(batch["words"].is_valid())]
            )
            codes = batch["words"].dictionary_encode().indices.to_numpy()
            is_duplicate = _has_earlier_copy(codes, batch["doc_id"].to_numpy())
            yield _full_passage_ranges(batch.filter(is_duplicate))
            buffered = [batch.filter(~is_duplicate)]
        yield from (self._search(passages) for passages in buffered if len(passages))

    def _search(self, passages: pa.RecordBatch) -> Columns:
        words = Words.of(passages["words"])
        symbols = words.to_arrow().dictionary_encode().indices.to_numpy()
        doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1]
        index = FMIndex(symbols, words.bounds, doc_ranks, self.min_words)
        match_lengths = index.matching_statistics(symbols, words.bounds, doc_ranks)
        starts, ends = _find_runs(match_lengths >= self.min_words, words.text_of)
        passage_idx = words.text_of[starts]
        passage_starts = words.bounds[passage_idx]
        return _to_block_ranges(
            passages,
            passage_idx,
            starts - passage_starts,
            ends - passage_starts + self.min_words - 1,
        )

    def _anchor_runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, word offset and window count of each run of same-anchor windows."""
        ngram_size = math.ceil(0.6 * self.min_words)
        ngram_hashes = words.gram_hashes(ngram_size)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, self.min_words - ngram_size + 1):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        starts = words.window_starts(self.min_words)
        anchors = (min_hashes[starts] % (self.shards << 32)).astype(np.int64)
        runs = run_offsets(anchors, words.text_of[starts])
        return anchors[runs[:-1]], starts[runs[:-1]], np.diff(runs)

    def _passage_ranges(
        self, words: Words, routes: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard, word offset and word count of each run of same-shard windows."""
        routes, buckets, _ = _unpack_records(routes.sort_by("bucket"), _ROUTE_DTYPE)
        routed_anchors = (buckets << 32) | routes["tag"]
        anchors, starts, window_counts = self._anchor_runs(words)
        route_idx = np.minimum(
            np.searchsorted(routed_anchors, anchors), len(routed_anchors) - 1
        )
        is_shared = routed_anchors[route_idx] == anchors
        starts = concat_ranges(starts[is_shared], window_counts[is_shared])
        shards = np.repeat(
            routes["shard"][route_idx[is_shared]], window_counts[is_shared]
        )
        is_hot = shards == _SHARD_PER_WINDOW
        shards[is_hot] = words.gram_hashes(self.min_words)[starts[is_hot]] % self.shards
        island_ids = starts - np.arange(len(starts))
        runs = run_offsets(
            shards, island_ids, words.text_of[starts], np.where(is_hot, starts, -1)
        )
        first_idx = np.flatnonzero(
            concat_ranges(0, np.diff(runs)) % _PASSAGE_WINDOWS == 0
        )
        return (
            shards[first_idx],
            starts[first_idx],
            np.diff(first_idx, append=len(starts)) + self.min_words - 1,
        )


def _remove_matched_spans(block: pa.Table, matches: pa.Table) -> Iterator[Columns]:
    block = Blocks.in_order(block)
    words = Words.of(block["text"])
    is_removed = coverage_mask(
        matches["start"].to_numpy(), matches["end"].to_numpy(), len(words)
    )
    n_removed = segment_sums(is_removed, words.bounds)
    deduped_texts = words.phrases(
        np.flatnonzero(~is_removed), lengths_to_offsets(words.counts - n_removed)
    )
    starts, ends = _find_runs(is_removed, words.text_of)
    doc_starts = words.bounds[words.text_of[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    yield {
        "doc_id": block["doc_id"].combine_chunks(),
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": [text[:-1] for text in deduped_texts.to_pylist()],
        "removed": list_array(spans, np.searchsorted(starts, words.bounds)),
    }


def _pack_records(
    buckets: np.ndarray, blocks: np.ndarray, records: np.ndarray
) -> Columns:
    """Pack consecutive records with the same bucket and block into one row."""
    runs = run_offsets(buckets, blocks)
    packed = binary_array(records.view(np.uint8), runs * records.itemsize)
    return {"bucket": buckets[runs[:-1]], "block": blocks[runs[:-1]], "records": packed}


def _unpack_records(
    table: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack all rows into records, with the bucket and block id of each record."""
    data, offsets = byte_view(as_bytes(table["records"]))
    counts = np.diff(offsets) // dtype.itemsize
    buckets = np.repeat(table["bucket"].to_numpy().astype(np.int64), counts)
    return data.view(dtype), buckets, np.repeat(table["block"].to_numpy(), counts)


def _has_earlier_copy(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(codes), _NO_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


def _find_runs(
    mask: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True values, split where a key changes."""
    runs = run_offsets(mask, *group_keys)
    is_true_run = mask[runs[:-1]]
    return runs[:-1][is_true_run], runs[1:][is_true_run]


def _full_passage_ranges(passages: pa.RecordBatch) -> Columns:
    lengths = passages["length"].to_numpy()
    return _to_block_ranges(
        passages, np.arange(len(passages)), np.zeros_like(lengths), lengths
    )


def _to_block_ranges(
    passages: pa.RecordBatch,
    passage_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Convert passage-relative word ranges to block-relative ranges, one per passage occurrence."""
    occurrences = passages["starts"].take(passage_idx)
    match_idx = occurrences.value_parent_indices().to_numpy()
    passage_starts = occurrences.flatten().to_numpy()
    blocks = passages["block"].to_numpy()[passage_idx[match_idx]]
    return {
        "block": blocks,
        "start": passage_starts + starts[match_idx],
        "end": passage_starts + ends[match_idx],
    }
