"""Compute weighted logistic loss and its derivatives for multiple models in one pass over the data.

Rows are packed once into binary blocks. On each pass, every task aggregates its blocks for all
models, and the partial sums are combined by tree aggregation. Executor-side functions are nested
and use only NumPy and Arrow, so the executors don't need this package installed.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.model.newton import Derivatives

# Maximum terms in the dense Hessian block. A diagonal approximation is enough for rarer terms.
_PAIRED_TERMS = 128

# An Arrow batch holds up to 10,000 blocks. This block size keeps a batch to about 10 MB.
_ROWS_PER_BLOCK = 8

_ROWS_PER_PACK = 2**15
_ROWS_IN_CACHE = 2**14
_SUMS_PER_MERGE = 16
_SUMS_SCHEMA = "model bigint, sums binary"

Batches = Iterator[pa.RecordBatch]


class Candidate(NamedTuple):
    """A model's weights, its training segments, and the class weights for labels 0 and 1."""

    weights: np.ndarray
    segments: Collection[int]
    class_weights: tuple[float, float]


def pack(encoded_df: DataFrame, leading: int) -> DataFrame:
    """Pack rows into binary blocks, each holding a few rows of one segment as a matrix of doubles.

    Columns must be in this order: segment, label, the values of the `leading` terms, and the
    indices of the active indicator terms. Rows with identical indicators are sorted together.
    Each task packs fixed-size chunks, regardless of its partition or batch size.
    """

    def iter_chunks(batches: Batches) -> Iterator[pa.Table]:
        pending_batches = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            while len(table) > _ROWS_PER_PACK:
                yield table.slice(0, _ROWS_PER_PACK)
                table = table.slice(_ROWS_PER_PACK)
            pending_batches = table.to_batches()
        if pending_batches:
            yield pa.Table.from_batches(pending_batches)

    def pack_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            segments, *columns = (column.to_numpy() for column in chunk.columns)
            matrix = np.stack(columns, axis=1, dtype=float)
            order = np.lexsort(columns[leading + 1 :])
            for segment in np.unique(segments).tolist():
                rows = matrix[order[segments[order] == segment]]
                offsets = np.r_[
                    0 : rows.nbytes : _ROWS_PER_BLOCK * rows[0].nbytes, rows.nbytes
                ]
                buffers = [
                    None,
                    pa.py_buffer(offsets.astype(np.int32)),
                    pa.py_buffer(rows),
                ]
                blocks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
                keys, field_counts = (
                    np.full(len(blocks), value) for value in (segment, len(columns))
                )
                yield pa.record_batch(
                    {"segment": keys, "fields": field_counts, "block": blocks}
                )
        pa.default_memory_pool().release_unused()

    return encoded_df.mapInArrow(
        pack_partition, "segment bigint, fields bigint, block binary"
    )


def derivatives(
    blocks: DataFrame,
    partitions: int,
    leading: int,
    candidates: Mapping[int, Candidate],
) -> dict[int, Derivatives]:
    """Compute the unregularized loss, gradient and Hessian approximation for each candidate.

    `partitions` is the number of non-empty partitions; `leading` is the number of non-indicator terms.
    """
    models = {model_id: tuple(candidate) for model_id, candidate in candidates.items()}
    width = len(next(iter(candidates.values())).weights)
    hessian_size = min(width, _PAIRED_TERMS)
    padded_size = hessian_size + 1

    def accumulate_block(
        sums: np.ndarray,
        block: np.ndarray,
        run_starts: np.ndarray,
        weights: np.ndarray,
        class_weights: tuple,
    ) -> None:
        """Add a block's loss, gradient, Hessian diagonal and cross terms (once per pair) to `sums`.

        `run_starts` marks where each run of rows with identical indicators begins. Indicator sums
        are updated once per run rather than once per row.
        """
        label, values = block[0], block[1 : leading + 1]
        positions = block[leading + 1 :].take(run_starts, axis=1).astype(int)
        gradient, diagonal = sums[1 : 2 * width + 1].reshape(2, width)
        cross_terms = sums[2 * width + 1 :].reshape(padded_size, padded_size)
        sample_weight = np.where(label == 1, class_weights[1], class_weights[0])
        effects = np.repeat(
            weights[positions].sum(axis=0), np.diff(run_starts, append=len(label))
        )
        log_odds = weights[:leading] @ values + effects
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        prob = np.exp(log_odds - softplus)
        residual, variance = sample_weight * (prob - label), sample_weight * prob * (
            1 - prob
        )
        weighted_values = values * variance
        leading_hessian = weighted_values @ values.T
        sums[0] += sample_weight @ (softplus - label * log_odds)
        gradient[:leading] += values @ residual
        diagonal[:leading] += leading_hessian.diagonal()
        cross_terms[:leading, :leading] += np.triu(leading_hessian, 1)
        residual, variance, weighted_values = (
            np.add.reduceat(per_row, run_starts, axis=-1)
            for per_row in (residual, variance, weighted_values)
        )
        # Terms outside the dense Hessian block map to a padding row and column, discarded later.
        bin_indices = np.minimum(positions, hessian_size)
        for feature_index, (position, bins) in enumerate(zip(positions, bin_indices)):
            gradient += np.bincount(position, residual, width)
            diagonal += np.bincount(position, variance, width)
            cross_terms[:leading] += [
                np.bincount(bins, column, padded_size) for column in weighted_values
            ]
            for other_bins in bin_indices[feature_index + 1 :]:
                cross_terms += np.bincount(
                    bins * padded_size + other_bins, variance, padded_size**2
                ).reshape(padded_size, padded_size)

    def serialize_sums(totals: dict[int, np.ndarray]) -> Batches:
        for model_id, sums in totals.items():
            yield pa.record_batch({"model": [model_id], "sums": [sums.tobytes()]})

    def iter_matrices(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        """Decode consecutive blocks of the same segment into matrices with one column per input row."""
        for batch in filter(len, batches):
            segments = batch["segment"].to_numpy()
            packed = batch["block"].cast(pa.large_binary())
            _, offsets, data = packed.buffers()
            offsets = np.frombuffer(offsets, np.int64)[packed.offset :].tolist()
            boundaries = [0, *(np.flatnonzero(np.diff(segments)) + 1), len(batch)]
            for start, end in pairwise(boundaries):
                flat_values = np.frombuffer(data[offsets[start] : offsets[end]])
                rows = flat_values.reshape(-1, batch["fields"][0].as_py())
                for chunk in np.array_split(
                    rows, math.ceil(len(rows) / _ROWS_IN_CACHE)
                ):
                    yield int(segments[start]), chunk.T.copy()

    def aggregate_partition(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(1 + 2 * width + padded_size**2))
        for segment, block in iter_matrices(batches):
            run_starts = np.flatnonzero(
                np.diff(block[leading + 1 :], prepend=-1).any(axis=0)
            )
            for model_id, (weights, segments, class_weights) in models.items():
                if segment in segments:
                    accumulate_block(
                        totals[model_id], block, run_starts, weights, class_weights
                    )
        return serialize_sums(totals)

    def merge_sums(batches: Batches) -> dict[int, np.ndarray]:
        totals: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["model"]] = totals.get(row["model"], 0) + np.frombuffer(
                row["sums"]
            )
        return totals

    partial_sums_df = blocks.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
    while partitions > _SUMS_PER_MERGE:
        partitions = math.ceil(partitions / _SUMS_PER_MERGE)
        partial_sums_df = partial_sums_df.repartition(partitions).mapInArrow(
            lambda sums: serialize_sums(merge_sums(sums)), _SUMS_SCHEMA
        )
    totals = merge_sums(iter(partial_sums_df.toArrow().to_batches()))
    return {
        model_id: _unpack(sums, width, hessian_size)
        for model_id, sums in totals.items()
    }


def _unpack(sums: np.ndarray, width: int, hessian_size: int) -> Derivatives:
    gradient, diagonal = sums[1 : 2 * width + 1].reshape(2, width)
    cross_terms = sums[2 * width + 1 :].reshape(hessian_size + 1, -1)[
        :hessian_size, :hessian_size
    ]
    hessian = cross_terms + cross_terms.T + np.diag(diagonal[:hessian_size])
    return Derivatives(sums[0], gradient, hessian, diagonal[hessian_size:])
