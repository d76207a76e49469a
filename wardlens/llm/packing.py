"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Spark counts the pieces of each length, `packing_plan` turns those counts into packing patterns, and
a join assigns each piece to a slot by rank. A single plan covers the whole corpus, so no capacity
is wasted at partition boundaries.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardlens.errors import InvalidSettingError
from wardlens.functions.columns import named_columns
from wardlens.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from wardlens.llm.packing_plan import PackingPattern, plan_sequences
from wardlens.llm.tasks import Columns, map_slices, materialize, spread, select_texts
from wardlens.llm.tokens import Encoder
from wardlens.operators.frames import require_columns, create_small_df
from wardlens.session import shuffle_partitions

_RUNS_PER_TASK = 8

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, copies long, base long"


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize and split documents, then assign each piece a sequence and an offset."""
    return pack_pieces(tokenize_and_split(docs, encoder, capacity), capacity)


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each row and split it into pieces of `capacity` tokens. The first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian 32-bit token ids). A null or empty text yields one piece with only the end
    token. Each row is a separate document regardless of its id. Other columns are ignored.
    """
    if capacity < 1:
        raise InvalidSettingError("capacity must be at least 1")
    return map_slices(
        spread(select_texts(docs)),
        partial(_tokenize_and_split_batch, encoder, capacity),
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, leaving no gaps.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Ties are broken using `doc_id`
    and `piece`. Other columns are preserved, but any existing `sequence_id` or `offset` is replaced.
    """
    require_columns(pieces, ["doc_id", "piece", "length"])
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise InvalidSettingError(
            f"{counts[None]} pieces have no length from 1 to {capacity}"
        )
    rows = pieces.selectExpr("length", "struct(*) AS row")
    slots = create_small_df(
        pieces.sparkSession,
        _iter_slots(plan_sequences(counts, capacity)),
        _SLOTS_SCHEMA,
    )
    # Safe to broadcast: each length is exhausted in a few patterns, so capacity bounds the slots.
    return (
        _rank_by_length(rows, counts)
        .join(broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "base + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its `length`, `ids` and `pieces`."""
    sorted_parts = (
        "array_sort(collect_list(struct(offset, doc_id, piece, length, ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*named_columns(length="sum(length)", parts=sorted_parts))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids)) AS ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset)) AS pieces",
        )
    )


def _tokenize_and_split_batch(
    encoder: Encoder, capacity: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encoder.encode(batch["text"])
    full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
    row_idx = np.repeat(np.arange(len(batch)), full_pieces + 1)
    piece_idx = concat_ranges(0, full_pieces + 1)
    lengths = np.where(piece_idx == 0, remainder[row_idx] + 1, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "piece": piece_idx,
        "start": piece_offsets[:-1] - offsets[row_idx],
        "length": lengths,
        "ids": binary_array(token_ids, piece_offsets),
    }


def _rank_by_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a global one-based `rank` by length, salting frequent lengths to rank them in parallel.

    The number of salted groups is at most the number of distinct lengths plus a few per task.
    """
    spark = df.sparkSession
    target_size = max(
        sum(counts.values()) / (_RUNS_PER_TASK * shuffle_partitions(spark)), 1
    )
    salt_counts = [
        (length, math.ceil(count / target_size)) for length, count in counts.items()
    ]
    salted = df.join(
        broadcast(create_small_df(spark, salt_counts, "length long, salts int")),
        "length",
    )
    salted = salted.selectExpr(
        "length", "row", "pmod(hash(row.doc_id, row.piece), salts) AS salt"
    )
    groups = sorted(salted.groupBy("length", "salt").count().collect())
    offsets = accumulate((size for _, _, size in groups), initial=0)
    group_offsets = [
        (length, salt, offset) for (length, salt, _), offset in zip(groups, offsets)
    ]
    group_offsets = create_small_df(
        spark, group_offsets, "length long, salt int, before long"
    )
    local_rank = (
        "row_number() OVER (PARTITION BY length, salt ORDER BY row.doc_id, row.piece)"
    )
    return salted.join(broadcast(group_offsets), ["length", "salt"]).selectExpr(
        "length", "row", f"before + {local_rank} AS rank"
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range assigned to each length in each pattern. Ranks increase with length."""
    slots, first_sequence, rank = [], 0, 1
    for pieces, n_sequences in patterns:
        base_offset = 0
        for length, copies in pieces.items():
            slots.append((length, first_sequence, n_sequences, copies, base_offset))
            base_offset += length * copies
        first_sequence += n_sequences
    for length, first_sequence, n_sequences, copies, base_offset in sorted(slots):
        yield length, rank, rank + n_sequences * copies - 1, first_sequence, copies, base_offset
        rank += n_sequences * copies
