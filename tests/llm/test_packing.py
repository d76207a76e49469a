import math
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    generate_corpus_with_duplicates,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from wardlens.errors import InvalidSettingError
from wardlens.llm import jobs
from wardlens.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from wardlens.llm.packing_plan import best_fit_decreasing, plan_sequences
from wardlens.llm.tokens import Encoder


def sequence_count(plan):
    return sum(pattern.sequences for pattern in plan)


def reference_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids([text for _, text in rows], 0)
    ):
        ends = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_packed_sequences(pieces, capacity):
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(sequence)
        for _, sequence in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        ends = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return sequences


@settings(deadline=None, max_examples=300, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 5) | st.integers(0, 10**12)))
def test_plan_uses_every_piece_once(counts):
    used_counts = Counter()
    for pieces, num_sequences in plan_sequences(counts, 40):
        assert num_sequences > 0 and 0 < sum(pieces.elements()) <= 40
        used_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert used_counts == +Counter(counts)


def test_exact_fit_packing_beats_best_fit_decreasing():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sequence_count(plan_sequences(counts, 100)) == 900
    assert sequence_count(best_fit_decreasing(counts, 100)) == 1100


def test_plan_size_does_not_grow_with_corpus_size():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 300_000).astype(int) % 2048 + 1
    counts = {
        size: count * 100_003 + size
        for size, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 3 * 2048
    assert (
        sequence_count(plan)
        < 1.001 * sum(size * count for size, count in counts.items()) / 2048
    )


@pytest.mark.parametrize("capacity", [2048, 64])
def test_sequences_contain_every_token_once(spark, capacity):
    rows = [
        *generate_corpus_with_duplicates(9),
        (None, "no id"),
        (5, " a" * 63),
        (5, " a" * 63),
        (6, " a" * 64),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = tokenize_and_split(docs, Encoder.load(spark, None, 0), capacity)
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS rank", "2 AS row", "3 AS offset"), capacity
    )
    actual = packed.collect()
    assert Counter(piece[:5] for piece in actual) == Counter(
        reference_pieces(rows, capacity)
    )
    assembled = assemble_sequences(packed).orderBy("sequence_id").collect()
    assert [(row.sequence_id, row.ids) for row in assembled] == [
        (sequence_id, b"".join(piece.ids for piece in sequence))
        for sequence_id, sequence in enumerate(
            validate_packed_sequences(actual, capacity)
        )
    ]


def test_accepts_empty_table_and_rejects_oversized_pieces(spark):
    assert (
        pack_documents(documents(spark, []), Encoder.load(spark, None, 0)).count() == 0
    )
    with pytest.raises(InvalidSettingError):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_job_sequence_count_is_near_lower_bound(spark, sample_tables):
    rows = spark.read.parquet(f"{sample_tables}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    actual = jobs.packed_pieces(spark, sample_tables).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 2048)
    ]
    assert sorted(piece[:5] for piece in actual) == sorted(expected)
    min_sequences = math.ceil(sum(piece.length for piece in actual) / 2048)
    assert len(validate_packed_sequences(actual, 2048)) <= 1.01 * min_sequences
