import math
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    generate_corpus_with_duplicates,
    documents,
    connect_corpus_tables,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted, physical_plan
from wardlens.llm import jobs
from wardlens.llm.arrays import lengths_to_offsets
from wardlens.llm.fm_index import FMIndex
from wardlens.llm.jobs_sql import REPEATED_PASSAGES
from wardlens.llm.substring_dedup import remove_repeated_passages
from wardlens.llm.wavelet_tree import WaveletTree
from wardlens.session import settings


def brute_force_substring_dedup(rows, size):
    def get_ngrams(words):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    ranked_docs = [
        (math.inf if key is None else key, key, split_words(text)) for key, text in rows
    ]
    min_ranks = {}
    for rank, _, words in sorted(ranked_docs, key=lambda row: row[0], reverse=True):
        min_ranks.update(dict.fromkeys(get_ngrams(words), rank))
    results = []
    for rank, doc_id, words in ranked_docs:
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if min_ranks[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return sorted(results, key=repr)


def dense_ranks(values):
    return np.unique(values, return_inverse=True)[1]


@pytest.mark.parametrize("alphabet", [1, 2, 3, 200])
def test_wavelet_tree_queries_match_brute_force(alphabet):
    rng = np.random.default_rng(alphabet)
    sequence = dense_ranks(rng.zipf(1.5, 700) % alphabet)
    starts = rng.integers(0, 700, 300)
    ends = rng.integers(starts + 1, 701)
    symbols = rng.choice(sequence, 300)
    tree = WaveletTree(sequence)
    ranges = np.stack((starts, ends))
    assert tree.minimum(ranges).tolist() == [sequence[a:b].min() for a, b in ranges.T]
    assert tree.after_sorting(ranges, symbols).T.tolist() == [
        [
            (sequence < symbol).sum() + (sequence[:position] == symbol).sum()
            for position in bounds
        ]
        for bounds, symbol in zip(ranges.T, symbols)
    ]


def test_wavelet_tree_size_is_near_entropy_bound():
    sequence = dense_ranks(np.random.default_rng(0).zipf(1.5, 50_000))
    counts = np.bincount(sequence)
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    assert WaveletTree(sequence).bits < entropy + len(sequence)


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    letters = "abcd"[: rng.randint(1, 4)]
    depth = rng.randint(1, 9)
    texts = [
        "".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(seed + 1)
    ]
    ranks = dense_ranks([rng.randrange(8) for _ in texts])
    offsets = lengths_to_offsets([*map(len, texts)])
    symbols = dense_ranks(list("".join(texts)))
    expected = []
    for text, rank in zip(texts, ranks):
        earlier_text = " ".join(
            other for other, other_rank in zip(texts, ranks) if other_rank < rank
        )
        for start in range(len(text)):
            lengths = range(min(depth, len(text) - start) + 1)
            expected.append(
                max(
                    size
                    for size in lengths
                    if text[start : start + size] in earlier_text
                )
            )
    index = FMIndex(symbols, offsets, ranks, depth)
    assert index.matching_statistics(symbols, offsets, ranks).tolist() == expected


@pytest.mark.parametrize(
    "size, block_bytes", [(13, 2**22), (13, 8000), (1, 2**22), (50, 20_000)]
)
def test_substring_dedup_matches_brute_force(spark, size, block_bytes):
    rows = generate_corpus_with_duplicates(size, originals=120)
    rows += [
        rows[30],
        (rows[31][0], rows[32][1]),
        (None, rows[33][1]),
        (None, "lone " * 60),
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = collect_sorted(
            remove_repeated_passages(docs, size, block_bytes).drop("removed")
        )
    assert result == brute_force_substring_dedup(rows, size)


def test_ngrams_are_matched_against_original_text(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d e"),
        (3, "x b c d y c d e z"),
        (4, "p q r p q r"),
    ]
    result = remove_repeated_passages(documents(spark, rows), min_words=3).orderBy(
        "doc_id"
    )
    assert [
        (row.text, [tuple(span) for span in row.removed]) for row in result.collect()
    ] == [
        ("a b c", []),
        ("d e", [(0, 3)]),
        ("x y z", [(1, 4), (5, 8)]),
        ("p q r p q r", []),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_input_without_ngrams(spark, rows):
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted(result.drop("removed")) == brute_force_substring_dedup(
        rows, 13
    )


def test_job_matches_sql_and_shuffles_text_once(spark, sample_tables):
    result = jobs.repeated_passages(spark, sample_tables)
    assert_matches_sql(result, connect_corpus_tables(sample_tables), REPEATED_PASSAGES)
    assert physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1
