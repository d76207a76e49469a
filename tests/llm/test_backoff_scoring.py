import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    generate_corpus_with_duplicates,
    documents,
    ascii_lower,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, physical_plan
from wardlens.llm import jobs
from wardlens.llm.backoff_scoring import score_documents


def ngram_counts(texts, order):
    return Counter(
        tuple(words[end - size : end])
        for words in (split_words(ascii_lower(text)) for text in texts)
        for end in range(1, len(words) + 1)
        for size in range(min(order, end) + 1)
    )


def brute_force_score(text, order, counts, excluded_counts):
    def count(ngram):
        return counts[ngram] - excluded_counts[ngram]

    def score(ngram):
        if len(ngram) == 1:
            return (count(ngram) + 1) / (count(()) + 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = split_words(ascii_lower(text))
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    num_unknown = sum(not count((word,)) for word in words)
    return (
        len(words),
        num_unknown,
        round(sum(math.log10(score(ngram)) for ngram in ngrams) + 0.0, 5),
    )


def collect_rounded_scores(result):
    return sorted(
        ((*row[:3], round(row.log10_score, 5)) for row in result.collect()), key=repr
    )


@pytest.mark.parametrize("order, block_bytes", [(3, 2**23), (1, 2**23), (5, 15_000)])
def test_leave_one_out_scores_match_brute_force(spark, order, block_bytes):
    rows = generate_corpus_with_duplicates(order)
    rows += [rows[30], (None, rows[31][1])]
    counts = ngram_counts((text for _, text in rows), order)
    expected = [
        (doc_id, *brute_force_score(text, order, counts, ngram_counts([text], order)))
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = score_documents(docs, order=order, block_bytes=block_bytes)
    assert collect_rounded_scores(result) == sorted(expected, key=repr)


@pytest.mark.parametrize("training_rows", [0, 100])
def test_scores_with_training_table_match_brute_force(spark, training_rows):
    rows = generate_corpus_with_duplicates(2)
    counts = ngram_counts((text for _, text in rows[:training_rows]), 3)
    expected = [
        (doc_id, *brute_force_score(text, 3, counts, Counter()))
        for doc_id, text in rows[80:]
    ]
    result = score_documents(
        documents(spark, rows[80:]), documents(spark, rows[:training_rows])
    )
    assert collect_rounded_scores(result) == sorted(expected, key=repr)


def test_backoff_matches_hand_computed_values(spark):
    docs = documents(spark, [(1, "A b c x"), (2, None)])
    result = score_documents(docs, training=documents(spark, [(9, "a b d b c")]))
    first, second = collect_dicts(result.orderBy("doc_id"))
    likelihood = 2 / 6 * 1 * (0.4 * 1 / 2) * (0.4 * 0.4 * 1 / 6)
    assert (first["n_unknown"], first["perplexity"]) == (
        1,
        pytest.approx(likelihood**-0.25),
    )
    assert (second["n_words"], second["log10_score"], second["perplexity"]) == (
        0,
        0,
        None,
    )


def test_empty_table(spark):
    assert score_documents(documents(spark, [])).count() == 0


def test_job_scans_documents_once(spark, sample_tables):
    result = jobs.backoff_scores(spark, sample_tables)
    assert (
        len(result.collect())
        == spark.read.parquet(f"{sample_tables}/documents.parquet").count()
    )
    assert physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1
