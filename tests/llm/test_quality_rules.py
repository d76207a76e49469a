import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted, physical_plan
from wardlens.llm import jobs
from wardlens.llm.quality_rules import (
    fit_references,
    jensen_shannon,
    evaluate_quality,
    filter_by_quality,
)
from wardlens.operators.frames import create_small_df

SCHEMA = "doc_id long, text string, lang string"


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.fixture(scope="module")
def writers():
    return {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, letters="абвгдежзиклмнопрст"),
    }


@pytest.fixture(scope="module")
def clean_rows(writers):
    langs = ["aa", "bb"] * 100
    return [
        (doc_id, writers[lang].prose(50 + 2 * doc_id), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def references(spark, clean_rows):
    return fit_references(
        create_small_df(spark, [*clean_rows, (-1, "spam " * 9000, "aa")], SCHEMA)
    )


def test_references_include_all_documents_passing_base_rules(references, clean_rows):
    assert [reference.lang for reference in references] == ["bb", "aa"]
    for reference in references:
        text = " ".join(text for _, text, lang in clean_rows if lang == reference.lang)
        counts = Counter(word.encode() for word in split_words(text))
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:16]
        assert reference.words == pytest.approx(
            {w: counts[w] / counts.total() for w in top_words}
        )
        assert sum(reference.classes.values()) == pytest.approx(1)


def test_base_metrics_match_brute_force(spark, references):
    generator = TextGenerator(3, vocabulary=12)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\na b\n\n \n \na b \na b\r\n<#>",
        "a a a a",
        "a b c",
        "a b c",
    ]
    texts += [
        generator.prose(count).replace(". ", ".\n")
        for count in [*range(40, 140), 30_000]
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (3, texts[-3])]
    result = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), references
    )
    expected = sorted(
        ((doc_id, *reference_base_metrics(text)) for doc_id, text in rows), key=repr
    )
    assert collect_sorted(result.select(result.columns[:7])) == expected


def test_rejects_low_quality_text_with_reason_and_keeps_prose(
    spark, references, clean_rows, writers
):
    prose = writers["aa"].prose(300)
    unseen_lang_text = TextGenerator(9, letters="αβγδεζηθικλμ").prose(2000)
    cases = [
        (None, "aa", "too_short"),
        ("buy it now " * 40, "aa", "repetitive"),
        (prose.replace(" ", "$$$ "), "aa", "odd_characters"),
        (prose.upper(), "aa", "odd_characters"),
        (" ".join(str(7919 * number) for number in range(300)), None, "odd_characters"),
        (" ".join(writers["aa"].words[100:1500]), "aa", "odd_words"),
        (prose, "bb", None),
        (prose, None, None),
        (unseen_lang_text, "cc", None),
        *((text, lang, None) for _, text, lang in clean_rows),
    ]
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    results = evaluate_quality(docs, references).orderBy("doc_id").collect()
    assert [(row.reason, row.kept) for row in results] == [
        (reason, not reason) for *_, reason in cases
    ]
    filtered_df = filter_by_quality(docs, references)
    assert collect_sorted(filtered_df) == collect_sorted(docs.filter("doc_id >= 6"))
    assert "Exchange" not in physical_plan(filtered_df)


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[4, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_only_base_rules_apply_without_references(spark, writers):
    assert fit_references(documents(spark, [])) == []
    assert evaluate_quality(documents(spark, []), []).count() == 0
    docs = documents(spark, [(1, writers["aa"].prose(80)), (2, None)])
    result = evaluate_quality(docs, fit_references(docs)).select(
        "doc_id", "kept", "word_distance"
    )
    assert collect_sorted(result) == [(1, True, None), (2, False, None)]


def test_quality_job_matches_labels(spark, sample_tables):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    evaluated_df = jobs.quality_verdicts(spark, sample_tables).join(labels_df, "doc_id")
    evaluated_df = evaluated_df.filter("n_words >= 50")
    assert evaluated_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
