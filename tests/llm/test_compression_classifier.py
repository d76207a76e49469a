import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wardlens.llm import jobs
from wardlens.llm.compression_classifier import fit_classifier
from wardlens.operators.frames import create_small_df


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def rows():
    """Return (doc_id, text) rows in which every fourth text is deliberately corrupted."""
    generator = TextGenerator(4)
    texts = [generator.prose(generator.draw.randint(60, 500)) for _ in range(600)]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "%%% "),
        lambda text: text[:9] * 200,
    ]
    return [
        (doc_id, text if doc_id % 4 else corruptions[doc_id % 3](text))
        for doc_id, text in enumerate(texts)
    ]


def test_held_out_scores_are_accurate_and_calibrated(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    train_labels = labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )
    scores = (
        fit_classifier(docs, train_labels).score(docs).filter("doc_id >= 400").collect()
    )
    assert sum((row.score >= 0.5) == (row.doc_id % 4 > 0) for row in scores) >= 196
    assert sum(row.score for row in scores) == pytest.approx(150, abs=6)


def test_fit_ignores_partitioning_and_unusable_labels(spark, rows):
    valid_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    unusable_labels = [
        (None, 1),
        (200, None),
        (201, 7),
        (202, 0),
        (202, 1),
        (9999, 1),
        *valid_labels,
    ]
    expected = fit_classifier(documents(spark, rows), labels(spark, valid_labels))
    actual = fit_classifier(
        documents(spark, rows[::-1] * 2), labels(spark, valid_labels + unusable_labels)
    )
    assert expected == actual


@pytest.mark.parametrize(
    "known", [[], [(3, 1)], [(3, 0), (4, 1), (0, 1), (7, 0), (8, 0)]]
)
def test_scores_edge_case_texts_with_few_labels(spark, known):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "long " * 100_000)])
    classifier = fit_classifier(docs, labels(spark, known))
    scores = {row.doc_id: row.score for row in classifier.score(docs).collect()}
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and scores[0] == scores[1]
    assert all(0 <= score <= 1 and (known or score == 0.5) for score in scores.values())
    assert classifier.score(documents(spark, [])).count() == 0


def test_job_does_not_leak_held_out_labels(spark, sample_tables, tmp_path):
    true_labels = spark.read.parquet(f"{sample_tables}/labels.parquet")
    flipped_labels = true_labels.selectExpr(
        "doc_id", f"if({jobs.HOLDOUT_PREDICATE}, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels")
    result = jobs.quality_scores(spark, sample_tables)
    source = {
        "documents": f"{sample_tables}/documents.parquet",
        "labels": f"{tmp_path}/labels",
    }
    assert collect_sorted(result) == collect_sorted(jobs.quality_scores(spark, source))
    holdout_df = result.filter("held_out").join(true_labels, "doc_id")
    assert holdout_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.96
