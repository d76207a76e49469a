"""Stages that reference rows by block and position stay consistent after partial recomputation."""

import pytest

from tests.llm.corpus import generate_corpus_with_duplicates, documents
from tests.support import collect_sorted, measured
from wardlens.llm.backoff_scoring import score_documents
from wardlens.llm.packing import pack_documents
from wardlens.llm.substring_dedup import remove_repeated_passages
from wardlens.llm.tokens import Encoder


def packed(docs):
    return pack_documents(docs, Encoder.load(docs.sparkSession, None, end_id=0))


@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, score_documents, packed]
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, operator):
    sc = spark.sparkContext._jsc.sc()
    result = operator(documents(spark, generate_corpus_with_duplicates(3)))
    first_shuffle_id = sc.newShuffleId()
    expected = collect_sorted(result)
    tracker = sc.env().mapOutputTracker()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    for lost_ids in (shuffle_ids[:-1], shuffle_ids):
        for shuffle_id in lost_ids:
            tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        with measured(spark) as metrics:
            assert collect_sorted(result) == expected
        assert bool(metrics["shuffled"]) == bool(lost_ids)
