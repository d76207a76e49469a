"""Tests that exact ROC AUC is computed with bounded memory per task."""

import math

from tests.support import collect_sorted, physical_plan
from wardlens.model import evaluation
from wardlens.operators.frames import create_small_df
from wardlens.operators.ranking import RANGE_PARTITION, repartition_by_range_bucket
from wardlens.schema import LABEL


def test_skewed_score_from_single_partition_is_split_across_tasks(spark):
    scores_df = spark.range(0, 1_200_000, 1, 1).selectExpr("0.25D AS probability")
    sizes = dict(
        repartition_by_range_bucket(scores_df, "probability")
        .groupBy(RANGE_PARTITION)
        .count()
        .collect()
    )
    assert sum(sizes.values()) == 1_200_000
    assert max(sizes.values()) < 600_000


def test_segment_metrics_avoid_hash_aggregation_by_score(spark):
    rows = [("a", 0.2, 0), ("a", 0.7, 0), ("a", 0.7, 1), ("a", 0.9, 1), ("b", 0.5, 1)]
    rows += [(None, None, 0), (None, 0.1, 1), (None, math.nan, 0), (None, math.nan, 1)]
    scored_df = create_small_df(
        spark, rows * 50, f"segment string, probability double, {LABEL} int"
    )
    metrics_df = evaluation.classification_metrics(scored_df, ["segment"])
    plan_lines = physical_plan(metrics_df).splitlines()
    assert not [
        line for line in plan_lines if "Aggregate" in line and "probability" in line
    ]
    assert collect_sorted(
        metrics_df.select("segment", "true_positives", "false_positives", "roc_auc")
    ) == [
        ("a", 100, 50, 0.875),
        ("b", 50, 0, None),
        (None, 50, 50, 0.625),
    ]
