"""Tests that splits, folds and samples are exactly sized, random and reproducible."""

import math
from collections import Counter

import pytest

from tests.support import collect_sorted, create_table_df, member
from wardlens.operators import sampling
from wardlens.plans import synthetic, training
from wardlens.session import settings
from wardlens.sources.tables import read_tables


def make_labelled_df(spark, num_rows, num_positives):
    return spark.range(num_rows).selectExpr("id", f"int(id < {num_positives}) AS label")


def counts(df, *keys):
    return Counter(
        {tuple(row[:-1]): row[-1] for row in df.groupBy(*keys).count().collect()}
    )


@pytest.mark.parametrize(
    ("rows", "positives", "test_rows", "test_positives"),
    [
        (18_000, 4700, 3600, 940),
        (11, 4, 3, 1),
        (1, 1, 1, 1),
        (7, 0, 2, 0),
        (0, 0, 0, 0),
    ],
)
def test_split_sizes_are_exact(spark, rows, positives, test_rows, test_positives):
    split_df = sampling.stratified_split(
        make_labelled_df(spark, rows, positives), "label", seed=42
    )
    sizes = counts(split_df, "split_name", "label")
    assert (sizes["test", 0] + sizes["test", 1], sizes["test", 1]) == (
        test_rows,
        test_positives,
    )
    assert collect_sorted(split_df.drop("split_name")) == collect_sorted(
        make_labelled_df(spark, rows, positives)
    )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, 4000, 1000)
    baseline = collect_sorted(sampling.stratified_split(df, "label", seed=42))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        shuffled_df = df.repartition(5).sortWithinPartitions(df.id.desc())
        assert (
            collect_sorted(sampling.stratified_split(shuffled_df, "label", seed=42))
            == baseline
        )
    assert collect_sorted(sampling.stratified_split(df, "label", seed=43)) != baseline
    bucket_counts = Counter(
        row_id // 500 for row_id, _, split_name in baseline if split_name == "test"
    )
    assert all(
        abs(bucket_counts[n] - 100) < 5 * math.sqrt(500 * 0.16) for n in range(8)
    )


def test_large_duplicate_group_is_split_proportionally(spark):
    df = spark.range(330_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "int(id % 3 = 1) label"
    )
    split_df = sampling.stratified_split(df, "label", seed=42)
    sizes = counts(
        split_df.selectExpr("key = -1 AS copied", "split_name"), "copied", "split_name"
    )
    assert sizes[True, "test"] + sizes[False, "test"] == 66_000
    assert sizes[True, "test"] + sizes[True, "train"] == 110_000
    assert abs(sizes[True, "test"] - 22_000) < 5 * math.sqrt(110_000 * 0.16)


def test_split_job_preserves_all_labelled_rows(spark, awkward_tables):
    labelled_df = training.training_frame(spark, awkward_tables).filter(
        "readmitted_30d IN (0, 1)"
    )
    split_df = training.stratified_split(spark, awkward_tables)
    assert collect_sorted(split_df.drop("split_name")) == collect_sorted(labelled_df)
    assert split_df.filter("split_name = 'test'").count() == math.ceil(
        labelled_df.count() / 5
    )


@pytest.mark.parametrize(("rows", "positives"), [(5003, 1234), (9, 2)])
def test_fold_sizes_differ_by_at_most_one(spark, rows, positives):
    folds_df = sampling.stratified_folds(
        make_labelled_df(spark, rows, positives), "label", seed=42, folds=5
    )
    sizes = counts(folds_df, "label", "fold")
    assert sizes.total() == rows
    for label in (0, 1):
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_duplicate_and_null_rows_are_sampled_uniformly(spark):
    rows = [member("M1"), member("M1"), dict.fromkeys(member()), member("M2")]
    sample_df = sampling.sample_with_replacement(
        create_table_df(spark, "members", rows), 8000, seed=42
    )
    sample_counts = counts(sample_df, "member_id")
    for member_id, prob in (("M1", 0.5), (None, 0.25), ("M2", 0.25)):
        assert abs(sample_counts[member_id,] - 8000 * prob) < 5 * math.sqrt(
            8000 * prob * (1 - prob)
        )
    reordered_df = create_table_df(spark, "members", rows[::-1]).repartition(3)
    assert collect_sorted(
        sampling.sample_with_replacement(reordered_df, 8000, seed=42)
    ) == collect_sorted(sample_df)
    assert (
        sampling.sample_with_replacement(
            create_table_df(spark, "members", []), 5, seed=42
        ).count()
        == 0
    )


def test_samples_one_member_per_claim(spark, awkward_tables):
    members_df, claims_df = read_tables(spark, awkward_tables, "members", "claims")
    sampled_rows = sorted(
        synthetic.sample_members_with_replacement(spark, awkward_tables).collect()
    )
    assert [row.draw_no for row in sampled_rows] == list(
        range(1, claims_df.count() + 1)
    )
    assert {row[1:] for row in sampled_rows} <= set(collect_sorted(members_df))
