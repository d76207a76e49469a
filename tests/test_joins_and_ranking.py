"""Tests that skew-aware joins and rankings match their standard equivalents."""

from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import collect_sorted, physical_plan
from wardlens.operators import joins, ranking, sieves
from wardlens.session import settings

SKEWED_KEY = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN 7 WHEN 3 THEN 7 ELSE id END"


@pytest.fixture
def uncoalesced(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_matches_plain_join(spark, without_broadcast, how, hot_side):
    skewed_df = spark.range(0, 18_000, 1, 5).selectExpr(
        f"{SKEWED_KEY} AS key", "id AS a"
    )
    small_df = spark.range(200).selectExpr("nullif(id DIV 2, 50) AS key", "id AS b")
    left_df, right_df = (
        (skewed_df, small_df) if hot_side == "left" else (small_df, skewed_df)
    )
    joined_df = joins.lookup_join(left_df, right_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        left_df.join(right_df, "key", how)
    )
    assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_spread_across_partitions(
    spark, without_broadcast, uncoalesced, hot_side
):
    skewed_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS key", "id"
    )
    small_df = spark.range(5000).toDF("key").distinct()
    left_df, right_df = (
        (skewed_df, small_df) if hot_side == "left" else (small_df, skewed_df)
    )
    assert (
        max_partition_fraction(
            joins.lookup_join(left_df, right_df, ["key"], "left").checkpoint()
        )
        < 0.16
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    facts_df = spark.range(10**6)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "Broadcast" in physical_plan(
            joins.lookup_join(facts_df, spark.range(100), ["id"])
        )
        filtered_df = spark.range(10**5).filter("id % 9999 = 0")
        assert "Broadcast" not in physical_plan(
            joins.lookup_join(facts_df, filtered_df, ["id"])
        )
        with_stats_df = joins.with_size_stats(filtered_df)
        assert "Broadcast" in physical_plan(
            joins.lookup_join(facts_df, with_stats_df, ["id"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_fact_table_prefilters_large_lookup_with_semi_join(spark, how):
    facts_df = spark.range(60).selectExpr(f"{SKEWED_KEY} AS key", "id AS a")
    lookup_df = spark.range(50_000).selectExpr("id DIV 2 AS key", "id AS b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how)
        assert "LeftSemi, BuildRight" in physical_plan(joined_df)
        assert collect_sorted(joined_df) == collect_sorted(
            facts_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("words, most_passed", [(2**19, 2010), (4, 100_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(sieves, "_WORDS", words)
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "id")
    candidates_df, unmatched_df = sieves.sift(df, df.filter("id % 50 = 0"), ["key"])
    assert candidates_df.filter("id % 50 = 0").count() == 2000
    assert 100_000 - unmatched_df.count() == candidates_df.count() <= most_passed


def test_next_occurrence_matches_brute_force(spark):
    df = spark.range(0, 9000, 1, 4).selectExpr(
        "id",
        "if(id % 3 = 0, 1, id % 700) AS key",
        "nullif(pmod(hash(id), 90), 3) AS began",
    )
    df = df.selectExpr("*", "nullif(coalesce(began, 0) + id % 4, 20) AS ended")
    actual = joins.with_next_occurrence(
        df, "key", of="began", after="ended", name="next"
    ).collect()
    starts_by_key = {}
    for row in df.filter("began IS NOT NULL").collect():
        starts_by_key.setdefault(row.key, set()).add(row.began)
    assert sorted(row.id for row in actual) == list(range(9000))
    for row in actual:
        later_starts = [
            day
            for day in starts_by_key[row.key]
            if row.ended is not None and day > row.ended
        ]
        assert row.next == min(later_starts, default=None)


def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 5, id % 40) AS size", "id")
    numbered_df, count = ranking.number_rows(df, [desc("size"), "id"], "place")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.size, row.id))
    assert sorted(numbered_df.collect()) == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]
    assert count == 5000
    assert max_partition_fraction(numbered_df) < 0.25


def test_running_totals_are_exact_across_partitions(spark, uncoalesced):
    df = spark.range(3000).selectExpr(
        "id", "cast(hash(id) / 100 AS DECIMAL(12, 2)) AS amount"
    )
    cumulative_df, grand_totals = ranking.running_totals(
        df, ["id"], place="1", so_far="amount"
    )
    actual = sorted(cumulative_df.collect())
    assert [row.so_far for row in actual] == list(
        accumulate(row.amount for row in actual)
    )
    assert [row.place for row in actual] == list(range(1, 3001))
    assert grand_totals == {"place": 3000, "so_far": Decimal(actual[-1].so_far)}


def test_source_partition_tiebreaker_prevents_sort_skew(spark, uncoalesced):
    duplicates_df = ranking.with_source_partition(
        spark.range(0, 8000, 1, 16).selectExpr("'same' AS key")
    )
    assert (
        max_partition_fraction(
            ranking.sort_for_write(
                duplicates_df, ["key", ranking.SOURCE_PARTITION]
            ).checkpoint()
        )
        < 0.3
    )
