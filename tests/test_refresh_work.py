"""Tests that a refresh avoids unnecessary shuffles."""

from tests.support import collect_sorted, measured
from wardlens.operators.quarantine import flag_claim_keys
from wardlens.operators.sampling import stratified_split
from wardlens.session import settings
from wardlens.sources.workspace import stage


def test_distinct_split_skips_duplicate_detection_and_matches_default(spark):
    df = spark.range(0, 30_000, 1, 2).selectExpr("id", "int(id % 3 = 0) AS label")
    with measured(spark) as metrics:
        split_rows = collect_sorted(
            stratified_split(df, "label", seed=42, distinct=True)
        )
    assert metrics["shuffled"] < 10_000
    assert split_rows == collect_sorted(stratified_split(df, "label", seed=42))


def test_key_checks_shuffle_each_id_once_when_members_exceed_broadcast_threshold(spark):
    members_df = stage(
        spark.range(0, 5000, 1, 1).selectExpr("md5(string(id)) AS member_id")
    )
    id_exprs = (
        "md5(string(greatest(id, 1))) AS claim_id",
        "md5(string(id % 5001)) AS member_id",
    )
    claims_df = stage(spark.range(0, 50_010, 1, 1).selectExpr(*id_exprs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}), measured(
        spark
    ) as metrics:
        counts = collect_sorted(
            flag_claim_keys(claims_df, members_df)
            .groupBy("repeated", "enrolled")
            .count()
        )
    assert counts == [(False, False, 10), (False, True, 49_998), (True, True, 2)]
    assert metrics["shuffled"] < 65_000
