"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest

from tests.support import (
    claim,
    constant_model,
    measured,
    member,
    physical_plan,
    write_source,
)
from wardlens.functions.columns import literal, named_columns
from wardlens.operators.changes import get_latest_changes
from wardlens.operators.quarantine import check_claims
from wardlens.plans import dashboard, marts, quality, requests, scoring, synthetic
from wardlens.session import settings
from wardlens.sources.tables import read_table


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def columns_read(plan):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for scan in scans for name in re.findall(r"(\w+):", scan)}


def test_scans_prune_columns_and_push_down_filters(spark, tiny_tables):
    plan = physical_plan(dashboard.monthly_trend_series(spark, tiny_tables))
    assert columns_read(plan) == {"service_date", "paid_amount", "readmitted_30d"}
    plan = physical_plan(scoring.followup_opportunity(spark, tiny_tables))
    assert not columns_read(plan) & {
        "claim_id",
        "provider_name",
        "service_date",
        "gender",
    }
    assert "EqualTo(followup_within_7d,0)" in plan


def test_claims_are_aggregated_before_member_join(
    spark, tiny_tables, without_broadcast
):
    plan = physical_plan(marts.member_rollup(spark, tiny_tables))
    assert plan.index("SortMergeJoin") < plan.index("partial_sum")


@pytest.mark.parametrize("job", [marts.member_rollup, scoring.score_claims])
def test_member_joins_scan_claims_once(spark, sample_tables, without_broadcast, job):
    claim_count = read_table(spark, sample_tables, "claims").count()
    with measured(spark) as metrics:
        result_df = job(spark, sample_tables)
        result_count = result_df.toArrow().num_rows
    reread_count = 0 if job is marts.member_rollup else result_count
    assert claim_count < metrics["read"] - reread_count < 1.4 * claim_count


def test_claim_checks_shuffle_full_rows_once(spark, tiny_tables, without_broadcast):
    members_df, claims_df = (
        read_table(spark, tiny_tables, name) for name in ("members", "claims")
    )
    assert physical_plan(check_claims(claims_df, members_df)).count("Join") == 1


def test_claim_scoring_uses_aqe_skew_join_for_hot_member_id(
    spark, tmp_path, without_broadcast
):
    exprs = {name: literal(value) for name, value in claim().items()}
    exprs |= {
        "claim_id": "md5(string(id))",
        "member_id": "string(if(id % 3 = 0, 0, id % 900))",
    }
    spark.range(0, 90_000, 1, 8).select(*named_columns(**exprs)).write.parquet(
        f"{tmp_path}/claims.parquet"
    )
    source = write_source(tmp_path, members=[member(str(i)) for i in range(900)])
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        tables = scoring.read_feature_tables(spark, source)
        scores_df = scoring.claim_scores(*tables, constant_model(0.5))
        assert len(scores_df.collect()) == 90_000
        assert "skew=true" in physical_plan(scores_df)


def test_top_n_avoids_global_sort(spark, tiny_tables):
    plan = physical_plan(dashboard.best_providers(spark, tiny_tables))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_superseded_changes_are_dropped_before_shuffle(spark, tiny_tables):
    plan = physical_plan(
        get_latest_changes(read_table(spark, tiny_tables, "claim_feed"))
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_payload_is_scanned_once_without_shuffle(spark, tiny_tables):
    plan = physical_plan(
        requests.validate_requests(spark, tiny_tables).where("is_valid")
    )
    assert plan.count("regexp_replace") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        marts.mart_reconciliation,
        dashboard.executive_kpis,
        quality.readmission_flag_audit,
        scoring.threshold_sweep,
        scoring.explain_claim_scores,
        scoring.provider_risk_adjusted_readmissions,
        requests.request_feature_drift,
        synthetic.sample_members_with_replacement,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, tiny_tables, without_broadcast, job
):
    plan = physical_plan(job(spark, tiny_tables))
    assert not re.search("Cartesian|Broadcast|EvalPython|InArrow|InPandas", plan)
