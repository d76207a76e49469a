"""Tests for mart publishing and the differences between marts and SQL reports."""

import csv
import io
from decimal import Decimal

import pytest

from tests.support import collect_sorted, claim, member, part_files, write_source
from wardlens.errors import MissingInput
from wardlens.operators.marts import MARTS, build_all_marts, member_rollup
from wardlens.plans import dashboard, marts, reports
from wardlens.sources.published_marts import publish_mart, publish_marts, read_marts
from wardlens.sources.tables import read_tables


def test_marts_and_reports_differ_in_rounding_and_null_handling(spark, tmp_path):
    claims = [
        claim("C1", paid_amount=Decimal("10.12")),
        claim(None, paid_amount=Decimal("10.13")),
        claim("C3", diagnosis_group=None),
        claim("C4", diagnosis_group="", paid_amount=None),
    ]
    source = write_source(tmp_path, claims=claims)
    assert marts.cost_drivers(spark, source).drop("total_allowed").collect() == [
        ("Oncology", 1, 20.25, 10.12, 0.0),
        ("", 1, 0.0, None, 0.0),
    ]
    assert reports.sql_cost_drivers(spark, source).collect() == [
        ("", 1, None, None, 0.0),
        (None, 1, 1200.0, 1200.0, 0.0),
        ("Oncology", 2, 20.25, 10.13, 0.0),
    ]


def test_excludes_providers_with_fewer_than_thirty_claims(spark, tmp_path):
    claims = [claim(provider_id="P29")] * 29 + [claim(provider_id="P30")] * 30
    source = write_source(tmp_path, claims=claims)
    for job in (marts.provider_performance, reports.sql_provider_scorecard):
        assert [row.provider_id for row in job(spark, source).collect()] == ["P30"]


def test_cohorts_weight_members_equally_and_exclude_orphan_claims(spark, tmp_path):
    claims = [claim("C1", "M1", readmitted_30d=1), *[claim("C2", "M2")] * 3]
    claims.append(claim("C3", "stranger", readmitted_30d=None))
    source = write_source(
        tmp_path, members=[member(f"M{n}") for n in (1, 2, 3)], claims=claims
    )
    assert marts.member_rollup(spark, source).select(
        "member_id", "age_band"
    ).collect() == [
        ("M1", "50-64"),
        ("M2", "50-64"),
        ("stranger", "Unknown"),
    ]
    expected_cohort = ("Gold", "Midwest", "50-64", "2-3", 2, 4800.0, 2400.0, 50.0)
    assert marts.cohort_analysis(spark, source).collect() == [expected_cohort]
    expected_kpis = (
        6000.0,
        5,
        50.0,
        "2025-03",
        5,
        6000.0,
        25.0,
        "$6,000",
        "5",
        "50.00%",
    )
    assert dashboard.executive_kpis(spark, source).collect() == [expected_kpis]


def test_mean_of_repeating_decimals_rounds_exact_half_up(spark, tmp_path):
    # Three members at 100/3 and 29 at 0 average exactly 3.125.
    members = [member(f"M{n}", chronic_conditions_count=None) for n in range(32)]
    claims = [
        claim("C", f"M{n}", readmitted_30d=int(n < 3 and stay == 0))
        for n in range(32)
        for stay in range(3)
    ]
    source = write_source(tmp_path, members=members, claims=claims)
    cohort = reports.sql_cohort_analysis(spark, source).first()
    assert (cohort.chronic_band, cohort.avg_readmission_rate_pct) == ("4+", 3.13)


def test_published_marts_preserve_values_and_order(
    spark, awkward_tables, tiny_tables, tmp_path
):
    publish_marts(*read_tables(spark, tiny_tables, "members", "claims"), str(tmp_path))
    members_df, claims_df = read_tables(spark, awkward_tables, "members", "claims")
    publish_marts(members_df, claims_df, str(tmp_path))
    built_marts = build_all_marts(claims_df, member_rollup(members_df, claims_df))
    published_marts = read_marts(spark, str(tmp_path))
    for mart in MARTS:
        expected_df = mart.arrange(built_marts[mart.name])
        assert collect_sorted(published_marts[mart.name]) == collect_sorted(expected_df)
        csv_rows = [
            csv_row
            for part in part_files(tmp_path / f"dashboard_{mart.name}")
            for csv_row in csv.DictReader(io.StringIO(part.read_text(encoding="utf-8")))
        ]
        assert list(csv_rows[0]) == mart.schema.names
        key = mart.schema.names[0]
        assert [csv_row[key] for csv_row in csv_rows] == [
            row[key] or "" for row in expected_df.collect()
        ]


def test_kpis_raise_when_mart_is_missing(spark, tiny_tables, tmp_path):
    members_df, claims_df = read_tables(spark, tiny_tables, "members", "claims")
    built_marts = build_all_marts(claims_df, member_rollup(members_df, claims_df))
    for mart in MARTS[:-1]:
        publish_mart(mart, built_marts[mart.name], str(tmp_path))
    with pytest.raises(MissingInput, match=": cohort_analysis"):
        dashboard.kpis_from_marts(spark, marts_folder=str(tmp_path))
