"""Test jobs on small inputs against expected results calculated by hand from their requirements."""

import math
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pytest import approx

from tests.support import (
    collect_sorted,
    make_change_record,
    claim,
    features,
    make_file_lines,
    member,
    make_request,
    write_source,
)
from wardlens.errors import DataValidationError
from wardlens.plans import (
    dashboard,
    deliveries,
    feed,
    marts,
    quality,
    reports,
    requests,
    scoring,
    spend,
)

# Each day of stay doubles the odds and a follow-up divides them by four.
# A two-day stay without a follow-up has odds of 4 to 1.
DOUBLING_MODEL = [
    {"term": "length_of_stay", "center": 0.0, "spread": 1.0, "weight": math.log(2)},
    {
        "term": "followup_within_7d",
        "center": 0.0,
        "spread": 1.0,
        "weight": -2 * math.log(2),
    },
]


@pytest.fixture
def source(tmp_path):
    return partial(write_source, tmp_path)


def paid(amount, claim_id="C", member_id="M1", **overrides):
    return claim(
        claim_id, member_id, paid_amount=amount and Decimal(str(amount)), **overrides
    )


def make_stay_with_odds(log2_odds, label=0, **overrides):
    """Build a claim for a stay with no follow-up and readmission odds of 2 ** log2_odds."""
    stay = {
        "length_of_stay": log2_odds,
        "followup_within_7d": 0,
        "readmitted_30d": label,
    }
    return claim(**{**stay, **overrides})


def january(day):
    return date(2025, 1, 1) + timedelta(day - 1)


def make_csv_file_lines(file_name, *rows):
    lines = [
        ",".join(map(str, row.values())) if isinstance(row, dict) else row
        for row in rows
    ]
    return make_file_lines(file_name, [",".join(rows[0]), *lines])


def test_care_episodes_preserve_claim_counts_and_paid_totals(spark, source):
    stays = [
        (january(1), january(10), 1),
        (january(2), january(3), 2),
        (january(10), january(12), 4),
        (january(42), date(2099, 12, 31), 8),
        (january(42), None, 16),
        (january(73), january(70), 32),
        (None, january(5), 64),
    ]
    claims = [
        paid(amount, service_date=start, discharge_date=end)
        for start, end, amount in stays
    ]
    assert collect_sorted(
        spend.care_episodes(spark, source(claims=[*claims, paid(128, "C", None)]))
    ) == [
        ("M1", 1, january(1), january(12), 3, 0, 7.0, 30, True),
        ("M1", 2, january(42), january(42), 2, 2, 24.0, 31, False),
        ("M1", 3, january(73), january(73), 1, 1, 32.0, None, False),
        ("M1", 4, None, None, 1, 1, 64.0, None, False),
    ]


def test_cost_per_member_month_counts_members_from_enrollment_date(spark, source):
    members = [member("M1"), member("M2", enrollment_date=date(2025, 3, 31))]
    members += [member("M1", plan_type="Silver", enrollment_date=date(2024, 1, 1))]
    claims = [paid(90), paid(10, None, "M2"), paid(7, service_date=january(1))]
    claims += [paid(500, "C", "M2", service_date=january(1))]
    assert collect_sorted(
        spend.cost_per_member_month(spark, source(members=members, claims=claims))
    ) == [
        ("Gold", "2025-01", 1, 1, 7.0, 7.0, 1000.0),
        ("Gold", "2025-03", 2, 1, 100.0, 50.0, 500.0),
    ]


def test_feed_preview_restates_both_months_when_service_date_changes(spark, source):
    claims = [
        paid(100, "C1"),
        paid(300, "C2"),
        paid(5, "C3", service_date=date(2025, 6, 1)),
    ]
    correction = make_change_record(
        2, 5, "correct", "C1", service_date=january(9), paid_amount=Decimal(80)
    )
    changes = [
        correction,
        make_change_record(3, 1, "void", "C1"),
        make_change_record(4, 1, "void", "unknown"),
    ]
    source_dir = source(claims=claims, claim_feed=changes)
    assert collect_sorted(feed.preview_feed_restatements(spark, source_dir)) == [
        ("2025-01", 0, 1, 0.0, 80.0, None),
        ("2025-03", 1, 0, 400.0, 300.0, -25.0),
    ]


def test_monthly_series_and_report_differ_in_null_handling_and_rounding(spark, source):
    claims = [
        paid(1, readmitted_30d=int(n == 0), length_of_stay=int(n < 4))
        for n in range(32)
    ]
    claims += [paid(None, None, service_date=january(5), readmitted_30d=None)]
    source_dir = source(claims=[*claims, paid(9, service_date=None)])
    assert dashboard.monthly_trend_series(spark, source_dir).collect() == [
        ("2025-01", 0.0, None),
        ("2025-03", 32.0, 3.12),
    ]
    assert reports.sql_monthly_trend(spark, source_dir).collect() == [
        (january(1), 1, 1, 2.0, None, None),
        (date(2025, 3, 1), 32, 1, 0.13, 3.13, 32.0),
        (None, 1, 1, 2.0, 0.0, 9.0),
    ]


def test_followup_impact_retains_and_sorts_null_and_invalid_flags(spark, source):
    flags = [(0, 1), (0, 0), (0, 0), (1, None), (2, 1), (None, 0)]
    claims = [
        claim(followup_within_7d=flag, readmitted_30d=label) for flag, label in flags
    ]
    assert reports.sql_followup_impact(spark, source(claims=claims)).collect() == [
        (None, 1, 0.0, 2.0),
        (2, 1, 100.0, 2.0),
        (1, 1, None, 2.0),
        (0, 3, 33.33, 2.0),
    ]


def test_top_cost_drivers_break_ties_by_code_point(spark, source):
    amounts = {None: 99, "z": 7, **dict.fromkeys("aBcDeFgHiJk", 5)}
    claims = [paid(amount, diagnosis_group=group) for group, amount in amounts.items()]
    assert dashboard.top_cost_drivers(spark, source(claims=claims)).collect() == [
        (rank, group, 1, amounts[group], 0.0, amounts[group])
        for rank, group in enumerate("zBDFHJaceg", start=1)
    ]


def test_provider_views_require_thirty_claims_and_rank_null_rates_last(spark, source):
    labels = {
        "P1": [None] * 30,
        "P2": [1] + [0] * 29,
        "P3": [1, 1] + [0] * 58,
        "P4": [0] * 29,
    }
    claims = [
        claim(provider_id=provider_id, readmitted_30d=y)
        for provider_id in labels
        for y in labels[provider_id]
    ]
    source_dir = source(claims=[*claims, claim(None, provider_id="P4")])
    clinic = ("Lakeside Clinic", "Hospitalist")
    assert collect_sorted(
        dashboard.provider_cost_vs_readmission(spark, source_dir)
    ) == [
        ("P1", *clinic, 30, 1200.0, None),
        ("P2", *clinic, 30, 1200.0, 3.33),
        ("P3", *clinic, 60, 1200.0, 3.33),
    ]
    assert dashboard.best_providers(spark, source_dir).collect() == [
        (1, "P2", *clinic, 30, 1200.0, 2.0, 3.33, 100.0),
        (2, "P3", *clinic, 60, 1200.0, 2.0, 3.33, 100.0),
        (3, "P1", *clinic, 30, 1200.0, 2.0, None, 100.0),
    ]


def test_cohort_views_weight_cohorts_equally_and_preserve_null_rates(spark, source):
    members = [member("A"), member("B"), member("C"), member("D", region="West")]
    members += [
        member("E", plan_type="gold"),
        member("F", chronic_conditions_count=None),
    ]
    labels = {"A": 1, "B": 0, "C": 0, "D": 1, "E": 1, "F": None, "orphan": 1}
    claims = [
        paid(10, "C", member_id, readmitted_30d=label)
        for member_id, label in labels.items()
    ]
    source_dir = source(members=members, claims=claims)
    assert collect_sorted(dashboard.cohort_matrix(spark, source_dir)) == [
        ("Gold", "2-3", approx(66.665), 4),
        ("Gold", "Unknown", None, 1),
        ("gold", "2-3", 100.0, 1),
    ]
    assert collect_sorted(dashboard.cohort_heatmap(spark, source_dir)) == [
        ("2-3", None, None, 66.66, None),
        ("Unknown", None, None, None, None),
    ]
    assert dashboard.highest_risk_cohorts(spark, source_dir).collect() == [
        (1, "Gold", "West", "50-64", "2-3", 1, 10.0, 10.0, 100.0),
        (2, "gold", "Midwest", "50-64", "2-3", 1, 10.0, 10.0, 100.0),
        (3, "Gold", "Midwest", "50-64", "2-3", 3, 30.0, 10.0, 33.33),
        (4, "Gold", "Midwest", "50-64", "Unknown", 1, 10.0, 10.0, None),
    ]


def test_orphan_claims_match_ids_exactly_and_preserve_duplicates(spark, source):
    claims = [
        claim("C", member_id) for member_id in ("M1", "", "m1", "m1", "M1 ", None)
    ]
    source_dir = source(members=[member("M1"), member(""), member(None)], claims=claims)
    orphans_df = quality.orphan_claims(spark, source_dir).select("member_id")
    assert collect_sorted(orphans_df) == [("M1 ",), ("m1",), ("m1",), (None,)]


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicting_rows(
    spark, source
):
    claims = [
        claim("C1"),
        claim("C1"),
        paid(None, "C1", "M2"),
        claim("C2"),
        *[claim(None)] * 2,
    ]
    assert collect_sorted(
        quality.duplicate_keys(spark, source(members=[member()] * 2, claims=claims))
    ) == [
        ("claims", "C1", 3, 2, ["member_id", "paid_amount"]),
        ("members", "M1", 2, 1, []),
    ]


def test_missing_value_profile_counts_nulls_and_empty_strings_separately(spark, source):
    members = [member(region=region) for region in (None, "", " ", "West")]
    profile_df = quality.missing_value_profile(
        spark, source(members=members, claims=[])
    )
    assert profile_df.count() == 25
    assert collect_sorted(
        profile_df.filter("column_name IN ('region', 'age', 'claim_id')")
    ) == [
        ("claims", "claim_id", 0, 0, 0, None),
        ("members", "age", 4, 0, 0, 0.0),
        ("members", "region", 4, 1, 1, 0.25),
    ]


def test_provider_data_quality_counts_violations_by_type(spark, source):
    claims = [
        claim(),
        paid(None),
        claim("C", "M9", provider_name="Bay", admission_type="urgent"),
    ]
    claims += [claim(provider_name="Bay", discharge_date=january(1), readmitted_30d=2)]
    source_dir = source(
        members=[member()] * 2, claims=[*claims, claim(provider_id=None)]
    )
    assert collect_sorted(quality.provider_data_quality(spark, source_dir)) == [
        ("P1", 4, 2, "Bay", "Hospitalist", 1, 1, 1, 1, 1, 1, 3),
        (None, 1, 1, "Lakeside Clinic", "Hospitalist", 1, 0, 0, 0, 0, 0, 1),
    ]


def test_reconciliation_reports_omitted_and_double_counted_claims_per_mart(
    spark, source
):
    claims = [paid(1), paid(10, None, "M9"), paid(100, "C", None, diagnosis_group=None)]
    assert collect_sorted(
        marts.mart_reconciliation(spark, source(members=[member()] * 2, claims=claims))
    ) == [
        ("cohort_analysis", 3, None, None, 111.0, 2.0, -109.0, False),
        ("cost_drivers", 3, 1, -2, 111.0, 11.0, -100.0, False),
        ("member_rollup", 3, 2, -1, 111.0, 12.0, -99.0, False),
        ("provider_performance", 3, 0, -3, 111.0, None, None, False),
        ("utilization_monthly", 3, 2, -1, 111.0, 111.0, 0.0, False),
    ]


@pytest.fixture
def delivery(source):
    """Write one member file and two claim files with deliberately malformed cells and lines."""
    member_lines = make_csv_file_lines(
        "m.csv", member("M1"), member("M2", age="old", gender="x" * 21), 'M3,"'
    )
    claim_lines_a = make_csv_file_lines(
        "a.csv", claim("C1", readmitted_30d=1), claim("C2", paid_amount="NA")
    )
    claim_lines_b = make_csv_file_lines(
        "b.csv", claim("C1", "M9"), claim("C3", "M2", service_date="2025-02-30")
    )
    return source(
        member_files=member_lines,
        claim_files=claim_lines_a + claim_lines_b,
        risk_model=DOUBLING_MODEL,
    )


def test_unparseable_cell_fails_validation_but_is_not_counted_as_missing(
    spark, delivery
):
    report = (
        deliveries.validate_csv_files(spark, delivery).orderBy("check_no").collect()
    )
    assert [row.violations for row in report] == [0, 1, 1, 1, 1, 1, 1, 0, 0, 0]
    assert {row[4:] for row in report} == {("FAIL", 2, 4, 1)}


def test_schema_violations_are_counted_per_constraint(spark, delivery):
    constraints_df = deliveries.schema_constraints(spark, delivery)
    assert constraints_df.count() == 53
    assert collect_sorted(constraints_df.filter("NOT passed").drop("passed")) == [
        ("claims", "claim_id", "primary_key", 1),
        ("claims", "member_id", "foreign_key", 1),
        ("claims", "paid_amount", "not_null", 1),
        ("claims", "service_date", "data_type", 1),
        ("members", "age", "data_type", 1),
        ("members", "gender", "max_length", 1),
    ]


def test_builds_cohort_mart_from_csv_files(spark, delivery):
    assert deliveries.csv_files_to_marts(spark, delivery).collect() == [
        ("Gold", "Midwest", "50-64", "2-3", 1, 1200.0, 1200.0, 50.0),
        ("Gold", "Midwest", "Unknown", "2-3", 1, 1200.0, 1200.0, 0.0),
    ]


def test_file_receipts_are_written_before_raising_validation_error(spark, delivery):
    receipts_df = deliveries.csv_file_receipts(spark, delivery)
    assert collect_sorted(receipts_df.drop("failed_checks")) == [
        ("claims", "a.csv", True, 2, 0, 2, [1, 1, 1], "FAIL"),
        ("claims", "b.csv", True, 2, 0, 2, [1, 1, 1], "FAIL"),
        ("members", "m.csv", True, 2, 1, 1, [1], "FAIL"),
    ]
    raw_dir = Path(delivery, "raw")
    for table in ("member_files", "claim_files"):
        (raw_dir / f"{table}.csv").mkdir(parents=True)
        for line in sorted(spark.read.parquet(f"{delivery}/{table}.parquet").collect()):
            with open(raw_dir / f"{table}.csv" / line.file_name, "a") as file:
                print(line.line_text, file=file)
    with pytest.raises(
        DataValidationError, match="claims_unique_claim_id, no_missing_values"
    ):
        deliveries.csv_file_receipts(
            spark, str(raw_dir), report_path=f"{raw_dir}/out", fail_on_error=True
        )
    assert collect_sorted(
        spark.read.json(f"{raw_dir}/out", receipts_df.schema)
    ) == collect_sorted(receipts_df)


def test_unscored_claims_list_missing_features(spark, delivery):
    scores_df = deliveries.release_and_score_delivery(spark, delivery).drop(
        "member_file_name"
    )
    member_features = [
        "age",
        "chronic_conditions_count",
        "risk_score_baseline",
        "plan_type",
    ]
    assert collect_sorted(scores_df) == [
        ("a.csv", 2, "C1", "M1", 2, [], 0.5, "medium", "1.0.0"),
        ("a.csv", 3, "C2", "M1", 2, ["paid_amount"], None, None, None),
        ("b.csv", 2, "C1", "M9", None, member_features, None, None, None),
        ("b.csv", 3, "C3", "M2", 3, ["age"], None, None, None),
    ]


def test_claims_without_coverage_report_nearest_covered_dates(spark, source):
    periods = [
        {"member_id": "M1", "cover_start": january(start), "cover_end": january(end)}
        for start, end in [(5, 12), (6, 7), (20, 25), (16, 14)]
    ]
    claims = [
        claim(f"{day:02d}", service_date=january(day)) for day in (4, 5, 12, 15, 26)
    ]
    claims += [claim("x", "M2"), claim("y", service_date=None)]
    uncovered_df = quality.claims_without_coverage(
        spark, source(member_coverage=periods, claims=claims)
    )
    assert collect_sorted(
        uncovered_df.drop("member_id", "service_date", "paid_amount")
    ) == [
        ("04", None, january(5), "before_cover"),
        ("15", january(12), january(20), "in_gap"),
        ("26", january(25), None, "after_cover"),
        ("x", None, None, "never_covered"),
        ("y", None, None, "not_checkable"),
    ]


def test_single_mismatched_or_missing_cell_widens_inferred_type(spark, source):
    lines = make_file_lines(
        "m", ['a,"b,c",d,e,f', "1,1,1,9223372036854775808,1", "-2,2.0,x,1"]
    )
    source_dir = source(member_files=lines, claim_files=make_file_lines("c", ["a"]))
    assert collect_sorted(
        deliveries.infer_csv_schema(spark, source_dir).drop("table_name")
    ) == [
        ("c", 1, "a", "string", 0, 0),
        ("m", 1, "a", "bigint", 2, 0),
        ("m", 2, "b,c", "double", 2, 0),
        ("m", 3, "d", "string", 2, 0),
        ("m", 4, "e", "double", 2, 0),
        ("m", 5, "f", "double", 2, 1),
    ]


def test_procedure_cost_shares_are_relative_to_diagnosis_total(spark, source):
    claims = [
        paid(1),
        paid(31, procedure_group="Surgery"),
        paid(68, procedure_group=None),
    ]
    claims += [paid(None, diagnosis_group="Cardiology")]
    assert collect_sorted(
        spend.procedure_cost_drivers(spark, source(claims=claims))
    ) == [
        ("Cardiology", "Imaging", 1, 1500.0, 0.0, None, 0.0, None),
        ("Oncology", "Imaging", 1, 1500.0, 1.0, 1.0, 0.0, 3.12),
        ("Oncology", "Surgery", 1, 1500.0, 31.0, 31.0, 0.0, 96.88),
    ]


def test_spend_growth_compares_calendar_months_not_adjacent_rows(spark, source):
    amounts = [
        (2024, 3, 40),
        (2025, 1, -5),
        (2025, 2, 80),
        (2025, 3, 70),
        (2025, 3, 30),
    ]
    claims = [
        paid(amount, service_date=date(year, month, 9))
        for year, month, amount in amounts
    ]
    growth_df = spend.spend_growth_by_diagnosis(spark, source(claims=claims))
    assert collect_sorted(growth_df.drop("diagnosis_group")) == [
        ("2024-03", 1, 40.0, None, None, None),
        ("2025-01", 1, -5.0, None, None, None),
        ("2025-02", 1, 80.0, None, None, None),
        ("2025-03", 2, 100.0, 25.0, 150.0, 100.0),
    ]


def test_high_cost_members_rounds_up_top_one_percent_count(spark, source):
    amounts = {
        "b": 51,
        "B": 51,
        None: 999,
        **{f"M{i}": 1 for i in range(98)},
        "a": None,
    }
    claims = [paid(amount, "C", member_id) for member_id, amount in amounts.items()]
    assert collect_sorted(spend.high_cost_members(spark, source(claims=claims))) == [
        (1, "B", 1, 51.0, 0.255),
        (2, "b", 1, 51.0, 0.51),
    ]


@pytest.fixture
def scored_stays(source):
    """Write stays with predicted probabilities of 0.8, 0.8, 0.5 and 0.2 for M1, and 0.2 for M2."""
    claims = [
        make_stay_with_odds(2, 1),
        make_stay_with_odds(2, 0),
        make_stay_with_odds(0, 1),
        make_stay_with_odds(-2, 0),
    ]
    claims += [make_stay_with_odds(-2, 0, member_id="M2")]
    members = [member("M1"), member("M2", gender=None, age=70)]
    return source(members=members, claims=claims, risk_model=DOUBLING_MODEL)


def test_equal_scores_share_a_decile(spark, scored_stays):
    assert collect_sorted(scoring.risk_decile_lift(spark, scored_stays)) == [
        approx((1, 2, 1, 0.8, 0.5, 1.25, 0.5)),
        approx((5, 1, 1, 0.5, 1.0, 2.5, 1.0)),
        approx((7, 2, 0, 0.2, 0.0, 0.0, 1.0)),
    ]


def test_null_segment_with_single_class_has_null_roc_auc(spark, scored_stays):
    segments_df = scoring.model_quality_by_segment(spark, scored_stays)
    assert collect_sorted(segments_df.filter("dimension IN ('gender', 'region')")) == [
        ("gender", "F", 4, 0.5, 0.75, approx(2 / 3), 1.0, 0.625),
        ("gender", None, 1, 0.0, 0.0, 0.0, 0.0, None),
        ("region", "Midwest", 5, 0.4, 0.6, approx(2 / 3), 1.0, 0.75),
    ]


def test_risk_mix_counts_claims_members_and_spend(spark, scored_stays):
    assert collect_sorted(scoring.cohort_risk_mix(spark, scored_stays)) == [
        ("Gold", "Midwest", "50-64", "2-3", 4, 1, 1, 2, 1, 1, approx(0.575), 2400.0),
        ("Gold", "Midwest", "65+", "2-3", 1, 1, 0, 0, 1, 0, approx(0.2), 0.0),
    ]


def test_followup_opportunity_divides_readmission_odds_by_four(spark, scored_stays):
    mean_risk_with_followup = (0.5 + 0.5 + 0.2 + 2 / 17) / 5
    assert collect_sorted(scoring.followup_opportunity(spark, scored_stays)) == [
        ("Oncology", "Urgent", 5, approx(0.5), approx(mean_risk_with_followup), 2, 0)
    ]


def test_followup_worklist_uses_only_latest_stay_per_member(spark, source):
    claims = [
        make_stay_with_odds(5, member_id="A", service_date=january(1)),
        make_stay_with_odds(0, member_id="A"),
    ]
    claims += [
        make_stay_with_odds(2, member_id="B", claim_id=claim_id)
        for claim_id in ("C9", "C10", "C10")
    ]
    claims += [
        make_stay_with_odds(1, member_id="B", claim_id="C0"),
        make_stay_with_odds(3, member_id="C"),
    ]
    claims += [make_stay_with_odds(9, member_id="D", followup_within_7d=1)]
    source_dir = source(
        members=[*map(member, "ABBCD")], claims=claims, risk_model=DOUBLING_MODEL
    )
    assert collect_sorted(scoring.followup_worklist(spark, source_dir)) == [
        (1, "C", "C1", date(2025, 3, 4), 0.8889),
        (2, "B", "C10", date(2025, 3, 4), 0.8),
    ]


def test_expected_readmissions_calibration_includes_low_volume_providers(spark, source):
    claims = [
        make_stay_with_odds(2, int(n < 6), provider_id="sicker") for n in range(30)
    ]
    claims += [
        make_stay_with_odds(-2, int(n < 6), provider_id="healthier") for n in range(30)
    ]
    claims += [
        make_stay_with_odds(0, int(n < 8), provider_id="small") for n in range(20)
    ]
    source_dir = source(members=[member()], claims=claims, risk_model=DOUBLING_MODEL)
    assert collect_sorted(
        scoring.provider_risk_adjusted_readmissions(spark, source_dir)
    ) == [
        ("healthier", 30, 6, approx(3), approx(2), approx(50)),
        ("sicker", 30, 6, approx(12), approx(0.5), approx(12.5)),
    ]


def test_feature_drift_deduplicates_redelivered_requests(spark, source):
    claims = [claim(length_of_stay=days, admission_type="Emergency") for days in (2, 6)]
    request_log = [
        make_request(days, features(length_of_stay=days)) for days in (1, 3, 5, 6)
    ]
    source_dir = source(
        members=[member()], claims=claims, score_requests=[*request_log, request_log[0]]
    )
    drift_df = requests.request_feature_drift(spark, source_dir)
    assert collect_sorted(
        drift_df.filter("feature IN ('length_of_stay', 'admission_type', 'plan_type')")
    ) == [
        (date(2026, 1, 1), "admission_type", 4, approx(0)),
        (date(2026, 1, 1), "length_of_stay", 4, approx(0.25 * math.log(3))),
        (date(2026, 1, 1), "plan_type", 4, approx(2 * 0.9999 * math.log(10_000))),
    ]
