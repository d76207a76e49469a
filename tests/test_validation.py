"""Tests for data quality checks, the validation report and quarantining of invalid rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    collect_sorted,
    claim,
    create_table_df,
    member,
    read_json,
    write_source,
)
from wardlens.errors import DataValidationError
from wardlens.operators.validation import CHECKS, validate
from wardlens.plans import quality
from wardlens.sources.tables import read_table

MEMBER_FK_CHECK = "claims_member_fk_integrity"


@pytest.mark.parametrize(
    ("extra_member", "extra_claim", "expected"),
    [
        (member("M2", age=18), claim("C2", paid_amount=Decimal(1500)), {}),
        (member("", age=100), claim("", "", discharge_date=date(2025, 3, 4)), {}),
        (
            member(),
            claim(),
            {"members_unique_member_id": 1, "claims_unique_claim_id": 1},
        ),
        (
            member("M2", age=17),
            claim("C2", "m1"),
            {MEMBER_FK_CHECK: 1, "member_age_in_range": 1},
        ),
        (
            member(None, age=None),
            claim("C2", None),
            {
                "members_unique_member_id": 1,
                "no_missing_values": 3,
                MEMBER_FK_CHECK: 1,
                "member_age_in_range": 1,
            },
        ),
        (
            member("M2", age=101),
            claim(
                "C2", paid_amount=Decimal("1500.01"), discharge_date=date(2025, 3, 3)
            ),
            {
                "member_age_in_range": 1,
                "financial_amount_logic": 1,
                "date_order_valid": 1,
            },
        ),
        (
            member("M2"),
            claim(
                "C2",
                admission_type="emergency",
                diagnosis_group="Neurology",
                readmitted_30d=2,
            ),
            {
                "admission_type_valid": 1,
                "diagnosis_group_valid": 1,
                "readmitted_30d_binary": 1,
            },
        ),
    ],
)
def test_each_check_detects_expected_violations(
    spark, extra_member, extra_claim, expected
):
    members_df = create_table_df(spark, "members", [member(), extra_member])
    report = validate(
        members_df, create_table_df(spark, "claims", [claim(), extra_claim])
    )
    assert {
        name: count for name, count in report.violations.items() if count
    } == expected
    assert report.status == ("FAIL" if expected else "PASS")


def test_report_is_written_before_job_fails(spark, tmp_path):
    source = write_source(
        tmp_path, members=[member()], claims=[claim(), claim("C2", "nobody")]
    )
    with pytest.raises(DataValidationError, match=MEMBER_FK_CHECK):
        quality.validation_report(spark, source, str(tmp_path), fail_on_error=True)
    report = read_json(tmp_path / "validation_report.json")
    assert list(report) == ["generated_at_utc", "row_counts", "checks", "summary"]
    assert datetime.fromisoformat(report["generated_at_utc"]).utcoffset() == timedelta(
        0
    )
    assert report["row_counts"] == {"members": 1, "claims": 2}
    assert [check["name"] for check in report["checks"]] == list(CHECKS)
    assert [check["name"] for check in report["checks"] if not check["passed"]] == [
        MEMBER_FK_CHECK
    ]
    assert report["summary"] == {
        "status": "FAIL",
        "passed_checks": 9,
        "failed_checks": 1,
    }


def test_quarantine_accepts_only_valid_rows_without_data_loss(
    spark, awkward_tables, tmp_path
):
    members_result, claims_result = quality.quarantine_invalid_rows(
        spark, awkward_tables, str(tmp_path)
    )
    assert validate(members_result.accepted, claims_result.accepted).status == "PASS"
    for table, result in (("members", members_result), ("claims", claims_result)):
        combined_df = result.accepted.union(result.quarantined.drop("failed_checks"))
        assert collect_sorted(combined_df) == collect_sorted(
            read_table(spark, awkward_tables, table)
        )
