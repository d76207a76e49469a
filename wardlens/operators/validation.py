"""Ten data-quality checks for members and claims, and the resulting validation report."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from wardlens.functions.columns import violates_rule, named_columns, null_count, is_in
from wardlens.operators.frames import merge_summaries, union
from wardlens.schema import CATEGORIES, CLAIMS, MEMBERS

# All checks in report order, each with a description of its violations.
CHECKS = {
    "members_unique_member_id": "members rows without an id of their own",
    "claims_unique_claim_id": "claims rows without an id of their own",
    "no_missing_values": "missing cells in members and claims",
    "claims_member_fk_integrity": "claims whose member is not enrolled",
    "member_age_in_range": "members not aged 18 to 100",
    "financial_amount_logic": "claims not paid between 0 and the allowed amount",
    "date_order_valid": "claims not discharged on or after their service date",
    "admission_type_valid": "claims without a regular admission type",
    "diagnosis_group_valid": "claims without a regular diagnosis group",
    "readmitted_30d_binary": "claims whose readmission label is neither 0 nor 1",
}

# Row-level validation rules. A null fails every rule that references it.
MEMBER_RULES = {"member_age_in_range": "age BETWEEN 18 AND 100"}
CLAIM_RULES = {
    "financial_amount_logic": "paid_amount BETWEEN 0 AND allowed_amount",
    "date_order_valid": "discharge_date >= service_date",
    "admission_type_valid": is_in("admission_type", CATEGORIES["admission_type"]),
    "diagnosis_group_valid": is_in("diagnosis_group", CATEGORIES["diagnosis_group"]),
    "readmitted_30d_binary": "readmitted_30d IN (0, 1)",
}


@dataclass(frozen=True)
class ValidationReport:
    """Row counts for both tables and violation counts per check, in report order."""

    member_rows: int
    claim_rows: int
    violations: Mapping[str, int]

    @property
    def failed_checks(self) -> list[str]:
        """The names of the checks that have violations."""
        return [name for name, count in self.violations.items() if count]

    @property
    def status(self) -> str:
        """FAIL if any check has violations, otherwise PASS."""
        return "FAIL" if self.failed_checks else "PASS"

    def as_document(self) -> dict[str, Any]:
        """Return the report as a dict matching its JSON file format."""
        failed_count = len(self.failed_checks)
        return {
            "row_counts": {"members": self.member_rows, "claims": self.claim_rows},
            "checks": [
                {
                    "name": name,
                    "passed": count == 0,
                    "details": f"Found {count} {CHECKS[name]}.",
                }
                for name, count in self.violations.items()
            ],
            "summary": {
                "status": self.status,
                "passed_checks": len(self.violations) - failed_count,
                "failed_checks": failed_count,
            },
        }


def validate(members: DataFrame, claims: DataFrame) -> ValidationReport:
    """Run all ten checks in one Spark query. Empty tables pass."""
    return build_validation_report(
        validate_member_rows(members), validate_claim_rows(claims)
    )


def validate_member_rows(
    members: DataFrame, missing_cells: str | None = None
) -> DataFrame:
    """Return each member's id, missing value count (nulls by default) and rule violation flags."""
    violations = {name: violates_rule(rule) for name, rule in MEMBER_RULES.items()}
    missing_cells = missing_cells or null_count(MEMBERS.names)
    return members.select(
        "member_id", *named_columns(missing_cells=missing_cells, **violations)
    )


def validate_claim_rows(
    claims: DataFrame, missing_cells: str | None = None
) -> DataFrame:
    """Return each claim's ids, missing value count (nulls by default) and rule violation flags."""
    violations = {name: violates_rule(rule) for name, rule in CLAIM_RULES.items()}
    missing_cells = missing_cells or null_count(CLAIMS.names)
    return claims.select(
        "claim_id",
        "member_id",
        *named_columns(missing_cells=missing_cells, **violations),
    )


def build_validation_report(members: DataFrame, claims: DataFrame) -> ValidationReport:
    """Aggregate the row-level validation results for members and claims into a report."""
    summary = merge_summaries(
        _aggregate_violations(members, "member", MEMBER_RULES),
        _aggregate_violations(claims, "claim", CLAIM_RULES),
        *key_counts(members, claims),
    ).first()
    violations = {
        **summary.asDict(),
        "members_unique_member_id": summary.member_rows - summary.distinct_members,
        "claims_unique_claim_id": summary.claim_rows - summary.distinct_claims,
        "no_missing_values": summary.member_gaps + summary.claim_gaps,
        "claims_member_fk_integrity": summary.claims_of_nobody
        + summary.claims_of_strangers,
    }
    return ValidationReport(
        summary.member_rows,
        summary.claim_rows,
        {name: violations[name] for name in CHECKS},
    )


def _aggregate_violations(
    row_results: DataFrame, prefix: str, rules: Mapping[str, str]
) -> DataFrame:
    return row_results.selectExpr(
        f"count(*) AS {prefix}_rows",
        f"coalesce(sum(missing_cells), 0) AS {prefix}_gaps",
        *(f"count_if({name}) AS {name}" for name in rules),
    )


def key_counts(members: DataFrame, claims: DataFrame) -> list[DataFrame]:
    """Return single-row summaries counting distinct ids and claims with a null or unknown member id.

    Member ids from both tables are counted in one aggregation. This avoids a join, and partial
    aggregation reduces a hot key to one row per task.
    """
    member_ids = union(
        [
            members.selectExpr("member_id", "true AS enrolled"),
            claims.selectExpr("member_id", "false AS enrolled"),
        ]
    )
    member_counts = member_ids.groupBy("member_id").agg(
        *named_columns(listings="count_if(enrolled)", claims="count_if(NOT enrolled)")
    )
    member_key_aggs = named_columns(
        distinct_members="count_if(member_id IS NOT NULL AND listings > 0)",
        claims_of_nobody="coalesce(sum(if(member_id IS NULL, claims, 0)), 0)",
        claims_of_strangers="coalesce(sum(if(member_id IS NULL OR listings > 0, 0, claims)), 0)",
    )
    return [
        member_counts.agg(*member_key_aggs),
        claims.selectExpr("count(DISTINCT claim_id) AS distinct_claims"),
    ]
