"""Per-file ingestion receipts: row counts, quarantined line counts and failed checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.functions.columns import violates_rule, literal, named_columns, record
from wardlens.operators import deliveries
from wardlens.operators.frames import merge_summaries
from wardlens.operators.quarantine import flag_claim_keys, flag_duplicates
from wardlens.operators.validation import CHECKS, CLAIM_RULES, MEMBER_RULES
from wardlens.schema import CLAIMS, MEMBERS
from wardlens.sources.workspace import stage


def file_receipts(member_lines: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Return one receipt per file, checking uniqueness and foreign keys across the whole delivery."""
    members = _check_lines(member_lines, MEMBERS, MEMBER_RULES)
    claims = _check_lines(claim_lines, CLAIMS, CLAIM_RULES)
    members_checked = flag_duplicates(members, "member_id").selectExpr(
        "*", "member_id IS NULL OR repeated AS members_unique_member_id"
    )
    claims_checked = flag_claim_keys(claims, members).selectExpr(
        "*",
        "claim_id IS NULL OR repeated AS claims_unique_claim_id",
        "NOT enrolled AS claims_member_fk_integrity",
    )
    return _build_receipts("members", member_lines, members_checked).union(
        _build_receipts("claims", claim_lines, claims_checked)
    )


def _check_lines(
    lines: DataFrame, schema: StructType, rules: Mapping[str, str]
) -> DataFrame:
    """Return the ids and row-level violation flags of each data line, staged to avoid reparsing."""
    parsed = deliveries.parse_lines(deliveries.split_lines(lines, schema.names), schema)
    violations = {name: violates_rule(rule) for name, rule in rules.items()}
    id_cols = [name for name in ("claim_id", "member_id") if name in schema.names]
    flag_cols = named_columns(
        kept="reason IS NULL", no_missing_values="missing_cells > 0", **violations
    )
    return stage(parsed.select("file_name", *id_cols, *flag_cols))


def _build_receipts(table: str, lines: DataFrame, checked: DataFrame) -> DataFrame:
    checks = [name for name in CHECKS if name in checked.columns]
    count_exprs = {
        "data_rows": "count_if(kept)",
        "quarantined_lines": "count_if(NOT kept)",
        "bad_rows": f"count_if(kept AND ({' OR '.join(checks)}))",
    }
    file_counts = checked.groupBy("file_name").agg(
        *named_columns(
            **count_exprs, **{name: f"count_if(kept AND {name})" for name in checks}
        )
    )
    headers = lines.groupBy("file_name").agg(
        *named_columns(header_readable=f"count_if({deliveries.IS_VALID_HEADER}) > 0")
    )
    failures = ", ".join(record(name=literal(name), rows=name) for name in checks)
    return (
        merge_summaries(headers, file_counts, by=["file_name"])
        .fillna(0, list(count_exprs))
        .selectExpr("*", f"filter(array({failures}), one -> one.rows > 0) AS failed")
        .selectExpr(
            f"{literal(table)} AS table_name",
            "file_name",
            "header_readable",
            *count_exprs,
            "failed.name AS failed_checks",
            "failed.rows AS failed_rows",
            "if(header_readable AND quarantined_lines + bad_rows = 0, 'PASS', 'FAIL') AS status",
        )
    )
