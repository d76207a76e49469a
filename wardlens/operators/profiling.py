"""Data profiling to locate quality issues and the providers they come from."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from wardlens.functions.columns import (
    violates_rule,
    violated_rules,
    named_columns,
    all_not_null,
    record,
)
from wardlens.operators.joins import lookup_join
from wardlens.operators.quarantine import (
    SINGLE_CLAIM_RULES,
    flag_enrolled,
    find_duplicate_ids,
)

# The checks for each violation category counted per provider. Orphan claims are counted separately.
_PROVIDER_QUALITY_CHECKS = {
    "missing_rows": ["no_missing_values"],
    "bad_amount_rows": ["financial_amount_logic"],
    "bad_date_rows": ["date_order_valid"],
    "bad_label_rows": ["readmitted_30d_binary"],
    "bad_code_rows": ["admission_type_valid", "diagnosis_group_valid"],
}


def find_orphan_claims(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claims whose member id is null or not found in `members`."""
    orphans = lookup_join(
        claims, members.select("member_id"), ["member_id"], "left_anti"
    )
    return orphans.selectExpr(*claims.columns)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct version count and differing columns per duplicate key."""
    duplicates = lookup_join(rows, find_duplicate_ids(rows, key), [key], "left_semi")
    versions = duplicates.groupBy(*rows.columns).agg(*named_columns(copies="count(*)"))
    consistency_rules = {
        name: f"count({name}) IN (0, count(*)) AND min({name}) <=> max({name})"
        for name in rows.columns
        if name != key
    }
    return versions.groupBy(*named_columns(id_value=key)).agg(
        *named_columns(
            row_count="sum(copies)",
            versions="count(*)",
            differing_columns=violated_rules(consistency_rules),
        )
    )


def profile_missing_values(rows: DataFrame) -> DataFrame:
    """Compute each column's null count, empty string count and null fraction in a single scan."""
    profiles = [
        record(
            column_name=f"'{field.name}'",
            row_count="count(*)",
            null_cells=f"count(*) - count({field.name})",
            empty_cells=(
                f"count_if({field.name} = '')"
                if field.dataType == StringType()
                else "0L"
            ),
        )
        for field in rows.schema
    ]
    return (
        rows.selectExpr(f"array({', '.join(profiles)}) AS profiles")
        .selectExpr("inline(profiles)")
        .selectExpr("*", "try_divide(null_cells, row_count) AS null_share")
    )


def provider_data_quality(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Summarize each provider id's name and specialty variants and invalid claims by category."""
    identity_columns = ["provider_name", "provider_specialty"]
    violations = {
        name: violates_rule(" AND ".join(SINGLE_CLAIM_RULES[check] for check in checks))
        for name, checks in _PROVIDER_QUALITY_CHECKS.items()
    }
    flagged = claims.select(
        "provider_id", *identity_columns, "member_id", *named_columns(**violations)
    )
    counts = {
        "missing_rows": "count_if(missing_rows)",
        "orphan_rows": "count_if(NOT enrolled)",
        **{name: f"count_if({name})" for name in violations},
        "bad_rows": f"count_if(NOT enrolled OR {' OR '.join(violations)})",
    }
    identity_stats = (
        flag_enrolled(flagged, members)
        .groupBy("provider_id", *identity_columns)
        .agg(*named_columns(uses="count(*)", **counts))
    )
    most_frequent = f"min(if({all_not_null(identity_columns)}, struct(-uses, {', '.join(identity_columns)}), NULL))"
    return identity_stats.groupBy("provider_id").agg(
        *named_columns(
            claim_rows="sum(uses)",
            identities=f"count_if({all_not_null(identity_columns)})",
            usual_name=f"{most_frequent}.provider_name",
            usual_specialty=f"{most_frequent}.provider_specialty",
            **{name: f"sum({name})" for name in counts},
        )
    )
