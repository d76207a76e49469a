"""Validate database-style integrity constraints on members and claims in Spark."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.functions.columns import literal, named_columns, all_not_null, record
from wardlens.functions.csv_text import parse_as
from wardlens.operators.frames import merge_summaries
from wardlens.operators.quarantine import flag_claim_keys, flag_duplicates
from wardlens.operators.validation import key_counts
from wardlens.schema import CLAIMS, MAX_LENGTHS, MEMBERS, PRIMARY_KEYS, TABLES
from wardlens.sources.workspace import checkpoint

LOADED = "loaded"


def _too_long(column: str) -> str:
    return f"length({column}) > {MAX_LENGTHS[column]}"


def _cell_constraints(schema: StructType) -> Iterator[tuple[str, str, str]]:
    """Yield (column, constraint, violation condition) tuples for validating raw string values."""
    for field in schema:
        column = field.name
        yield column, "not_null", f"{column} IS NULL"
        if column in MAX_LENGTHS:
            yield column, "max_length", _too_long(column)
        else:
            parsed_expr = parse_as(column, field.dataType)
            yield column, "data_type", f"{column} IS NOT NULL AND {parsed_expr} IS NULL"


def count_violations(raw_members_df: DataFrame, raw_claims_df: DataFrame) -> DataFrame:
    """Count the violating rows in a delivery per table, column and constraint.

    Inputs have raw string columns, with nulls for missing values. Constraints are counted
    independently.
    """
    violation_exprs = {}
    flagged_dfs = []
    summary_dfs = []
    for table, raw_df in (("members", raw_members_df), ("claims", raw_claims_df)):
        flag_exprs = {}
        for column, constraint, condition in _cell_constraints(TABLES[table]):
            flag = violation_exprs[table, column, constraint] = (
                f"{table}_{column}_{constraint}"
            )
            flag_exprs[flag] = condition
        violation_exprs[table, PRIMARY_KEYS[table], "primary_key"] = (
            f"{table} - distinct_{table}"
        )
        # Several aggregations use these flags, so checkpoint them to avoid reparsing the input.
        flagged_df = checkpoint(
            raw_df.select(
                *{PRIMARY_KEYS[table], "member_id"}, *named_columns(**flag_exprs)
            )
        )
        count_exprs = {flag: f"count_if({flag})" for flag in flag_exprs}
        flagged_dfs.append(flagged_df)
        summary_dfs.append(
            flagged_df.agg(*named_columns(**{table: "count(*)"}, **count_exprs))
        )
    violation_exprs["claims", "member_id", "foreign_key"] = "claims_of_strangers"

    struct_exprs = ", ".join(
        record(
            table_name=literal(table),
            column_name=literal(column),
            constraint_name=literal(constraint),
            violations=count_expr,
        )
        for (table, column, constraint), count_expr in violation_exprs.items()
    )
    return (
        merge_summaries(*summary_dfs, *key_counts(*flagged_dfs))
        .selectExpr(f"inline(array({struct_exprs}))")
        .selectExpr("*", "violations = 0 AS passed")
    )


def check_member_constraints(members_df: DataFrame) -> DataFrame:
    """Add an `outcome` column with each member's first violated constraint, or `loaded` if none."""
    return _with_outcome(
        flag_duplicates(members_df, "member_id"), MEMBERS, primary_key="repeated"
    )


def check_claim_constraints(
    claims_df: DataFrame, loaded_members_df: DataFrame
) -> DataFrame:
    """Add an `outcome` column with each claim's first violated constraint, or `loaded` if none."""
    flagged_df = flag_claim_keys(claims_df, loaded_members_df)
    return _with_outcome(
        flagged_df, CLAIMS, primary_key="repeated", foreign_key="NOT enrolled"
    )


def _with_outcome(
    flagged_df: DataFrame, schema: StructType, **key_violations: str
) -> DataFrame:
    violations = {
        "not_null": f"NOT {all_not_null(schema.names)}",
        "max_length": " OR ".join(
            _too_long(name) for name in schema.names if name in MAX_LENGTHS
        ),
        **key_violations,
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in violations.items()
    )
    return flagged_df.selectExpr(
        *schema.names, f"CASE {when_clauses} ELSE '{LOADED}' END AS outcome"
    )
