"""Jobs that validate members and claims, quarantine invalid rows and profile data quality."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import DataValidationError
from wardlens.operators import coverage, profiling, quarantine, stays
from wardlens.operators.frames import create_small_df, union
from wardlens.operators.validation import ValidationReport, validate
from wardlens.schema import PRIMARY_KEYS
from wardlens.session import settings
from wardlens.sources import files
from wardlens.sources.csv_files import MALFORMED_LINE, read_raw_csv
from wardlens.sources.tables import (
    Source,
    resolve_table_path,
    read_table,
    read_tables,
    write_table,
)
from wardlens.sources.workspace import output_folder

REPORT_FILE = "validation_report.json"

# Allowing more concurrent writers than outcome partitions lets each task skip sorting by outcome.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_REPORT_COLUMNS = (
    "check_no int, check_name string, violations bigint, passed boolean, "
    "status string, member_rows bigint, claim_rows bigint"
)


def validation_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    report_path: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the ten data quality checks, write the JSON report and return one row per check.

    A malformed CSV line counts as an all-null row and is written to quarantined_lines.
    """
    folder = output_folder(spark, output, "validation")
    report = validate(*read_tables(spark, source, "members", "claims"))
    for table, key in PRIMARY_KEYS.items():
        if (path := resolve_table_path(spark, source, table)).endswith(".csv"):
            lines = read_raw_csv(spark, path).withColumnRenamed(
                MALFORMED_LINE, "line_text"
            )
            malformed = lines.filter(f"line_text IS NOT NULL AND {key} IS NULL").select(
                "line_text"
            )
            write_table(malformed, f"{folder}/quarantined_lines/table_name={table}")
    write_validation_report(spark, report, folder, fail_on_error, report_path)
    return report_rows(spark, report)


def quarantine_members(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write accepted and quarantined members; return quarantined rows with their failed checks."""
    checked_df = quarantine.check_members(read_table(spark, source, "members"))
    return write_validated_rows(
        checked_df, output_folder(spark, output, "quarantine"), "members"
    ).quarantined


def quarantine_claims(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write accepted and quarantined rows of both tables; return the quarantined claims."""
    _, claim_split = quarantine_invalid_rows(
        spark, source, output_folder(spark, output, "quarantine")
    )
    return claim_split.quarantined


def orphan_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims with no matching member."""
    return profiling.find_orphan_claims(
        *read_tables(spark, source, "members", "claims")
    )


def claims_without_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims for stays that began before, between or after the member's coverage periods."""
    return coverage.find_uncovered_claims(
        *read_tables(spark, source, "member_coverage", "claims")
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate member and claim IDs, distinguishing exact duplicates from conflicting rows."""
    return _profile_members_and_claims(spark, source, profiling.repeated_keys)


def missing_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and empty values by table and column."""
    return _profile_members_and_claims(
        spark, source, lambda df, _: profiling.profile_missing_values(df)
    )


def provider_data_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Report which providers submit invalid claims or use multiple names, splitting their metrics."""
    return profiling.provider_data_quality(
        *read_tables(spark, source, "members", "claims")
    )


def readmission_flag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check the reported 30-day readmission flag against the dates of the member's later claims."""
    return stays.readmission_flag_audit(read_table(spark, source, "claims"))


def write_validation_report(
    spark: SparkSession,
    report: ValidationReport,
    folder: str,
    fail_on_error: bool,
    report_path: str | None = None,
) -> None:
    """Write the report first, then raise if any check failed and `fail_on_error` is set."""
    path = report_path or f"{folder}/{REPORT_FILE}"
    files.write_report(spark, path, report.as_document())
    if fail_on_error and report.failed_checks:
        raise DataValidationError(report.failed_checks, path)


def report_rows(spark: SparkSession, report: ValidationReport) -> DataFrame:
    """Convert the report to a DataFrame with one row per check."""
    rows = [
        (
            check_no,
            name,
            count,
            count == 0,
            report.status,
            report.member_rows,
            report.claim_rows,
        )
        for check_no, (name, count) in enumerate(report.violations.items(), start=1)
    ]
    return create_small_df(spark, rows, _REPORT_COLUMNS)


class ValidationSplit(NamedTuple):
    """A written table, split into accepted rows and quarantined rows with their failed checks."""

    accepted: DataFrame
    quarantined: DataFrame


def write_validated_rows(
    checked_df: DataFrame, folder: str, table: str
) -> ValidationSplit:
    """Write accepted and quarantined rows as partitions of one table in one pass and one commit."""
    outcome_expr = f"if({quarantine.IS_ACCEPTED}, 'accepted', 'quarantined') AS outcome"
    labeled_df = checked_df.selectExpr("*", outcome_expr)
    with settings(checked_df.sparkSession, _CONCURRENT_WRITER_CONF):
        written_df = write_table(labeled_df, f"{folder}/checked_{table}", ["outcome"])
    return ValidationSplit(
        accepted=written_df.filter("outcome = 'accepted'").drop(
            "outcome", "failed_checks"
        ),
        quarantined=written_df.filter("outcome = 'quarantined'").drop("outcome"),
    )


def quarantine_invalid_rows(
    spark: SparkSession, source: Source, folder: str
) -> tuple[ValidationSplit, ValidationSplit]:
    """Validate and write members, then claims. Each claim must reference an accepted member."""
    members, claims = read_tables(spark, source, "members", "claims")
    member_split = write_validated_rows(
        quarantine.check_members(members), folder, "members"
    )
    checked_claims = quarantine.check_claims(claims, member_split.accepted)
    return member_split, write_validated_rows(checked_claims, folder, "claims")


def _profile_members_and_claims(
    spark: SparkSession,
    source: Source,
    profile_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    return union(
        profile_fn(read_table(spark, source, table), key).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, key in PRIMARY_KEYS.items()
    )
