"""Jobs that run the SQL reports, leaving the session's views unchanged."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.sql_reports import run_report
from wardlens.sources.tables import Source, read_tables


def sql_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly utilization and spend."""
    return _run_source_report(spark, source, "monthly_trend", tables=["claims"])


def sql_cost_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Report spend and readmission rate by diagnosis group."""
    return _run_source_report(spark, source, "cost_drivers", tables=["claims"])


def sql_provider_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report scorecard metrics for providers with at least 30 claims."""
    return _run_source_report(spark, source, "provider_scorecard", tables=["claims"])


def sql_cohort_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Report cost and readmission rate by plan, region and chronic condition band."""
    return _run_source_report(
        spark, source, "cohort_analysis", tables=["members", "claims"]
    )


def sql_followup_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report readmission rate and length of stay with and without a seven-day follow-up."""
    return _run_source_report(spark, source, "followup_impact", tables=["claims"])


def _run_source_report(
    spark: SparkSession, source: Source, report_name: str, tables: list[str]
) -> DataFrame:
    return run_report(
        spark, report_name, **dict(zip(tables, read_tables(spark, source, *tables)))
    )
