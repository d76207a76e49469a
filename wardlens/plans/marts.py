"""Jobs that build, publish and reconcile the dashboard marts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import marts
from wardlens.operators.frames import cast_decimals_to_double
from wardlens.sources.published_marts import publish_marts, read_marts
from wardlens.sources.tables import Source, read_table, read_tables
from wardlens.sources.workspace import checkpoint, output_folder


def utilization_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly claim volume, distinct members, length of stay, readmission rate and spend."""
    mart_df = marts.utilization_monthly(read_table(spark, source, "claims"))
    return cast_decimals_to_double(marts.UTILIZATION_MONTHLY.arrange(mart_df))


def cost_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume, allowed and paid amounts and readmission rate by diagnosis, costliest first."""
    mart_df = marts.cost_drivers(read_table(spark, source, "claims"))
    return cast_decimals_to_double(marts.COST_DRIVERS.arrange(mart_df))


def provider_performance(
    spark: SparkSession, source: Source, *, min_claims: int = marts.MIN_PROVIDER_CLAIMS
) -> DataFrame:
    """Return cost, length of stay, readmission rate and follow-up rate by provider.

    Rows are sorted by ascending readmission rate.
    """
    mart_df = marts.provider_performance(
        read_table(spark, source, "claims"), min_claims
    )
    return cast_decimals_to_double(marts.PROVIDER_PERFORMANCE.arrange(mart_df))


def member_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return claim count, spend and readmission rate by member, with plan, region and bands."""
    mart_df = marts.member_rollup(*read_tables(spark, source, "members", "claims"))
    return cast_decimals_to_double(marts.MEMBER_ROLLUP.arrange(mart_df))


def cohort_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return member count, cost and readmission rate by plan, region, age band and chronic band."""
    rollup = marts.member_rollup(*read_tables(spark, source, "members", "claims"))
    return cast_decimals_to_double(
        marts.COHORT_ANALYSIS.arrange(marts.cohort_analysis(rollup))
    )


def publish_dashboard_marts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the five marts as CSV and return control totals computed from the written files."""
    folder = output_folder(spark, output, "marts")
    publish_marts(*read_tables(spark, source, "members", "claims"), folder)
    return cast_decimals_to_double(marts.control_totals(read_marts(spark, folder)))


def mart_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile mart totals against the claims table to detect dropped or double-counted rows."""
    members, claims = read_tables(spark, source, "members", "claims")
    marts_by_name = marts.build_all_marts(
        claims, checkpoint(marts.member_rollup(members, claims))
    )
    # No total depends on the monthly distinct member count, so skip it to avoid a shuffle.
    marts_by_name[marts.UTILIZATION_MONTHLY.name] = marts.monthly_totals(claims)
    return cast_decimals_to_double(marts.reconcile(claims, marts_by_name))
