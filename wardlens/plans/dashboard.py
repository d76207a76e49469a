"""Jobs that produce the dashboard's KPIs, chart series and top-N rankings."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import dashboard, marts
from wardlens.operators.frames import cast_decimals_to_double
from wardlens.sources.published_marts import publish_marts, read_marts
from wardlens.sources.tables import Source, read_table, read_tables
from wardlens.sources.workspace import output_folder


def kpis_from_marts(spark: SparkSession, *, marts_folder: str) -> DataFrame:
    """Compute KPIs from previously published marts. Fails if any of the five marts is missing."""
    published_marts = read_marts(spark, marts_folder)
    monthly = published_marts["utilization_monthly"]
    rollup = published_marts["member_rollup"]
    return cast_decimals_to_double(dashboard.executive_kpis(monthly, rollup))


def executive_kpis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the marts, then compute the KPIs, their display labels and latest-month metrics."""
    folder = output_folder(spark, output, "marts")
    publish_marts(*read_tables(spark, source, "members", "claims"), folder)
    return kpis_from_marts(spark, marts_folder=folder)


def monthly_trend_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly spend and readmission rate for the trend charts."""
    monthly = marts.monthly_totals(read_table(spark, source, "claims"))
    return cast_decimals_to_double(dashboard.monthly_trend_series(monthly))


def top_cost_drivers(
    spark: SparkSession, source: Source, *, top_n: int = 10
) -> DataFrame:
    """Return the diagnosis groups with the highest total paid."""
    costs = marts.cost_drivers(read_table(spark, source, "claims"))
    return cast_decimals_to_double(dashboard.top_cost_drivers(costs, top_n))


def provider_cost_vs_readmission(spark: SparkSession, source: Source) -> DataFrame:
    """Return average paid amount and readmission rate for the provider chart."""
    providers = marts.provider_performance(read_table(spark, source, "claims"))
    return cast_decimals_to_double(dashboard.provider_cost_vs_readmission(providers))


def best_providers(
    spark: SparkSession, source: Source, *, top_n: int = 20
) -> DataFrame:
    """Return the providers with the lowest readmission rate, subject to the minimum claim count."""
    providers = marts.provider_performance(read_table(spark, source, "claims"))
    return cast_decimals_to_double(dashboard.best_providers(providers, top_n))


def cohort_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return readmission rate and member count by plan type and chronic band."""
    return dashboard.cohort_matrix(_build_cohort_mart(spark, source))


def cohort_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot readmission rates to one row per chronic band and one column per plan type."""
    return cast_decimals_to_double(
        dashboard.cohort_heatmap(_build_cohort_mart(spark, source))
    )


def highest_risk_cohorts(
    spark: SparkSession, source: Source, *, top_n: int = 20
) -> DataFrame:
    """Return the cohorts with the highest readmission rate."""
    return cast_decimals_to_double(
        dashboard.highest_risk_cohorts(_build_cohort_mart(spark, source), top_n)
    )


def _build_cohort_mart(spark: SparkSession, source: Source) -> DataFrame:
    members, claims = read_tables(spark, source, "members", "claims")
    return marts.cohort_analysis(marts.member_rollup(members, claims))
