"""Build the tables for dashboard tiles and charts from the data marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, row_number

from wardlens.functions.columns import named_columns
from wardlens.functions.measures import (
    format_count,
    format_dollars,
    mean,
    format_percent,
    total,
    unrounded_mean,
)
from wardlens.operators.frames import merge_summaries
from wardlens.operators.marts import (
    COHORT_ANALYSIS,
    COHORT_KEYS,
    PROVIDER_KEYS,
    PROVIDER_PERFORMANCE,
)
from wardlens.schema import CATEGORIES


def executive_kpis(monthly_df: DataFrame, member_rollup_df: DataFrame) -> DataFrame:
    """Compute headline KPIs and display labels. The overall rate is the mean of per-member rates."""
    volume_df = monthly_df.agg(
        *named_columns(
            total_paid=total("total_paid"),
            total_claims="coalesce(sum(total_claims), 0)",
            latest_month="max(service_month)",
            latest_month_claims="max_by(total_claims, service_month)",
            latest_month_paid="max_by(total_paid, service_month)",
            latest_month_readmission_rate="max_by(readmission_rate, service_month)",
        )
    )
    rates_df = member_rollup_df.agg(
        *named_columns(
            avg_readmission_rate=unrounded_mean("readmission_rate"),
            shown_rate=mean("readmission_rate"),
        )
    )
    return merge_summaries(volume_df, rates_df).select(
        "total_paid",
        "total_claims",
        "avg_readmission_rate",
        "latest_month",
        "latest_month_claims",
        "latest_month_paid",
        "latest_month_readmission_rate",
        *named_columns(
            total_paid_label=format_dollars("total_paid"),
            total_claims_label=format_count("total_claims"),
            readmission_label=format_percent("shown_rate"),
        ),
    )


def cohort_matrix(cohorts_df: DataFrame) -> DataFrame:
    """Compute the member count and unweighted mean cohort rate per plan type and chronic band."""
    return cohorts_df.groupBy("plan_type", "chronic_band").agg(
        *named_columns(
            avg_readmission_rate=unrounded_mean("avg_readmission_rate"),
            members="sum(members)",
        )
    )


def cohort_heatmap(cohorts_df: DataFrame) -> DataFrame:
    """Pivot mean cohort rates (two decimals) to a row per chronic band and a column per known plan."""
    pivot_exprs = {
        plan.lower(): mean(f"if(plan_type = '{plan}', avg_readmission_rate, NULL)")
        for plan in CATEGORIES["plan_type"]
    }
    return cohorts_df.groupBy("chronic_band").agg(*named_columns(**pivot_exprs))


def monthly_trend_series(monthly_df: DataFrame) -> DataFrame:
    """Return spend and readmission rate ordered by month, excluding claims with no service date."""
    dated_df = monthly_df.filter("service_month IS NOT NULL")
    return dated_df.select("service_month", "total_paid", "readmission_rate").orderBy(
        "service_month"
    )


def provider_cost_vs_readmission(providers_df: DataFrame) -> DataFrame:
    """Return a scatter plot point per provider: average paid vs. readmission rate, sized by volume."""
    return providers_df.select(
        *PROVIDER_KEYS, "claim_count", "avg_paid_per_claim", "readmission_rate"
    )


def top_cost_drivers(costs_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` diagnosis groups with the highest total paid."""
    columns = [
        "diagnosis_group",
        "claim_count",
        "avg_paid_per_claim",
        "readmission_rate",
    ]
    sort_keys = [desc("total_paid"), "diagnosis_group"]
    return _rank_top_n(costs_df.select(*columns, "total_paid"), sort_keys, top_n)


def best_providers(providers_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` providers with the lowest published readmission rate."""
    sort_keys = [asc_nulls_last("readmission_rate"), *PROVIDER_KEYS]
    return _rank_top_n(
        providers_df.select(*PROVIDER_PERFORMANCE.schema.names), sort_keys, top_n
    )


def highest_risk_cohorts(cohorts_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` cohorts with the highest readmission rate, regardless of cohort size."""
    sort_keys = [desc_nulls_last("avg_readmission_rate"), *COHORT_KEYS]
    return _rank_top_n(
        cohorts_df.select(*COHORT_ANALYSIS.schema.names), sort_keys, top_n
    )


def _rank_top_n(
    df: DataFrame, sort_keys: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows with their rank in `place`.

    Each task applies the limit locally first, so only `top_n` rows reach the unpartitioned window.
    """
    rank_column = row_number().over(Window.orderBy(*sort_keys)).alias("place")
    return df.orderBy(*sort_keys).limit(top_n).select(rank_column, "*")
