"""Jobs for spend and utilization analyses not covered by the marts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import estimates, spend, stays
from wardlens.operators.frames import cast_decimals_to_double
from wardlens.sources.tables import Source, read_table, read_tables


def procedure_cost_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cost and readmissions by diagnosis group and procedure group."""
    return cast_decimals_to_double(
        spend.procedure_cost_drivers(read_table(spark, source, "claims"))
    )


def spend_growth_by_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute spend growth (MoM and YoY) and claim volume growth (YoY) by diagnosis group."""
    return cast_decimals_to_double(
        spend.spend_growth_by_diagnosis(read_table(spark, source, "claims"))
    )


def high_cost_members(
    spark: SparkSession, source: Source, *, percent: int = 1
) -> DataFrame:
    """Return the highest-cost members and their cumulative share of total spend."""
    return cast_decimals_to_double(
        spend.high_cost_members(read_table(spark, source, "claims"), percent)
    )


def cost_per_member_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-member-per-month spend and claims by plan, including members without claims."""
    return cast_decimals_to_double(
        spend.cost_per_member_month(*read_tables(spark, source, "members", "claims"))
    )


def care_episodes(
    spark: SparkSession, source: Source, *, max_stay_days: int = stays.MAX_STAY_DAYS
) -> DataFrame:
    """Merge each member's overlapping stays into episodes, with cost and days to the next one."""
    return cast_decimals_to_double(
        stays.care_episodes(read_table(spark, source, "claims"), max_stay_days)
    )


def approx_unique_members(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct member counts by month, by diagnosis group, by both and overall."""
    return estimates.approx_unique_members(read_table(spark, source, "claims"))


def approx_paid_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and upper payment percentiles by provider to show skew that averages hide."""
    return estimates.approx_paid_percentiles(read_table(spark, source, "claims"))
