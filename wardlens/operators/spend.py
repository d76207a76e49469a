"""Spend analysis: procedure cost drivers, growth, per-member cost and high-cost members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wardlens.functions.columns import literal, named_columns, all_not_null
from wardlens.functions.dates import month_label, month_start
from wardlens.functions.measures import safe_divide, total
from wardlens.operators.frames import union
from wardlens.operators.marts import cost_drivers
from wardlens.operators.ranking import running_totals


def procedure_cost_drivers(claims: DataFrame) -> DataFrame:
    """Aggregate cost, readmissions and share of diagnosis spend by diagnosis and procedure."""
    diagnosis_paid = (
        "cast(sum(total_paid) OVER (PARTITION BY diagnosis_group) AS DECIMAL(22, 2))"
    )
    return cost_drivers(claims, by=["diagnosis_group", "procedure_group"]).select(
        "*",
        *named_columns(paid_share_pct=safe_divide("100 * total_paid", diagnosis_paid)),
    )


def spend_growth_by_diagnosis(claims: DataFrame) -> DataFrame:
    """Compute monthly claim volume and spend per diagnosis group, with MoM and YoY changes.

    A change is null if the comparison calendar month has no claims or its value isn't positive.
    """
    monthly_totals = (
        claims.filter(all_not_null(["diagnosis_group", "service_date"]))
        .groupBy("diagnosis_group", *named_columns(month=month_start("service_date")))
        .agg(
            *named_columns(
                claim_count="count(claim_id)", total_paid=total("paid_amount")
            )
        )
    )
    return monthly_totals.select(
        "diagnosis_group",
        *named_columns(
            service_month=month_label("month"),
            claim_count="claim_count",
            total_paid="total_paid",
            paid_change_month_pct=_percent_change_expr("total_paid", months_back=1),
            paid_change_year_pct=_percent_change_expr("total_paid", months_back=12),
            claims_change_year_pct=_percent_change_expr("claim_count", months_back=12),
        ),
    )


def _percent_change_expr(metric: str, months_back: int) -> str:
    prior_value = (
        f"max(if({metric} > 0, {metric}, NULL)) OVER (PARTITION BY diagnosis_group "
        f"ORDER BY 12 * year(month) + month(month) "
        f"RANGE BETWEEN {months_back} PRECEDING AND {months_back} PRECEDING)"
    )
    return safe_divide(f"100 * ({metric} - {prior_value})", prior_value)


def high_cost_members(claims: DataFrame, percent: int = 1) -> DataFrame:
    """Return the top `percent` of claimants by spend, with rank and cumulative share of all spend."""
    claimants = (
        claims.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            *named_columns(
                total_claims="count(claim_id)", total_paid=total("paid_amount")
            )
        )
    )
    ranked, grand_totals = running_totals(
        claimants,
        [desc("total_paid"), "member_id"],
        place="1",
        paid_so_far="total_paid",
    )
    top_n = -(-grand_totals["place"] * percent // 100)
    share = f"try_divide(double(paid_so_far), {literal(float(grand_totals['paid_so_far']))})"
    return ranked.filter(f"place <= {top_n}").select(
        "place",
        "member_id",
        "total_claims",
        "total_paid",
        *named_columns(cumulative_share=share),
    )


def cost_per_member_month(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute enrollment, per-member-per-month (PMPM) cost and claims per thousand members.

    Returns one row per plan and month with claims, separating membership growth from growth in
    cost per member. A member counts from the month of their earliest enrollment, under that row's
    plan; claims from earlier months are excluded.
    """
    coverage = (
        members.filter(all_not_null(["member_id", "plan_type", "enrollment_date"]))
        .groupBy("member_id")
        .agg(*named_columns(earliest="min(struct(enrollment_date, plan_type))"))
        .select("member_id", "earliest.*")
        .selectExpr(
            "member_id", "plan_type", f"{month_start('enrollment_date')} AS since"
        )
    )
    utilization = claims.groupBy(
        "member_id", *named_columns(month=month_start("service_date"))
    ).agg(*named_columns(claim_count="count(claim_id)", paid="sum(paid_amount)"))
    covered_utilization = utilization.join(coverage, "member_id").filter(
        "month >= since"
    )
    enrollments = coverage.selectExpr("plan_type", "since AS month", "true AS joined")
    monthly_totals = (
        union([covered_utilization, enrollments])
        .groupBy("plan_type", "month")
        .agg(
            *named_columns(
                new="count(joined)",
                claim_count="sum(claim_count)",
                total_paid=total("paid"),
            )
        )
        .selectExpr(
            "*", "sum(new) OVER (PARTITION BY plan_type ORDER BY month) AS enrolled"
        )
    )
    return monthly_totals.filter("claim_count IS NOT NULL").select(
        "plan_type",
        *named_columns(
            service_month=month_label("month"),
            enrolled_members="enrolled",
            claim_count="claim_count",
            total_paid="total_paid",
            paid_per_member=safe_divide("total_paid", "enrolled"),
            claims_per_thousand=safe_divide("1000 * claim_count", "enrolled"),
        ),
    )
