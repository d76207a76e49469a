"""Approximate distinct counts and percentiles, using mergeable sketches to reduce cost."""

from pyspark.sql import DataFrame

from wardlens.functions.columns import named_columns, all_not_null
from wardlens.functions.dates import month_label, month_start
from wardlens.operators.marts import MIN_PROVIDER_CLAIMS

# A theta sketch of 2^14 hashes is exact up to that size and has about 0.8% error beyond it.
_SKETCH_BITS = 14

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def approx_unique_members(claims: DataFrame) -> DataFrame:
    """Estimate distinct members by month and diagnosis, by each separately, and overall.

    Sketches are built once at the finest grain and merged for the coarser grains. A theta sketch
    depends only on the set of ids, so duplicates and row order do not affect the estimates.
    """
    # Hash the ids first because the sketch ignores empty strings.
    member_hash = "if(member_id IS NULL, NULL, xxhash64(member_id))"
    sketches = (
        claims.filter(all_not_null(["service_date", "diagnosis_group"]))
        .groupBy(*named_columns(month=month_start("service_date")), "diagnosis_group")
        .agg(
            *named_columns(
                cell_rows="count(*)",
                sketch=f"theta_sketch_agg({member_hash}, {_SKETCH_BITS})",
            )
        )
    )
    estimates = sketches.cube("month", "diagnosis_group").agg(
        *named_columns(
            grain="array('month_diagnosis', 'month', 'diagnosis', 'all')[int(grouping_id())]",
            claim_rows="sum(cell_rows)",
            unique_members=f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS}))",
        )
    )
    return estimates.selectExpr(
        "grain",
        f"{month_label('month')} AS service_month",
        "diagnosis_group",
        "claim_rows",
        "unique_members",
    )


def approx_paid_percentiles(
    claims: DataFrame, min_claims: int = MIN_PROVIDER_CLAIMS
) -> DataFrame:
    """Return each provider's approximate p50, p90 and p99 paid amount, and the exact maximum."""
    percentiles = f"percentile_approx(double(paid_amount), array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})"
    measures = named_columns(
        claim_rows="count(*)",
        paid_p50=f"{percentiles}[0]",
        paid_p90=f"{percentiles}[1]",
        paid_p99=f"{percentiles}[2]",
        paid_max="double(max(paid_amount))",
    )
    paid_claims = claims.filter(all_not_null(["provider_id", "paid_amount"]))
    return (
        paid_claims.groupBy("provider_id")
        .agg(*measures)
        .filter(f"claim_rows >= {min_claims}")
    )
