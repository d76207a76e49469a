"""Derive readmissions from each member's stay dates, independently of the reported labels."""

from pyspark.sql import DataFrame

from wardlens.functions.columns import violates_rule, named_columns
from wardlens.operators.joins import hot_key_expr, with_next_occurrence
from wardlens.session import estimate_task_count

READMISSION_WINDOW_DAYS = 30
MAX_STAY_DAYS = 365


def readmission_flag_audit(claims: DataFrame) -> DataFrame:
    """Compare each stay's reported label with the date of the member's next admission.

    Only an admission after the day of discharge counts, so overlapping stays, same-day transfers
    and duplicate claims are not readmissions.
    """
    reported_cols = ["claim_id", "member_id", "discharge_date", "readmitted_30d"]
    stays = claims.filter("member_id IS NOT NULL AND discharge_date >= service_date")
    with_next_admission = with_next_occurrence(
        stays.select(*reported_cols, "service_date"),
        key="member_id",
        of="service_date",
        after="discharge_date",
        name="next_service_date",
    )
    derived_label = f"if(datediff(next_service_date, discharge_date) <= {READMISSION_WINDOW_DAYS}, 1, 0)"
    return with_next_admission.select(
        *reported_cols,
        "next_service_date",
        *named_columns(
            seen_within_30d=derived_label, agrees=f"readmitted_30d = {derived_label}"
        ),
    )


def care_episodes(claims: DataFrame, max_stay_days: int = MAX_STAY_DAYS) -> DataFrame:
    """Merge each member's overlapping stays and same-day transfers into episodes of care.

    Every claim with a member id belongs to one episode. A stay whose discharge date is null, before
    its service date or over `max_stay_days` after it covers only its first day and is counted in
    `unknown_ends`. A member's claims without a service date form a final episode with null dates.

    An episode is `readmitted` if the member's next one starts within 30 days of its end. Totals are
    differences of running sums, which needs a single sort and no hash aggregation.
    """
    member_window = "PARTITION BY member_id ORDER BY service_date NULLS LAST"
    running_window = f"OVER ({member_window} ROWS UNBOUNDED PRECEDING)"
    running_cols = named_columns(
        first_start=f"min(service_date) {running_window}",
        next_start=f"lead(service_date) OVER ({member_window})",
        is_last=f"lead(claim_rows) OVER ({member_window}) IS NULL",
        in_care_until=f"max(until) {running_window}",
        claims_so_far=f"sum(claim_rows) {running_window}",
        unknown_so_far=f"sum(unknown_ends) {running_window}",
        paid_so_far=f"coalesce(sum(paid) {running_window}, 0)",
    )
    episode_ends = (
        _partition_member_timelines(claims, max_stay_days)
        .select("member_id", "service_date", *running_cols)
        .filter(
            f"is_last OR service_date IS NOT NULL AND {violates_rule('next_start <= in_care_until')}"
        )
    )

    def build_delta_expr(running_sum: str) -> str:
        return f"{running_sum} - coalesce(lag({running_sum}) OVER ({member_window}), 0)"

    episode_start = f"coalesce(lag(next_start) OVER ({member_window}), first_start)"
    episode_cols = named_columns(
        episode_no=f"row_number() OVER ({member_window})",
        start_date=f"if(service_date IS NULL, NULL, {episode_start})",
        end_date="if(service_date IS NULL, NULL, in_care_until)",
        claim_rows=build_delta_expr("claims_so_far"),
        unknown_ends=build_delta_expr("unknown_so_far"),
        total_paid=f"cast({build_delta_expr('paid_so_far')} AS DECIMAL(22, 2))",
        days_to_next="datediff(next_start, in_care_until)",
    )
    return episode_ends.select("member_id", *episode_cols).selectExpr(
        "*", f"(days_to_next <= {READMISSION_WINDOW_DAYS}) IS TRUE AS readmitted"
    )


def _partition_member_timelines(claims: DataFrame, max_stay_days: int) -> DataFrame:
    """Repartition stays by member, scaling the partition count with the number of claims.

    To limit skew, hot keys are pre-aggregated to one row per day, so the date range bounds their size.
    """
    has_valid_discharge = (
        f"datediff(discharge_date, service_date) BETWEEN 0 AND {max_stay_days}"
    )
    stay_cols = named_columns(
        until=f"if({has_valid_discharge}, discharge_date, service_date)",
        claim_rows="1L",
        unknown_ends=f"bigint({violates_rule(has_valid_discharge)})",
        paid="paid_amount",
    )
    daily_aggs = named_columns(
        until="max(until)",
        claim_rows="sum(claim_rows)",
        unknown_ends="sum(unknown_ends)",
        paid="sum(paid)",
    )
    stays = claims.filter("member_id IS NOT NULL").select(
        "member_id", "service_date", *stay_cols
    )
    num_partitions = estimate_task_count(claims.sparkSession, claims.count())
    is_hot_key = hot_key_expr(stays, "member_id", num_partitions)
    hot_key_totals = (
        stays.filter(is_hot_key).groupBy("member_id", "service_date").agg(*daily_aggs)
    )
    return (
        stays.filter(f"NOT {is_hot_key}")
        .union(hot_key_totals)
        .repartition(num_partitions, "member_id")
    )
