"""Validate claim service dates against member coverage periods."""

from pyspark.sql import DataFrame

from wardlens.functions.columns import named_columns
from wardlens.operators.joins import lookup_join

_OPEN_END_DAY = 2**31 - 1

_REASON = """CASE WHEN member_id IS NULL OR service_date IS NULL THEN 'not_checkable'
                  WHEN coalesce(last_covered_date, next_covered_date) IS NULL THEN 'never_covered'
                  WHEN last_covered_date IS NULL THEN 'before_cover'
                  WHEN next_covered_date IS NULL THEN 'after_cover'
                  ELSE 'in_gap' END"""


def merge_coverage_periods(periods_df: DataFrame) -> DataFrame:
    """Merge each member's overlapping periods into `spans` with `first` and `last` epoch days.

    A null end date means open-ended coverage; periods that end before they start are dropped.
    Periods are first deduplicated by member and start date, so the number of distinct dates bounds
    the size of each member's array.
    """
    intervals_df = periods_df.selectExpr(
        "member_id",
        "unix_date(cover_start) AS first",
        f"coalesce(unix_date(cover_end), {_OPEN_END_DAY}) AS last",
    )
    window_prefix = (
        "PARTITION BY member_id ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    return (
        intervals_df.filter("member_id IS NOT NULL AND first <= last")
        .groupBy("member_id", "first")
        .agg(*named_columns(last="max(last)"))
        .selectExpr(
            "*",
            f"if(first <= max(last) OVER ({window_prefix} AND 1 PRECEDING), 0, 1) AS opens",
        )
        .selectExpr(
            "*", f"sum(opens) OVER ({window_prefix} AND CURRENT ROW) AS span_no"
        )
        .groupBy("member_id", "span_no")
        .agg(*named_columns(span="struct(min(first) AS first, max(last) AS last)"))
        .groupBy("member_id")
        .agg(*named_columns(spans="collect_list(span)"))
    )


def find_uncovered_claims(periods_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Return claims not covered on their service date, with the nearest covered dates and a reason."""
    stays_df = claims_df.select("claim_id", "member_id", "service_date", "paid_amount")
    service_day = "unix_date(service_date)"
    nearest_date_columns = named_columns(
        last_covered_date=f"date_from_unix_date(array_max(filter(spans.last, at -> at < {service_day})))",
        next_covered_date=f"date_from_unix_date(array_min(filter(spans.first, at -> at > {service_day})))",
    )
    return (
        lookup_join(
            stays_df,
            merge_coverage_periods(periods_df),
            ["member_id"],
            "left",
            unique=True,
        )
        .filter(
            f"exists(spans, span -> {service_day} BETWEEN span.first AND span.last) IS NOT TRUE"
        )
        .select(*stays_df.columns, *nearest_date_columns)
        .select("*", *named_columns(reason=_REASON))
    )
