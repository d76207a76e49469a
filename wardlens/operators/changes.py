"""Change data capture (CDC) logic for the claim change feed."""

from pyspark.sql import DataFrame

from wardlens.functions.columns import named_columns
from wardlens.functions.dates import month_label, month_start
from wardlens.functions.measures import safe_divide, total
from wardlens.operators.frames import union
from wardlens.operators.joins import flag_matches, lookup_join

# Every change type except void contains a full claim record.
IS_NOT_VOID = "change_type IS DISTINCT FROM 'void'"


def get_latest_changes(
    feed_df: DataFrame, applied_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest change per claim ID, unless `applied_df` has the same or a later change.

    Changes are ordered by `changed_at`, then `feed_id`. Spark keeps only the latest change per claim
    in each task before the shuffle, so a claim with many changes doesn't cause skew. `applied_df`
    should contain only a few changes per claim, since it isn't checked for hot keys.
    """
    changes_df = feed_df.filter("claim_id IS NOT NULL").selectExpr(
        "*", "false AS applied"
    )
    if applied_df is not None:
        applied_versions_df = applied_df.selectExpr(
            "claim_id", "changed_at", "feed_id", "true AS applied"
        )
        claim_ids_df = changes_df.select("claim_id")
        matched_versions_df = lookup_join(
            applied_versions_df,
            claim_ids_df,
            ["claim_id"],
            "left_semi",
            unique_facts=True,
        )
        changes_df = union([changes_df, matched_versions_df])
    window_spec = (
        "PARTITION BY claim_id ORDER BY changed_at DESC, feed_id DESC, applied DESC"
    )
    ranked_df = changes_df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS place"
    )
    return ranked_df.filter("place = 1 AND NOT applied").selectExpr(*feed_df.columns)


def compute_restatements(claims_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Summarize the rows the feed would remove and add, and the change in spend, per affected month."""
    columns = ["claim_id", "service_date", "paid_amount"]
    existing_df = flag_matches(
        claims_df.select(*columns), feed_df, "claim_id", "removed"
    )
    added_df = (
        get_latest_changes(feed_df)
        .filter(IS_NOT_VOID)
        .selectExpr(*columns, "true AS added")
    )
    aggregations = named_columns(
        rows_removed="count_if(removed)",
        rows_added="count_if(added)",
        paid_before=total("if(added, NULL, paid_amount)"),
        paid_after=total("if(removed, NULL, paid_amount)"),
    )
    monthly_df = (
        union([existing_df, added_df])
        .groupBy(*named_columns(month=month_start("service_date")))
        .agg(*aggregations)
    )
    change_pct_expr = safe_divide(
        "100 * (paid_after - paid_before)", "if(paid_before > 0, paid_before, NULL)"
    )
    return monthly_df.filter("rows_removed + rows_added > 0").selectExpr(
        f"{month_label('month')} AS service_month",
        "* EXCEPT (month)",
        f"{change_pct_expr} AS paid_change_pct",
    )
