"""Stored marts, refreshed incrementally from the claim store by recomputing only affected rows.

A mart's version is the claims version that it reflects. A refresh processes the changes since that
version, so it can be interrupted and retried at any point, and marts refresh independently.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.columns import is_in_null_safe
from wardlens.operators import marts
from wardlens.operators.frames import create_small_df
from wardlens.operators.joins import lookup_join, null_safe_join, filter_by_keys
from wardlens.sources.claim_store import ClaimStore
from wardlens.sources.versioned_table import VersionedTable
from wardlens.sources.workspace import stage


def stored_mart(spark: SparkSession, folder: str, mart: marts.Mart) -> VersionedTable:
    """Return the mart's versioned table, keyed by its first column."""
    return VersionedTable(
        spark, f"{folder}/{mart.name}", mart.schema, key=mart.schema.names[0]
    )


def flag_affected_rows(
    table: VersionedTable, changed_claims: DataFrame, mart_df: DataFrame | None = None
) -> DataFrame:
    """Return the mart with a `touched` flag marking the rows affected by the changed claims.

    Pass `mart_df` if the table has already been read.
    """
    keys = changed_claims.selectExpr(table.key, "true AS touched").distinct()
    flagged_df = null_safe_join(
        table.read() if mart_df is None else mart_df, keys, [table.key], "left"
    )
    return flagged_df.selectExpr(*table.schema.names, "touched IS TRUE AS touched")


def refresh_monthly(table: VersionedTable, store: ClaimStore) -> None:
    """Build the monthly mart, or refresh it by reading only the affected months' partitions."""
    from_version = table.latest_version()
    to_version = store.table.latest_version()
    if from_version is None:
        table.upsert(
            marts.utilization_monthly(store.claims(to_version)), version=to_version
        )
    elif from_version < to_version:
        # Months are few enough to collect; as literals, they prune partitions at planning time.
        months = (
            store.changed_claims(from_version, to_version)
            .select("service_month")
            .distinct()
            .collect()
        )
        if months:
            month_filter = is_in_null_safe(
                "service_month", [month for (month,) in months]
            )
            updates_df = marts.utilization_monthly(
                store.claims(to_version, where=month_filter)
            )
            keys = create_small_df(table.spark, months, "service_month string")
            table.upsert(updates_df, also_remove=keys.coalesce(1), version=to_version)


def refresh_members(
    table: VersionedTable, store: ClaimStore, members: DataFrame
) -> None:
    """Build the member mart, or refresh it by reaggregating the affected members' claims.

    Unaffected members keep the attributes that they had when their rows were last written.
    """
    from_version = table.latest_version()
    to_version = store.table.latest_version()
    if from_version is None:
        table.upsert(
            marts.member_rollup(members, store.claims(to_version)), version=to_version
        )
    elif from_version < to_version:
        affected_ids = stage(
            store.changed_claims(from_version, to_version)
            .select("member_id")
            .distinct()
        )
        if not affected_ids.isEmpty():
            # Drop unaffected members after aggregation to avoid shuffling claims by member.
            claims = filter_by_keys(
                store.claims(to_version), affected_ids, "member_id", exact=False
            )
            rollup = marts.member_rollup(members, claims)
            updates_df = lookup_join(
                rollup, affected_ids, ["member_id"], "left_semi", unique_facts=True
            )
            table.upsert(updates_df, also_remove=affected_ids, version=to_version)
