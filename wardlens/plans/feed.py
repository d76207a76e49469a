"""Jobs that apply the claim change feed to stored tables.

The first run stores the source's claims under `output`. Later runs with the same folder resume from
the stored state, so an interrupted run can be safely restarted.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import changes, marts
from wardlens.operators.frames import cast_decimals_to_double
from wardlens.sources import stored_marts
from wardlens.sources.claim_store import ClaimStore
from wardlens.sources.published_marts import publish_mart
from wardlens.sources.tables import Source, read_tables
from wardlens.sources.workspace import output_folder, stage


def preview_feed_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months that merging the feed would restate, and by how much. Writes nothing."""
    return cast_decimals_to_double(
        changes.compute_restatements(
            *read_tables(spark, source, "claims", "claim_feed")
        )
    )


def merge_claim_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected claims, delete voided claims, and return the stored table."""
    claims, feed = read_tables(spark, source, "claims", "claim_feed")
    store = ClaimStore(spark, output_folder(spark, output, "store")).start_from(claims)
    store.apply(feed)
    return store.claims()


def refresh_utilization_from_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the feed and refresh only the affected months of the stored monthly mart."""
    folder = output_folder(spark, output, "store")
    claims, feed = read_tables(spark, source, "claims", "claim_feed")
    store = ClaimStore(spark, folder).start_from(claims)
    monthly_mart = stored_marts.stored_mart(spark, folder, marts.UTILIZATION_MONTHLY)
    stored_marts.refresh_monthly(monthly_mart, store)
    store.apply(feed)
    stored_marts.refresh_monthly(monthly_mart, store)
    return cast_decimals_to_double(
        stored_marts.flag_affected_rows(monthly_mart, store.changed_by(feed))
    )


def refresh_member_rollup_from_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the feed, upsert the affected members' rollup rows, and republish the cohort mart."""
    folder = output_folder(spark, output, "store")
    members, claims, feed = read_tables(
        spark, source, "members", "claims", "claim_feed"
    )
    store = ClaimStore(spark, folder).start_from(claims)
    rollup_mart = stored_marts.stored_mart(spark, folder, marts.MEMBER_ROLLUP)
    stored_marts.refresh_members(rollup_mart, store, members)
    store.apply(feed)
    stored_marts.refresh_members(rollup_mart, store, members)
    # Merge the mart's patches once and reuse the rows for both the result and the cohort mart.
    rollup_df = stage(rollup_mart.read())
    flagged_df = stored_marts.flag_affected_rows(
        rollup_mart, store.changed_by(feed), rollup_df
    )
    publish_mart(marts.COHORT_ANALYSIS, marts.cohort_analysis(rollup_df), folder)
    return cast_decimals_to_double(flagged_df)
