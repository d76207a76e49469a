"""The stored claims table, updated from a change feed of submitted, corrected and voided claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.functions.columns import named_columns
from wardlens.functions.dates import month_label
from wardlens.operators.changes import IS_NOT_VOID, get_latest_changes
from wardlens.operators.joins import lookup_join, filter_by_keys
from wardlens.schema import CHANGE, CLAIM_FEED, CLAIMS, TEXT, struct
from wardlens.session import run_concurrently
from wardlens.sources.versioned_table import VersionedTable
from wardlens.sources.workspace import cached

_STORED_SCHEMA = StructType(CLAIM_FEED.fields + struct(service_month=TEXT).fields)
_CHANGE_TRACKING_COLUMNS = ("service_month", "member_id")


class ClaimStore:
    """Claims partitioned by service month, each stored with the metadata of its latest change.

    Voided claims are retained as tombstones. Together with the change metadata, this lets the store
    detect a stale change no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark,
            f"{folder}/claims",
            _STORED_SCHEMA,
            "claim_id",
            partition="service_month",
            remembered=["member_id", "change_type"],
            indexed=["claim_id", "member_id"],
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantined_feed", CLAIM_FEED, "feed_id"
        )

    def start_from(self, claims: DataFrame) -> "ClaimStore":
        """Store the claims as the initial version, unless the table already exists."""
        if self.table.latest_version() is None:
            null_change_columns = named_columns(**dict.fromkeys(CHANGE.names, "NULL"))
            self.table.upsert(
                _with_service_month(claims.select("*", *null_change_columns))
            )
        return self

    def apply(self, feed: DataFrame) -> None:
        """Upsert the latest change for each claim, and quarantine changes with a null `claim_id`.

        This is idempotent, and the result doesn't depend on how changes are batched or ordered.
        """
        applied_changes = self.table.read_unmerged(feed).filter("feed_id IS NOT NULL")
        invalid_df = feed.filter("claim_id IS NULL").distinct()
        with cached(
            _with_service_month(get_latest_changes(feed, applied_changes))
        ) as latest_df:
            writes = [
                lambda: self.table.upsert(latest_df),
                lambda: self.quarantine.upsert(invalid_df),
            ]
            run_concurrently(feed.sparkSession, writes)

    def claims(self, version: int | None = None, where: str = "true") -> DataFrame:
        """Read the claims as of a version. A filter on `service_month` prunes partitions."""
        return self.table.read(version, f"{IS_NOT_VOID} AND ({where})").selectExpr(
            *CLAIMS.names
        )

    def changed_claims(self, from_version: int, to_version: int) -> DataFrame:
        """Return `service_month` and `member_id` for rows removed or added between two versions."""
        return (
            self.table.changes(from_version, to_version)
            .filter(IS_NOT_VOID)
            .select(*_CHANGE_TRACKING_COLUMNS)
        )

    def changed_by(self, feed: DataFrame) -> DataFrame:
        """Like `changed_claims`, for rows removed or added by an applied feed's latest changes."""
        history = self.table.changes()
        applied_changes = filter_by_keys(
            history, get_latest_changes(feed), "feed_id"
        ).filter("NOT is_marker")
        affected_df = lookup_join(
            history, applied_changes, ["claim_id", "version"], "left_semi"
        )
        return affected_df.filter(IS_NOT_VOID).select(*_CHANGE_TRACKING_COLUMNS)


def _with_service_month(df: DataFrame) -> DataFrame:
    return df.select("*", *named_columns(service_month=month_label("service_date")))
