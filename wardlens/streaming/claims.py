"""Streaming queries over claims and the claim change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from wardlens.functions.columns import named_columns
from wardlens.functions.dates import month_label
from wardlens.model.features import scored_claims
from wardlens.model.risk_model import RiskModel, prediction_exprs
from wardlens.operators.changes import IS_NOT_VOID
from wardlens.operators.frames import union
from wardlens.operators.marts import MONTHLY_MEASURES, UTILIZATION_MONTHLY
from wardlens.operators.quarantine import IS_ACCEPTED, check_changes
from wardlens.schema import BIGINT, CLAIM_FEED, PREDICTION, TEXT, struct
from wardlens.sources.claim_store import ClaimStore
from wardlens.sources.versioned_table import VersionedTable
from wardlens.sources.workspace import cached
from wardlens.streaming.repeats import deduplicate_stream
from wardlens.streaming.sinks import (
    append_batches,
    start_upsert_stream,
    read_appended,
    start,
)

_CHANGE_KEYS = struct(feed_id=BIGINT, claim_id=TEXT, member_id=TEXT)
_SCORED = StructType(_CHANGE_KEYS.fields + PREDICTION.fields)
_QUARANTINED = StructType(
    CLAIM_FEED.fields + struct(failed_checks=ArrayType(TEXT)).fields
)


def merge_feed(
    feed_df: DataFrame, store: ClaimStore, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of changes into the claim store, which ignores stale changes."""
    return start(
        feed_df,
        lambda batch_df, _: store.apply(batch_df),
        f"{store.table.folder}_progress",
        every,
    )


def validate_feed(
    feed_df: DataFrame, members_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Route each new or corrected claim to the accepted or quarantine table exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            checked_df = check_changes(batch_df, members_df)
            tables = {
                "accepted_changes": checked_df.filter(IS_ACCEPTED).drop(
                    "failed_checks"
                ),
                "quarantined_changes": checked_df.filter(f"NOT {IS_ACCEPTED}"),
            }
            append_batches(tables, folder, batch_id)

    return start(
        _deduplicate_changes(feed_df),
        write_batch,
        f"{folder}/validation_progress",
        every,
    )


def accepted_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the changes that `validate_feed` has accepted so far."""
    return read_appended(spark, f"{folder}/accepted_changes", CLAIM_FEED)


def quarantined_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the changes that `validate_feed` has quarantined so far, with their failed checks."""
    return read_appended(spark, f"{folder}/quarantined_changes", _QUARANTINED)


def score_feed(
    feed_df: DataFrame,
    members_df: DataFrame,
    model: RiskModel,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each version of a claim exactly once, using its member's features."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scored_df = scored_claims(
                members_df, batch_df, model, keep=["feed_id", "claim_id"]
            )
            output_df = scored_df.select(
                *_CHANGE_KEYS.names, *named_columns(**prediction_exprs())
            )
            append_batches({"scored_changes": output_df}, folder, batch_id)

    return start(
        _deduplicate_changes(feed_df),
        write_batch,
        f"{folder}/scored_changes_progress",
        every,
    )


def scored_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores that `score_feed` has written so far."""
    return read_appended(spark, f"{folder}/scored_changes", _SCORED)


def monthly_mart(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the monthly utilization table maintained by `track_utilization`."""
    schema = UTILIZATION_MONTHLY.schema
    return VersionedTable(
        spark, f"{folder}/live_utilization_monthly", schema, "service_month"
    )


def track_utilization(
    claims_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly mart as claims arrive.

    Streaming aggregations don't support exact distinct counts. Instead, a member's first claim in a
    month emits an extra row with only the month and member ID, and those rows are counted.
    """
    with_month_df = claims_df.select(
        "*", *named_columns(service_month=month_label("service_date"))
    )
    dedup_keys = ["service_month", "member_id"]
    member_months_df = deduplicate_stream(with_month_df.select(*dedup_keys), dedup_keys)
    measures = named_columns(**MONTHLY_MEASURES, unique_members="count(member_id)")
    monthly_df = (
        union([with_month_df.drop("member_id"), member_months_df])
        .groupBy("service_month")
        .agg(*measures)
    )
    return start_upsert_stream(
        monthly_mart(claims_df.sparkSession, folder), monthly_df, every
    )


def _deduplicate_changes(feed_df: DataFrame) -> DataFrame:
    """Filter out voids and deduplicate submissions and corrections by `feed_id`."""
    return deduplicate_stream(feed_df.filter(IS_NOT_VOID), ["feed_id"])
