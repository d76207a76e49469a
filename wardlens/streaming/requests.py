"""Streaming queries over scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from wardlens.functions.bands import RISK_BUCKETS, risk_bucket
from wardlens.functions.columns import named_columns
from wardlens.functions.dates import utc_hour
from wardlens.model.risk_model import RiskModel
from wardlens.operators.frames import repartition_for_parallelism
from wardlens.operators.requests import (
    validate_and_score_requests,
    get_rejected_input,
    scored_records,
)
from wardlens.schema import BIGINT, DOUBLE, INT, PREDICTION, TEXT, TIMESTAMP, struct
from wardlens.sources.versioned_table import VersionedTable
from wardlens.sources.workspace import cached
from wardlens.streaming.repeats import deduplicate_stream
from wardlens.streaming.sinks import (
    append_batches,
    start_upsert_stream,
    read_appended,
    start,
)

_RECORD_KEY = struct(request_id=BIGINT, record_no=INT)
_ERROR_SCHEMA = struct(reason=TEXT, invalid_fields=ArrayType(TEXT), payload=TEXT)

# SQL expressions for one processed request's contribution to each hourly count.
_HOURLY_COUNTS = {
    "requests": "1",
    "unreadable_requests": "int(records IS NULL)",
    "invalid_records": "array_size(filter(records, one -> size(one.invalid_fields) > 0))",
    **{
        f"{bucket}_records": (
            f"array_size(filter(records, one -> {risk_bucket('one.probability')} = '{bucket}'))"
        )
        for bucket in RISK_BUCKETS
    },
}


def score_requests(
    requests_df: DataFrame, model: RiskModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Score each valid record as it arrives, and quarantine the rest with rejection reasons."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_and_score_requests(repartition_for_parallelism(batch_df), model)
        ) as results_df:
            tables = {
                "live_scores": scored_records(results_df),
                "live_quarantine": get_rejected_input(results_df),
            }
            append_batches(tables, folder, batch_id)

    return start(requests_df, write_batch, f"{folder}/live_scores_progress", every)


def live_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores that `score_requests` has written so far."""
    schema = StructType(_RECORD_KEY.fields + PREDICTION.fields)
    return read_appended(spark, f"{folder}/live_scores", schema)


def live_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the payloads and records that `score_requests` has quarantined so far."""
    schema = StructType(_RECORD_KEY.fields + _ERROR_SCHEMA.fields)
    return read_appended(spark, f"{folder}/live_quarantine", schema)


def hourly_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the hourly risk table maintained by `track_hourly_risk`."""
    count_fields = dict.fromkeys(_HOURLY_COUNTS, BIGINT)
    schema = struct(hour_start=TIMESTAMP, **count_fields, mean_probability=DOUBLE)
    return VersionedTable(spark, f"{folder}/hourly_risk_mix", schema, "hour_start")


def track_hourly_risk(
    requests_df: DataFrame, model: RiskModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate request volume, rejected input and risk bucket counts per UTC hour.

    Each request is reduced to its counts before deduplication to avoid shuffling payloads.
    """
    probability_sum = "aggregate(records, 0D, (so_far, one) -> so_far + coalesce(one.probability, 0D))"
    counts_df = validate_and_score_requests(requests_df, model).select(
        "request_id",
        *named_columns(
            hour_start=utc_hour("received_at"), risk=probability_sum, **_HOURLY_COUNTS
        ),
    )
    scored_count = " + ".join(f"{bucket}_records" for bucket in RISK_BUCKETS)
    measures = named_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in _HOURLY_COUNTS},
        mean_probability=f"try_divide(sum(risk), sum({scored_count}))",
    )
    hourly_df = (
        deduplicate_stream(counts_df, ["request_id"])
        .groupBy("hour_start")
        .agg(*measures)
    )
    return start_upsert_stream(
        hourly_table(requests_df.sparkSession, folder), hourly_df, every
    )
