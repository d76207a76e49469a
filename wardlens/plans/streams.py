"""Jobs that process all available data on a stream and return its output table.

Rerunning a job with the same `output` resumes from its checkpoint and processes only new data. To
run a stream continuously, call the function in `wardlens.streaming` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.model.risk_model import RiskModel
from wardlens.operators.frames import cast_decimals_to_double
from wardlens.sources.claim_store import ClaimStore
from wardlens.sources.tables import Source, read_table
from wardlens.sources.workspace import output_folder
from wardlens.streaming import claims, requests
from wardlens.streaming.arrivals import stream_table


def score_request_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None
) -> DataFrame:
    """Score streaming requests and quarantine invalid records."""
    folder = output_folder(spark, output, "stream")
    model = RiskModel.for_job(spark, source, model_path)
    stream_df = stream_table(spark, source, "score_requests", folder)
    requests.score_requests(stream_df, model, folder).awaitTermination()
    return requests.live_scores(spark, folder)


def stream_hourly_risk_mix(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None
) -> DataFrame:
    """Aggregate request volume, invalid input and risk bucket counts by hour."""
    folder = output_folder(spark, output, "stream")
    model = RiskModel.for_job(spark, source, model_path)
    stream_df = stream_table(spark, source, "score_requests", folder)
    requests.track_hourly_risk(stream_df, model, folder).awaitTermination()
    return requests.hourly_table(spark, folder).read()


def stream_merge_claim_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change stream into the claim store, handling late and duplicate changes."""
    folder = output_folder(spark, output, "stream")
    store = ClaimStore(spark, folder).start_from(read_table(spark, source, "claims"))
    claims.merge_feed(
        stream_table(spark, source, "claim_feed", folder), store
    ).awaitTermination()
    return store.claims()


def stream_utilization_monthly(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally update the monthly mart from streaming claims, with no cutoff for late data."""
    folder = output_folder(spark, output, "stream")
    stream_df = stream_table(spark, source, "claims", folder)
    claims.track_utilization(stream_df, folder).awaitTermination()
    return cast_decimals_to_double(claims.monthly_mart(spark, folder).read())


def stream_validate_claim_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Route claims to the accepted or quarantine table and return validation results for both."""
    folder = output_folder(spark, output, "stream")
    stream_df = stream_table(spark, source, "claim_feed", folder)
    claims.validate_feed(
        stream_df, read_table(spark, source, "members"), folder
    ).awaitTermination()
    accepted = claims.accepted_changes(spark, folder).selectExpr(
        "*", "array() AS failed_checks"
    )
    return (
        claims.quarantined_changes(spark, folder)
        .union(accepted)
        .selectExpr(
            "feed_id",
            "claim_id",
            "failed_checks",
            "size(failed_checks) = 0 AS accepted",
        )
    )


def stream_score_claims(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None
) -> DataFrame:
    """Enrich a stream of new and corrected claims with member features and score them."""
    folder = output_folder(spark, output, "stream")
    model = RiskModel.for_job(spark, source, model_path)
    stream_df = stream_table(spark, source, "claim_feed", folder)
    members = read_table(spark, source, "members")
    claims.score_feed(stream_df, members, model, folder).awaitTermination()
    return claims.scored_changes(spark, folder)
