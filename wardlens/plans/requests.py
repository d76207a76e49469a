"""Jobs that process the scoring service's request log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.columns import named_columns
from wardlens.functions.dates import utc_day
from wardlens.model.drift import population_stability
from wardlens.model.risk_model import RiskModel
from wardlens.operators import requests
from wardlens.operators.frames import repartition_for_parallelism
from wardlens.plans.training import training_frame
from wardlens.session import run_concurrently
from wardlens.sources.tables import Source, read_table, write_table, write_tables
from wardlens.sources.workspace import checkpoint, output_folder


def request_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse JSON requests into one typed row per record and quarantine malformed payloads."""
    parsed_df = checkpoint(requests.parse_requests(_read_request_log(spark, source)))
    folder = output_folder(spark, output, "requests")
    write_table(
        requests.unreadable_requests(parsed_df), f"{folder}/unreadable_requests"
    )
    return requests.explode_records(parsed_df)


def validate_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each record against the service's rules and list its invalid fields."""
    records_df = requests.explode_records(
        requests.parse_requests(_read_request_log(spark, source))
    )
    validated_df = requests.validate_records(records_df)
    return validated_df.select("request_id", "record_no", "invalid_fields", "is_valid")


def score_request_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score and write valid records; quarantine invalid ones instead of failing their batch."""
    results_df = _parse_and_score_requests(spark, source, model_path)
    outputs = {
        "scored_records": requests.scored_records(results_df),
        "quarantined_requests": requests.get_rejected_input(results_df),
    }
    scored_df, _ = write_tables(outputs, output_folder(spark, output, "requests"))
    return scored_df


def answer_score_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Replay the request log, accepting or rejecting each request as a whole.

    Writes the responses and rejections as JSON and returns the response log.
    """
    outcomes_df = requests.with_request_outcome(
        _parse_and_score_requests(spark, source, model_path)
    )
    folder = output_folder(spark, output, "answers")
    outputs = {
        "answers": requests.build_response_bodies(outcomes_df),
        "refusals": requests.refusals(outcomes_df),
    }
    write_tasks = [
        partial(
            df.write.json, f"{folder}/{name}", mode="overwrite", ignoreNullFields=True
        )
        for name, df in outputs.items()
    ]
    run_concurrently(spark, write_tasks)
    return requests.build_response_log(outcomes_df)


def request_feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily feature drift (PSI) of valid request records against the training data."""
    log_df = _read_request_log(spark, source).select(
        "*", *named_columns(request_day=utc_day("received_at"))
    )
    parsed_df = requests.parse_requests(log_df)
    records_df = requests.explode_records(parsed_df, keep=["request_id", "request_day"])
    # A redelivery repeats the whole request, so deduplicating records counts each request once.
    current_df = records_df.filter(f"size({requests.invalid_fields()}) = 0").distinct()
    return population_stability(
        training_frame(spark, source), current_df, "request_day"
    )


def _read_request_log(spark: SparkSession, source: Source) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, source, "score_requests"))


def _parse_and_score_requests(
    spark: SparkSession, source: Source, model_path: str | None
) -> DataFrame:
    """Parse and score all requests, checkpointing the result to avoid recomputing it per output."""
    model = RiskModel.for_job(spark, source, model_path)
    return checkpoint(
        requests.validate_and_score_requests(_read_request_log(spark, source), model)
    )
