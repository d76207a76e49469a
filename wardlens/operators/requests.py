"""Parse, validate and score JSON scoring requests, and build their responses.

A request's records stay in an array column until a caller explodes them. All transformations are
stateless and shuffle-free, so they run unchanged on streaming DataFrames.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlens.functions import json_text
from wardlens.functions.columns import (
    violated_rules,
    literal,
    named_columns,
    evaluate_once,
    is_in,
    record,
)
from wardlens.functions.measures import sigmoid
from wardlens.model.risk_model import RiskModel, prediction_exprs
from wardlens.schema import CATEGORICAL_FEATURES, CATEGORIES, FEATURES, NUMERIC_FEATURES

BATCH_ENDPOINT = "/predict/batch"
MAX_BATCH_RECORDS = 500

# Inclusive (min, max) bounds for each numeric feature in a request. Amounts must be finite.
FEATURE_LIMITS = {
    "age": (18, 100),
    "chronic_conditions_count": (0, 15),
    "risk_score_baseline": (0, 1),
    "length_of_stay": (1, 60),
    "prior_ed_visits_6m": (0, 30),
    "medication_adherence": (0, 1),
    "allowed_amount": (0, sys.float_info.max),
    "paid_amount": (0, sys.float_info.max),
    "followup_within_7d": (0, 1),
}
INTEGER_FEATURES = (
    "age",
    "chronic_conditions_count",
    "length_of_stay",
    "prior_ed_visits_6m",
    "followup_within_7d",
)

_IS_BATCH = f"endpoint = '{BATCH_ENDPOINT}'"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add `records`, an array of structs with the 13 typed features, or null if parsing fails.

    A payload must be a single valid JSON object and, for the batch endpoint, have an array under
    `records`. Missing or wrongly typed features become null. The raw payload is retained only when
    parsing fails.
    """
    records_json = json_text.get_entry(
        json_text.parse_entries("body", ["records"]), "records"
    )
    tokens = (
        f"CASE WHEN {_IS_BATCH} THEN {json_text.elements(records_json)} "
        f"WHEN {json_text.is_object('body')} THEN array(body) END"
    )
    features = record(
        **{
            name: json_text.as_number(json_text.get_entry("sent", name))
            for name in NUMERIC_FEATURES
        },
        **{
            name: json_text.as_text(json_text.get_entry("sent", name))
            for name in CATEGORICAL_FEATURES
        },
    )
    objects = (
        f"transform({tokens}, token -> {json_text.parse_entries('token', FEATURES)})"
    )
    return (
        requests.select(
            "*", *named_columns(body=evaluate_once(json_text.document("payload")))
        )
        .select(
            "*",
            *named_columns(
                records=evaluate_once(f"transform({objects}, sent -> {features})")
            ),
        )
        .withColumn("payload", expr("if(records IS NULL, payload, NULL)"))
        .drop("body")
    )


def unreadable_requests(parsed: DataFrame) -> DataFrame:
    """Return the raw requests whose payload could not be parsed into a records array."""
    return parsed.filter("records IS NULL").drop("records")


def explode_records(
    parsed: DataFrame, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return one row per record with the `keep` columns, a zero-based `record_no` and its fields."""
    records = parsed.selectExpr(*keep, "posexplode(records) AS (record_no, record)")
    return records.select(*keep, "record_no", "record.*")


def invalid_fields(prefix: str = "") -> str:
    """Build a SQL expression listing the features that are null or fail validation.

    The paid amount may exceed the allowed amount. Use a prefix such as "record." for struct fields.
    """
    rules = {name: _numeric_rule(name, prefix + name) for name in NUMERIC_FEATURES}
    rules |= {
        name: is_in(prefix + name, CATEGORIES[name]) for name in CATEGORICAL_FEATURES
    }
    return violated_rules(rules)


def _numeric_rule(name: str, value: str) -> str:
    min_value, max_value = FEATURE_LIMITS[name]
    conditions = [f"{value} >= {min_value}", f"{value} <= {literal(max_value)}"]
    if name in INTEGER_FEATURES:
        conditions.append(f"{value} = rint({value})")
    return " AND ".join(conditions)


def validate_records(records: DataFrame) -> DataFrame:
    """Add `invalid_fields` and `is_valid` to rows that contain the 13 features."""
    validated = records.select("*", *named_columns(invalid_fields=invalid_fields()))
    return validated.selectExpr("*", "size(invalid_fields) = 0 AS is_valid")


def validate_and_score_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Parse, validate and score requests.

    Each element of `records` has `invalid_fields` and `probability` (null for an invalid record).
    """
    score = sigmoid(model.log_odds_among(CATEGORIES, "sent."))
    validated = record(invalid_fields=invalid_fields("sent."), score=score)
    result = record(
        invalid_fields="checked.invalid_fields",
        probability="if(size(checked.invalid_fields) = 0, checked.score, NULL)",
    )
    results = f"transform(transform(records, sent -> {validated}), checked -> {result})"
    return parse_requests(requests).select(
        *requests.columns, *named_columns(records=evaluate_once(results))
    )


def scored_records(scored_requests: DataFrame) -> DataFrame:
    """Return the prediction for every valid record, even if its request would be rejected."""
    valid_records = explode_records(scored_requests).filter("size(invalid_fields) = 0")
    return valid_records.select(
        "request_id", "record_no", *named_columns(**prediction_exprs())
    )


def get_rejected_input(scored_requests: DataFrame) -> DataFrame:
    """Return unparseable payloads and invalid records, each with a rejection `reason`."""
    exploded = scored_requests.selectExpr(
        "request_id",
        "payload",
        "records IS NULL AS unreadable",
        "posexplode_outer(records) AS (record_no, record)",
    )
    return exploded.filter("unreadable OR size(record.invalid_fields) > 0").selectExpr(
        "request_id",
        "record_no",
        "if(unreadable, 'unreadable', 'invalid') AS reason",
        "record.invalid_fields",
        "payload",
    )


def with_request_outcome(scored_requests: DataFrame) -> DataFrame:
    """Add each request's `outcome`. As in the service, one invalid record rejects the request."""
    outcome = f"""CASE WHEN records IS NULL THEN 'unreadable'
                       WHEN size(records) NOT BETWEEN 1 AND {MAX_BATCH_RECORDS} THEN 'bad_size'
                       WHEN exists(records, one -> size(one.invalid_fields) > 0) THEN 'invalid'
                       ELSE 'scored' END"""
    return scored_requests.select(
        "*", *named_columns(outcome=outcome, record_count="array_size(records)")
    )


def build_response_log(outcomes: DataFrame) -> DataFrame:
    """Return one row per request with its outcome and, if scored, its results in record order."""
    results = (
        f"transform(records, one -> {record(**prediction_exprs('one.probability'))})"
    )
    responses = outcomes.select(
        "*", *named_columns(results=f"if(outcome = 'scored', {results}, NULL)")
    )
    return responses.selectExpr(
        "request_id",
        "outcome",
        "record_count",
        "results.risk_probability AS risk_probabilities",
        "results.risk_bucket AS risk_buckets",
        "get(results, 0).model_version AS model_version",
    )


def build_response_bodies(outcomes: DataFrame) -> DataFrame:
    """Build responses for scored requests: single-prediction fields, or `predictions` for a batch."""
    single_exprs = {
        name: f"if({_IS_BATCH}, NULL, {value})"
        for name, value in prediction_exprs("get(records, 0).probability").items()
    }
    batch_expr = (
        f"transform(records, one -> {record(**prediction_exprs('one.probability'))})"
    )
    return outcomes.filter("outcome = 'scored'").select(
        "request_id",
        *named_columns(
            **single_exprs, predictions=f"if({_IS_BATCH}, {batch_expr}, NULL)"
        ),
    )


def refusals(outcomes: DataFrame) -> DataFrame:
    """Return rejected requests with the reason and the failing fields of each invalid record."""
    error_struct = record(record_no="place", invalid_fields="one.invalid_fields")
    record_errors = f"transform(records, (one, place) -> {error_struct})"
    return outcomes.filter("outcome != 'scored'").selectExpr(
        "request_id",
        "outcome AS reason",
        "record_count",
        f"filter({record_errors}, one -> size(one.invalid_fields) > 0) AS invalid_records",
        "payload",
    )
