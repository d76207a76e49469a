"""Tests for request parsing, validation and scoring. The malformed payloads are synthetic."""

import json
import random
import re

import pytest

from tests.support import (
    collect_sorted,
    make_batch_request,
    constant_model,
    collect_dicts,
    features,
    create_table_df,
    part_files,
    make_request,
    write_source,
)
from wardlens.errors import MissingInput
from wardlens.operators.requests import parse_requests
from wardlens.plans import requests
from wardlens.schema import CATEGORICAL_FEATURES, FEATURES

EDGE_CASE_PAYLOADS = [
    '{"age":1,"age":"2"}',
    '{"age":1,"age":null}',
    '{"age":{"a":1,"a":2},"paid_amount":3}',
    '{"records":[{"age":1}],"records":7}',
    '{"records":7,"records":[{"age":1,"age":2},null,[],"{\\"age\\":5}",3,true]}',
    '{"records":"[{}]"}',
    '{"records":{"age":1}}',
    '{"records":[[{"age":1}]]}',
    '{"\\u0061ge":3,"Age":4,"_age":5,"plan_type":"_\\"\\\\\\u00e9\\n😀"}',
    '{"plan_type":5,"admission_type":true,"diagnosis_group":"","age":"true"}',
    '{"age":1e2,"paid_amount":1e400,"allowed_amount":-1E-400,"length_of_stay":"1e2"}',
    '{"age":"Infinity","paid_amount":"NaN","allowed_amount":" -1.50 "}',
    '{"age":123456789012345678901234567890123456789012345}',
    '{"age":0.1234567890123456789012345678901234567890}',
    '{"age":NaN}',
    '{"age":-Infinity}',
    '{"age":01}',
    '{"age":+1}',
    '{"age":1.}',
    '{"age":1,}',
    '{"x":"a\nb"}',
    '{"x":"\\q"}',
    '{"x":[1,,2]}',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    '{},"end"]',
    '{},"\\u0065nd"]',
    "{} // note",
    " \n{}\t",
    "\ufeff{}",
    "{age:1}",
    '"{}"',
    "null",
    '{"x":"' + '\\"' * 100_000,
    '{"plan_type":"' + '\\"' * 100_000 + '"}',
]


def _reject_json_constant(constant):
    raise ValueError(constant)


def _coerce_feature(name, value):
    if name in CATEGORICAL_FEATURES:
        return value if isinstance(value, str) else None
    if isinstance(value, str):
        return (
            float(value) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", value) else None
        )
    return float(value) if isinstance(value, (int, float)) else None


def parse_in_python(endpoint, payload):
    try:
        body = json.loads(payload, parse_constant=_reject_json_constant)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    records = body.get("records") if endpoint == "/predict/batch" else [body]
    if not isinstance(records, list):
        return None
    records = [record if isinstance(record, dict) else {} for record in records]
    return [
        {name: _coerce_feature(name, record.get(name)) for name in FEATURES}
        for record in records
    ]


def test_parsing_matches_python_json_parser(spark):
    rng = random.Random(3)
    record = {
        "age": 41,
        "paid_amount": "2.5",
        "plan_type": 'G"\\d',
        "x": [1.5, None, {"y": "z"}],
    }
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(4000):
        chars = list(
            json.dumps(
                rng.choice([record, {"records": [record, 1, record], "age": True}])
            )
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randint(0, 2)] = rng.choice(
                ["", *"\"\\{}[],:'\n 0.e-_"]
            )
        payloads.append("".join(chars))
    cases = [
        (endpoint, payload)
        for payload in payloads
        for endpoint in ("/predict", "/predict/batch")
    ]
    rows = [
        make_request(request_id, payload, endpoint)
        for request_id, (endpoint, payload) in enumerate(cases)
    ]
    parsed = collect_dicts(
        parse_requests(create_table_df(spark, "score_requests", rows)).orderBy(
            "request_id"
        )
    )
    mismatches = [
        case
        for case, row in zip(cases, parsed)
        if row["records"] != parse_in_python(*case)
    ]
    assert mismatches == []
    assert len(parsed) == len(cases)


def test_validation_reports_invalid_fields(spark, tmp_path):
    cases = [
        (features(age=68.0, paid_amount=10**7), []),
        (features(age="18", followup_within_7d=True, risk_score_baseline=1), []),
        (features(age=68.5), ["age"]),
        (features(length_of_stay=0, plan_type="gold"), ["length_of_stay", "plan_type"]),
        (features(paid_amount=-0.01), ["paid_amount"]),
        (features(followup_within_7d=0.5), ["followup_within_7d"]),
        ({}, list(FEATURES)),
    ]
    request_log = [
        make_request(request_id, body) for request_id, (body, _) in enumerate(cases)
    ]
    validated_df = requests.validate_requests(
        spark, write_source(tmp_path, score_requests=request_log)
    )
    assert collect_sorted(validated_df) == [
        (n, 0, invalid, not invalid) for n, (_, invalid) in enumerate(cases)
    ]


@pytest.fixture
def service_log(spark, tmp_path):
    request_log = [
        make_request(1, features()),
        make_batch_request(2, [features(), features(age=30)]),
        make_batch_request(3, [features(), features(age=5)]),
        make_batch_request(4, []),
        make_request(5, "age=58"),
    ]
    source = write_source(tmp_path / "in", score_requests=request_log)
    constant_model(0.85).save(spark, source)
    return source


def read_json_lines(directory):
    lines = [
        line for part in part_files(directory) for line in part.read_text().splitlines()
    ]
    return {row.pop("request_id"): row for row in map(json.loads, lines)}


def test_request_scoring_is_all_or_nothing(spark, service_log, tmp_path):
    assert collect_sorted(
        requests.answer_score_requests(spark, service_log, str(tmp_path))
    ) == [
        (1, "scored", 1, [0.85], ["high"], "1.0.0"),
        (2, "scored", 2, [0.85, 0.85], ["high", "high"], "1.0.0"),
        (3, "invalid", 2, None, None, None),
        (4, "bad_size", 0, None, None, None),
        (5, "unreadable", None, None, None, None),
    ]
    prediction = {
        "risk_probability": 0.85,
        "risk_bucket": "high",
        "model_version": "1.0.0",
    }
    assert read_json_lines(tmp_path / "answers") == {
        1: prediction,
        2: {"predictions": [prediction, prediction]},
    }
    rejections = read_json_lines(tmp_path / "refusals")
    assert rejections[3]["invalid_records"] == [
        {"record_no": 1, "invalid_fields": ["age"]}
    ]
    assert rejections[4]["reason"] == "bad_size"
    assert rejections[5] == {"reason": "unreadable", "payload": "age=58"}


def test_bulk_scoring_quarantines_only_invalid_records(spark, service_log, tmp_path):
    scored_df = requests.score_request_records(spark, service_log, str(tmp_path))
    assert collect_sorted(scored_df.select("request_id", "record_no")) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/quarantined_requests")) == [
        (3, 1, "invalid", ["age"], None),
        (5, None, "unreadable", None, "age=58"),
    ]


def test_record_extraction_quarantines_malformed_payloads(spark, service_log, tmp_path):
    assert requests.request_records(spark, service_log, str(tmp_path)).count() == 5
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_requests")
    assert collect_sorted(quarantined_df.select("request_id", "payload")) == [
        (5, "age=58")
    ]


def test_scoring_raises_when_model_is_missing(spark, tmp_path):
    source = write_source(tmp_path, score_requests=[make_request(1, features())])
    with pytest.raises(MissingInput, match="No readmission model"):
        requests.answer_score_requests(spark, source)
