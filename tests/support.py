"""Test row factories and result comparison helpers. All data here is synthetic."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.model.risk_model import RiskModel, Term
from wardlens.operators.frames import create_small_df
from wardlens.schema import CLAIMS, TABLES

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)


def member(member_id="M1", **changes):
    return {
        "member_id": member_id,
        "age": 52,
        "gender": "F",
        "region": "Midwest",
        "plan_type": "Gold",
        "chronic_conditions_count": 2,
        "risk_score_baseline": Decimal("0.4100"),
        "enrollment_date": date(2021, 5, 17),
        **changes,
    }


def claim(claim_id="C1", member_id="M1", **changes):
    return {
        "claim_id": claim_id,
        "member_id": member_id,
        "service_date": date(2025, 3, 4),
        "discharge_date": date(2025, 3, 6),
        "provider_id": "P1",
        "provider_name": "Lakeside Clinic",
        "provider_specialty": "Hospitalist",
        "diagnosis_group": "Oncology",
        "procedure_group": "Imaging",
        "admission_type": "Urgent",
        "length_of_stay": 2,
        "prior_ed_visits_6m": 1,
        "medication_adherence": Decimal("0.900"),
        "followup_within_7d": 1,
        "allowed_amount": Decimal("1500.00"),
        "paid_amount": Decimal("1200.00"),
        "readmitted_30d": 0,
        **changes,
    }


def make_change_record(feed_id, minute, change_type, claim_id, **changes):
    claim_fields = (
        dict.fromkeys(CLAIMS.names) if change_type == "void" else claim(**changes)
    )
    metadata = {
        "feed_id": feed_id,
        "changed_at": BASE_TIMESTAMP + timedelta(minutes=minute),
    }
    return {
        **metadata,
        "change_type": change_type,
        **claim_fields,
        "claim_id": claim_id,
    }


def features(**changes):
    return {
        "age": 71,
        "chronic_conditions_count": 4,
        "risk_score_baseline": 0.66,
        "length_of_stay": 6,
        "prior_ed_visits_6m": 1,
        "medication_adherence": 0.58,
        "allowed_amount": 8200.0,
        "paid_amount": 6100.5,
        "followup_within_7d": 0,
        "admission_type": "Emergency",
        "diagnosis_group": "Nephrology",
        "provider_specialty": "Internal Medicine",
        "plan_type": "Bronze",
        **changes,
    }


def make_request(request_id, body, endpoint="/predict", minute=0):
    return {
        "request_id": request_id,
        "received_at": BASE_TIMESTAMP + timedelta(minutes=minute),
        "endpoint": endpoint,
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_batch_request(request_id, records, minute=0):
    return make_request(request_id, {"records": records}, "/predict/batch", minute)


def make_file_lines(file_name, lines):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def constant_model(probability):
    return RiskModel(
        [Term("intercept", 0.0, 1.0, math.log(probability / (1 - probability)))]
    )


def create_table_df(spark, table, rows):
    schema = TABLES[table]
    return create_small_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_source(folder, **tables):
    for table, rows in tables.items():
        write_rows(f"{folder}/{table}.parquet", table, rows)
    return str(folder)


def evaluate_expression(spark, expression, values, data_type):
    """Evaluate a SQL expression for each input value, exposed as column `x`."""
    df = create_small_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted(df):
    """Collect rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def connect_duckdb(folder):
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def _duckdb_type(spark_type):
    if spark_type.startswith("array<"):
        return _duckdb_type(spark_type[6:-1]) + "[]"
    return _DUCKDB_TYPES.get(spark_type, spark_type.upper())


def _round_if_float(value):
    if isinstance(value, (list, tuple)):
        return [_round_if_float(item) for item in value]
    return round(value, 5) + 0.0 if isinstance(value, float) else value


def _close(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-10)
    return actual == expected


def _normalize_to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def assert_matches_sql(df, connection, sql, ordered=False):
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert [(name, _duckdb_type(data_type)) for name, data_type in df.dtypes] == [
        tuple(column[:2]) for column in expected_schema
    ]
    actual = [tuple(map(_normalize_to_utc, row)) for row in df.collect()]
    expected = connection.execute(sql).fetchall()
    if not ordered:
        for rows in (actual, expected):
            rows.sort(key=lambda row: repr(_round_if_float(row)))
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _close(*pair)][:3] == []


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark):
    """Yield a dict populated on exit with the block's `read` (from files), `shuffled` and `written` row counts."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict skipped stages first. They ran no tasks, and no other stages may be missing.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert len(stage_ids) - len(stages) <= sum(
        store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["written"] = sum(stage.outputRecords() for stage in stages)


def read_json(path):
    return json.loads(Path(path).read_text())


def part_files(folder):
    return sorted(Path(folder).glob("part-*"))
