"""Tests for model loading, scoring, evaluation and recalibration."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    collect_sorted,
    make_change_record,
    claim,
    constant_model,
    connect_duckdb,
    evaluate_expression,
    features,
    member,
    physical_plan,
    make_request,
    write_source,
)
from wardlens.errors import InvalidModel, MissingColumns, MissingInput
from wardlens.functions.columns import record
from wardlens.model import calibration, evaluation
from wardlens.model.risk_model import (
    RiskModel,
    Term,
    resolve_model_path,
    prediction_exprs,
)
from wardlens.operators.frames import create_small_df
from wardlens.plans import requests, scoring, scoring_sql, streams, training
from wardlens.session import settings


def make_scored_df(spark, rows, score_col="probability"):
    return create_small_df(spark, rows, f"{score_col} double, readmitted_30d int")


@pytest.mark.parametrize(
    "terms",
    [
        [],
        [Term("age", 0.0, 1.0, math.nan)],
        [Term("unused", math.inf, 1.0, 0.0)],
        [Term("age", None, 1.0, 0.0)],
        [Term("age", 0.0, 1.0, 1.0)] * 2,
    ],
)
def test_rejects_invalid_models(terms):
    with pytest.raises(InvalidModel):
        RiskModel(terms)


def test_saved_model_overwrites_previous_and_round_trips(spark, tmp_path):
    terms = (Term("age", 1 / 3, 0.0, -1e-17), Term("plan_type=a=b", 0.0, 1.0, 0.1))
    RiskModel([Term("intercept", 0.0, 1.0, 1.0)]).save(spark, str(tmp_path))
    RiskModel(terms).save(spark, str(tmp_path))
    assert RiskModel.load(spark, str(tmp_path)).terms == terms
    with pytest.raises(MissingInput, match="No readmission model"):
        RiskModel.load(spark, f"{tmp_path}/elsewhere")
    with pytest.raises(
        MissingColumns, match="chronic_conditions_count, risk_score_baseline"
    ):
        RiskModel(terms).score(spark.range(1).toDF("age"))


def test_model_path_resolves_argument_then_env_var_then_default(monkeypatch):
    monkeypatch.delenv("MODEL_PATH", raising=False)
    assert resolve_model_path() == "models/readmission_model"
    monkeypatch.setenv("MODEL_PATH", "set")
    assert (resolve_model_path(), resolve_model_path("given")) == ("set", "given")


def test_scoring_loads_trained_model_from_configured_path(
    spark, tiny_tables, tmp_path, monkeypatch
):
    model_path = f"{tmp_path}/trained"
    expected = collect_sorted(
        training.fit_save_load_score(spark, tiny_tables, model_path=model_path)
    )
    assert collect_sorted(scoring.score_claims(spark, tiny_tables)) != expected
    assert (
        collect_sorted(scoring.score_claims(spark, tiny_tables, model_path=model_path))
        == expected
    )
    monkeypatch.setenv("MODEL_PATH", model_path)
    assert collect_sorted(scoring.score_claims(spark, tiny_tables)) == expected
    with pytest.raises(MissingInput, match="elsewhere"):
        scoring.score_claims(spark, tiny_tables, model_path=f"{tmp_path}/elsewhere")


@pytest.mark.parametrize(
    "job",
    [
        requests.score_request_records,
        streams.score_request_stream,
        streams.stream_score_claims,
    ],
    ids=lambda job: job.__name__,
)
def test_request_and_streaming_jobs_accept_model_path(spark, tmp_path, job):
    request_log = [make_request(1, features())]
    claim_feed = [make_change_record(1, 0, "submit", "C")]
    source = write_source(
        tmp_path, members=[member()], score_requests=request_log, claim_feed=claim_feed
    )
    constant_model(0.85).save(spark, f"{tmp_path}/model")
    scores_df = job(spark, source, model_path=f"{tmp_path}/model")
    assert collect_sorted(scores_df.select("risk_probability", "risk_bucket")) == [
        (0.85, "high")
    ]


def test_rejects_infinite_amounts(spark, tmp_path):
    payload = make_request(1, features(allowed_amount=777, paid_amount=777))["payload"]
    source = write_source(
        tmp_path, score_requests=[make_request(1, payload.replace("777", "1e999"))]
    )
    constant_model(0.5).save(spark, source)
    assert requests.answer_score_requests(spark, source).first().outcome == "invalid"
    invalid_fields = requests.validate_requests(spark, source).first().invalid_fields
    assert invalid_fields == ["allowed_amount", "paid_amount"]


@pytest.mark.parametrize(
    "limit, join", [("10m", "BroadcastHashJoin"), ("20k", "SortMergeJoin")]
)
def test_high_cardinality_category_join_respects_broadcast_threshold(
    spark, tiny_tables, limit, join
):
    released_model = RiskModel.load(spark, tiny_tables)
    tables = scoring.read_feature_tables(spark, tiny_tables)
    unmatched_terms = [
        Term(f"diagnosis_group=stray {i}", 0.0, 1.0, 9.0) for i in range(20_000)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        scores_df = scoring.claim_scores(
            *tables, RiskModel([*unmatched_terms, *released_model.terms])
        )
        assert f"{join} [diagnosis_group" in physical_plan(scores_df)
        assert collect_sorted(scores_df) == collect_sorted(
            scoring.claim_scores(*tables, released_model)
        )


def test_risk_buckets_use_unrounded_probability(spark):
    assert evaluate_expression(
        spark, record(**prediction_exprs("x")), [0.29996, 0.3, 0.59996, 0.6], "double"
    ) == [
        (0.3, "low", "1.0.0"),
        (0.3, "medium", "1.0.0"),
        (0.6, "medium", "1.0.0"),
        (0.6, "high", "1.0.0"),
    ]


def test_decision_threshold_is_inclusive_and_zero_denominators_give_zero(spark):
    positive_metrics = evaluation.classification_metrics(
        make_scored_df(spark, [(0.5, 1)])
    ).first()
    assert positive_metrics == (1, 1, 0, 0, 0, None, 1.0, 1.0, 1.0, 1.0)
    negative_metrics = evaluation.classification_metrics(
        make_scored_df(spark, [(0.4, 1), (0.4, 0)])
    ).first()
    assert negative_metrics == (2, 0, 0, 1, 1, 0.5, 0.5, 0.0, 0.0, 0.0)


def test_roc_auc_is_exact_across_partitions_with_ties_and_near_ties(spark):
    rng = np.random.default_rng(5)
    scores = np.r_[
        np.full(1000, 0.25), 0.25 + rng.random(1000) * 1e-9, rng.random(998), 0, 1
    ]
    labels = (rng.random(3000) < scores).astype(int)
    scored_df = make_scored_df(spark, zip(scores.tolist(), labels.tolist()))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        auc = evaluation.classification_metrics(scored_df).first().roc_auc
    assert auc == pytest.approx(brute_force.roc_auc(scores, labels), abs=1e-14)


def test_sweep_thresholds_are_inclusive(spark):
    at_threshold = [(percent / 100, 1) for percent in range(101)]
    below_threshold = [
        (math.nextafter(percent / 100, 0), 0) for percent in range(1, 101)
    ]
    sweep = sorted(
        evaluation.threshold_sweep(
            make_scored_df(spark, at_threshold + below_threshold)
        ).collect()
    )
    assert [row[:3] for row in sweep] == [
        (t, 201 - 2 * t, 101 - t) for t in range(1, 100)
    ]


def test_tied_contributions_follow_feature_order(spark, tmp_path):
    claims = [claim("C1", length_of_stay=1), claim("C2", length_of_stay=3)] * 7
    source = write_source(tmp_path, members=[member()], claims=claims)
    model = RiskModel(
        [Term("length_of_stay", 0.0, 1.0, 0.5), Term("age", 3.0, 7.0, 0.1)]
    )
    model.save(spark, source)
    actual = {
        row[0]: row[3:] for row in scoring.explain_claim_scores(spark, source).collect()
    }
    assert actual == {
        "C1": (["age", "chronic_conditions_count", "risk_score_baseline"], [0, 0, 0]),
        "C2": (["length_of_stay", "age", "chronic_conditions_count"], [0.5, 0, 0]),
    }


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_recalibration_finds_maximum_likelihood_estimate(spark, request, tables):
    source = request.getfixturevalue(tables)
    result = scoring.recalibrate_risk_scores(spark, source).first()
    sql = f"SELECT {scoring_sql.LOG_ODDS}, y FROM ({scoring_sql.LABELLED_SCORES})"
    z, y = np.array(connect_duckdb(source).execute(sql).fetchall()).T
    raw_probs = brute_force.sigmoid(z)
    calibrated_probs = brute_force.sigmoid(result.intercept + result.slope * z)
    assert (
        np.mean(calibrated_probs - y),
        np.mean((calibrated_probs - y) * z),
    ) == pytest.approx((0, 0), abs=1e-11)
    brier_scores = np.mean((raw_probs - y) ** 2), np.mean((calibrated_probs - y) ** 2)
    assert result[3:] == pytest.approx(
        (y.mean(), raw_probs.mean(), y.mean(), *brier_scores), abs=1e-11
    )
    assert result.rows_used == len(y)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0.1, 1), (0.7, 1)],
        [(0.3, 0), (0.3, 1)],
        [(-1.0, 1), (1.0, 0)],
        [(-1.0, 0), (0.0, 0), (0.0, 1), (1.0, 1)],
    ],
)
def test_recalibration_returns_null_without_unique_finite_mle(spark, rows):
    result = calibration.recalibrate(make_scored_df(spark, rows, "log_odds")).first()
    assert (result.intercept, result.slope, result.mean_after, result.brier_after) == (
        None,
    ) * 4
    assert result.rows_used == len(rows)


def test_recalibration_handles_near_separation_and_extreme_outliers(spark):
    rows = [(float(z), int(z > 0)) for z in [*range(-50, 50), 5000]] + [
        (0.5, 1),
        (0.501, 0),
    ]
    result = calibration.recalibrate(make_scored_df(spark, rows, "log_odds")).first()
    assert result.mean_after == pytest.approx(result.observed_rate, abs=1e-11)
