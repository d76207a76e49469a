"""Check fitting, holdout training, cross-validation and backtests against brute-force references."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import claim, member, read_json, make_request, write_source
from wardlens.errors import InvalidModel, MissingColumns
from wardlens.model import experiments, newton, preprocessing
from wardlens.model import training as fitting
from wardlens.model.risk_model import RiskModel
from wardlens.operators.sampling import stratified_folds
from wardlens.plans import requests, training
from wardlens.schema import FEATURES, LABEL, NUMERIC_FEATURES
from wardlens.sources.tables import read_table


def load_labelled_rows(spark, source):
    return training.training_frame(spark, source).where(f"{LABEL} IN (0, 1)")


def index_by_term(terms):
    return terms.set_index("term").sort_index()


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_fit_converges_to_minimum_loss(spark, request, tables):
    source = request.getfixturevalue(tables)
    labelled_pdf = load_labelled_rows(spark, source).toPandas()
    fitted_terms = training.fit_readmission_coefficients(spark, source).toPandas()
    reference_terms = brute_force.fit_reference_model(labelled_pdf)
    pd.testing.assert_frame_equal(
        index_by_term(fitted_terms),
        index_by_term(reference_terms),
        rtol=1e-9,
        atol=1e-4,
    )
    assert brute_force.objective(labelled_pdf, fitted_terms) <= brute_force.objective(
        labelled_pdf, reference_terms
    ) * (1 + 1e-10)


def test_high_cardinality_fit_converges_to_minimum_loss(spark, tiny_tables):
    df = load_labelled_rows(spark, tiny_tables).fillna("none")
    df = df.drop("provider_specialty").withColumn("provider_specialty", df.claim_id)
    fitted_terms = fitting.fit_model(df).as_table(spark).toPandas()
    assert len(fitted_terms) > 1024
    df = df.toPandas()
    min_loss = brute_force.objective(df, brute_force.fit_reference_model(df))
    assert brute_force.objective(df, fitted_terms) <= min_loss * (1 + 1e-6)


def test_fit_is_independent_of_partition_count(spark, tiny_tables):
    labelled_df = load_labelled_rows(spark, tiny_tables)
    baseline_model, repartitioned_model = (
        fitting.fit_model(df)
        for df in (labelled_df, labelled_df.repartition(40).checkpoint())
    )
    assert [term.name for term in repartitioned_model.terms] == [
        term.name for term in baseline_model.terms
    ]
    assert np.allclose(
        [term[1:] for term in repartitioned_model.terms],
        [term[1:] for term in baseline_model.terms],
    )


def test_constant_features_get_unit_scale_and_zero_weight(spark, tmp_path):
    claims = [
        claim(length_of_stay=n % 5, readmitted_30d=int(n % 5 > 2)) for n in range(70)
    ]
    source = write_source(tmp_path, members=[member()], claims=claims)
    terms = index_by_term(
        training.fit_readmission_coefficients(spark, source).toPandas()
    )
    assert terms.loc["medication_adherence"].tolist() == pytest.approx(
        [0.9, 1, 0], abs=1e-9
    )
    assert terms.weight["plan_type=Gold"] == pytest.approx(0, abs=1e-9)
    assert terms.weight["length_of_stay"] > 1


@pytest.mark.parametrize("claims", [[], [claim(), claim(readmitted_30d=2)]])
def test_fit_requires_both_classes(spark, tmp_path, claims):
    source = write_source(tmp_path, members=[member()], claims=claims)
    with pytest.raises(InvalidModel, match="both"):
        training.fit_readmission_coefficients(spark, source)


def test_newton_reduces_step_size_on_overshoot():
    def evaluate(candidates):
        losses = {index: np.sqrt(1 + x @ x) for index, x in candidates.items()}
        return {
            index: newton.Derivatives(
                loss, candidates[index] / loss, np.array([[loss**-3]])
            )
            for index, loss in losses.items()
        }

    assert np.allclose(
        newton.minimise(evaluate, [np.array([9.0]), np.array([0.1])], 1e-12), 0
    )


def test_training_frame_reports_missing_columns(spark, tiny_tables, tmp_path):
    for table, dropped_columns in (
        ("members", ["age", "gender"]),
        ("claims", ["paid_amount", LABEL]),
    ):
        df = read_table(spark, tiny_tables, table).drop(*dropped_columns)
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(MissingColumns) as exc_info:
        training.training_frame(spark, str(tmp_path))
    assert sorted(exc_info.value.names) == ["age", "paid_amount", LABEL]


def test_fitted_scaling_and_vocabulary_apply_to_unseen_rows(
    spark, tiny_tables, tmp_path
):
    training.standardize_features(spark, tiny_tables, str(tmp_path))
    training.one_hot_features(spark, tiny_tables, str(tmp_path))
    scaling = preprocessing.Scaling.from_table(
        spark.read.parquet(f"{tmp_path}/scaling")
    )
    ages = load_labelled_rows(spark, tiny_tables).toPandas().age
    scaled_age = (
        spark.range(90, 91).toDF("age").selectExpr(scaling.scaled()["age"]).first()[0]
    )
    assert scaled_age == pytest.approx((90 - ages.mean()) / ages.std(ddof=0))

    vocabulary_df = spark.read.parquet(f"{tmp_path}/vocabulary")
    unseen_df = spark.sql(
        "SELECT 'new' admission_type, string(NULL) diagnosis_group, "
        "'Gold' provider_specialty, 'Gold' plan_type"
    )
    gold_index = (
        vocabulary_df.where("feature = 'plan_type' AND value = 'Gold'").first().position
    )
    assert preprocessing.one_hot_encode(
        unseen_df, vocabulary_df
    ).first().active_indexes == [gold_index]


def test_one_hot_encode_handles_vocabulary_too_large_to_broadcast(
    spark, without_broadcast
):
    row_count = 100_001
    df = spark.range(row_count).selectExpr(
        *(f"id AS {name}" for name in NUMERIC_FEATURES),
        "'Urgent' AS admission_type",
        "lpad(id, 6, '0') AS diagnosis_group",
        "'Hospitalist' AS provider_specialty",
        "'Gold' AS plan_type",
        f"int(id % 2) AS {LABEL}",
    )
    encoded_df = preprocessing.one_hot_encode(df, preprocessing.fit_vocabulary(df))
    match_condition = (
        f"active_indexes = array(0, int(age) + 1, {row_count + 1}, {row_count + 2})"
    )
    assert encoded_df.selectExpr(
        "count(*)", f"count_if({match_condition})"
    ).first() == (row_count, row_count)


def test_fit_save_and_score_with_over_100k_categories(spark, tmp_path):
    df = spark.range(0, 220_000, 1, 4).selectExpr(
        *(f"double(hash(id, '{name}') % 50) AS {name}" for name in NUMERIC_FEATURES),
        "string(id % 3) AS admission_type",
        "string(id DIV 2) AS diagnosis_group",
        "string(id % 499) AS provider_specialty",
        "'Gold' AS plan_type",
        f"int(hash(id) % 100 + age > 30) AS {LABEL}",
    )
    fitting.fit_model(df).save(spark, str(tmp_path))
    model = RiskModel.load(spark, str(tmp_path))
    assert len(model.terms) == 10 + 3 + 110_000 + 499 + 1
    scored_pdf = model.score(df).toPandas()
    class_weights = (
        len(scored_pdf) / 2 / scored_pdf.groupby(LABEL)[LABEL].transform("size")
    )
    residuals = class_weights * (scored_pdf.probability - scored_pdf[LABEL])
    # The gradient is zero at the minimum: each category's L2 term cancels its summed residuals.
    for name, weights in model.categorical.items():
        gradient = residuals.groupby(scored_pdf[name]).sum() + pd.Series(weights)
        assert (gradient.abs() / scored_pdf[name].value_counts() ** 0.5).max() < 1e-3


def test_fit_raises_on_non_convergence(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 2)
    with pytest.raises(InvalidModel, match="did not converge"):
        training.fit_readmission_coefficients(spark, tiny_tables)


def test_holdout_metrics_match_saved_model_on_test_split(
    spark, awkward_tables, tmp_path
):
    metrics = (
        training.train_readmission_model(spark, awkward_tables, str(tmp_path))
        .first()
        .asDict()
    )
    split_pdf = training.stratified_split(spark, awkward_tables).toPandas()
    train_pdf = split_pdf[split_pdf.split_name == "train"]
    test_pdf = split_pdf[split_pdf.split_name == "test"]
    saved_terms = (
        RiskModel.load(spark, f"{tmp_path}/readmission_model")
        .as_table(spark)
        .toPandas()
    )
    reference_terms = brute_force.fit_reference_model(train_pdf)
    pd.testing.assert_frame_equal(
        index_by_term(saved_terms), index_by_term(reference_terms), rtol=1e-9, atol=1e-4
    )

    scores = brute_force.predict_probabilities(test_pdf, saved_terms)
    labels = test_pdf[LABEL].to_numpy()
    predictions = scores >= 0.5
    assert metrics == {
        "rows_used_for_training": len(train_pdf),
        "rows_used_for_testing": math.ceil(len(split_pdf) / 5),
        "target_prevalence": pytest.approx(split_pdf[LABEL].mean()),
        "roc_auc": pytest.approx(brute_force.roc_auc(scores, labels)),
        "accuracy": pytest.approx((predictions == labels).mean()),
        "precision": pytest.approx(labels[predictions].mean()),
        "recall": pytest.approx(predictions[labels == 1].mean()),
        "f1_score": pytest.approx(
            2 * labels[predictions].sum() / (predictions.sum() + labels.sum())
        ),
        "feature_columns": list(FEATURES),
    }
    saved_metrics = read_json(tmp_path / "model_metrics.json")
    assert saved_metrics.pop("generated_at_utc").endswith("+00:00")
    assert saved_metrics == metrics

    sample_request = read_json(tmp_path / "sample_request.json")
    assert sample_request in test_pdf[list(FEATURES)].to_dict("records")
    log_source = write_source(
        tmp_path / "log", score_requests=[make_request(1, sample_request)]
    )
    assert requests.request_records(spark, log_source).first()[2:] == tuple(
        sample_request.values()
    )


def test_loaded_model_scores_match_reference_model(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setenv("MODEL_PATH", str(tmp_path))
    scored_pdf = training.fit_save_load_score(spark, awkward_tables).toPandas()
    members_df, claims_df = (
        read_table(spark, awkward_tables, name) for name in ("members", "claims")
    )
    complete_pdf = (
        claims_df.join(members_df, "member_id").dropna(subset=FEATURES).toPandas()
    )
    reference_terms = brute_force.fit_reference_model(
        load_labelled_rows(spark, awkward_tables).toPandas()
    )
    expected = complete_pdf.assign(
        risk_probability=brute_force.predict_probabilities(
            complete_pdf, reference_terms
        )
    )
    sort_columns = ["claim_id", "risk_probability"]
    actual, expected = (
        pdf.sort_values(sort_columns).risk_probability for pdf in (scored_pdf, expected)
    )
    assert np.allclose(actual, expected, rtol=0, atol=6e-5)
    assert len(RiskModel.load(spark).terms) == len(reference_terms)


def test_released_and_retrained_models_use_same_test_split(spark, awkward_tables):
    comparison_df = training.compare_retrained_model(spark, awkward_tables)
    metrics_by_model = {row.model: row for row in comparison_df.collect()}
    split_pdf = training.stratified_split(spark, awkward_tables).toPandas()
    test_pdf = split_pdf[split_pdf.split_name == "test"]
    terms_by_model = {
        "released": read_table(spark, awkward_tables, "risk_model").toPandas(),
        "retrained": brute_force.fit_reference_model(
            split_pdf[split_pdf.split_name == "train"]
        ),
    }
    assert set(metrics_by_model) == set(terms_by_model)
    for name, terms in terms_by_model.items():
        auc = brute_force.roc_auc(
            brute_force.predict_probabilities(test_pdf, terms), test_pdf[LABEL]
        )
        assert (metrics_by_model[name].rows_used, metrics_by_model[name].roc_auc) == (
            len(test_pdf),
            pytest.approx(auc),
        )


def test_cross_validation_matches_independent_fits(spark, awkward_tables):
    cv_results = (
        training.cross_validate_penalty(spark, awkward_tables).orderBy("c").collect()
    )
    folds_pdf = stratified_folds(
        load_labelled_rows(spark, awkward_tables), LABEL, seed=42, folds=5
    ).toPandas()
    assert [row[:3] for row in cv_results] == [
        (c, 5, len(folds_pdf)) for c in experiments.C_VALUES
    ]
    for row in cv_results:
        fold_aucs = []
        for fold, validation_pdf in folds_pdf.groupby("fold"):
            terms = brute_force.fit_reference_model(
                folds_pdf[folds_pdf.fold != fold], row.c
            )
            scores = brute_force.predict_probabilities(validation_pdf, terms)
            fold_aucs.append(brute_force.roc_auc(scores, validation_pdf[LABEL]))
        assert row[3:6] == pytest.approx(
            (np.mean(fold_aucs), min(fold_aucs), max(fold_aucs)), abs=1e-4
        )
    assert [row for row in cv_results if row.chosen] == [
        max(cv_results, key=lambda row: row.mean_auc)
    ]


def test_backtest_matches_independent_fits(spark, awkward_tables):
    members_df, claims_df = (
        read_table(spark, awkward_tables, name) for name in ("members", "claims")
    )
    df = claims_df.join(members_df, "member_id").dropna(
        subset=[*FEATURES, "service_date"]
    )
    df = (
        df.where(f"{LABEL} IN (0, 1)")
        .toPandas()
        .astype(dict.fromkeys(FEATURES[:9], float))
    )
    quarters = pd.to_datetime(df.service_date).dt.to_period("Q").dt.start_time.dt.date
    expected = []
    for quarter, test_pdf in df.groupby(quarters):
        train_pdf = df[quarters < quarter]
        if min((train_pdf[LABEL] == 0).sum(), train_pdf[LABEL].sum()) >= 100:
            scores = brute_force.predict_probabilities(
                test_pdf, brute_force.fit_reference_model(train_pdf)
            )
            auc = pytest.approx(brute_force.roc_auc(scores, test_pdf[LABEL]), abs=1e-4)
            prevalence = pytest.approx(test_pdf[LABEL].mean())
            expected.append((quarter, len(train_pdf), len(test_pdf), prevalence, auc))
    assert len(expected) > 2
    assert (
        sorted(training.quarterly_retrain_backtest(spark, awkward_tables).collect())
        == expected
    )


def test_backtest_without_history_is_empty(spark, empty_tables):
    assert training.quarterly_retrain_backtest(spark, empty_tables).collect() == []
