"""Jobs that prepare training data, and fit, tune and backtest the readmission model."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.columns import named_columns
from wardlens.functions.draws import DEFAULT_SEED
from wardlens.model import experiments, features, preprocessing
from wardlens.model.evaluation import METRICS
from wardlens.model.risk_model import RiskModel, resolve_model_path
from wardlens.model.training import fit_model
from wardlens.operators import sampling
from wardlens.operators.frames import create_small_df
from wardlens.operators.joins import lookup_join
from wardlens.plans.scoring import claim_scores, read_feature_tables
from wardlens.schema import CATEGORICAL_FEATURES, LABEL
from wardlens.sources import files
from wardlens.sources.tables import Source, write_table
from wardlens.sources.workspace import output_folder, stage

MODEL_FOLDER = "readmission_model"
METRICS_FILE = "model_metrics.json"
SAMPLE_REQUEST_FILE = "sample_request.json"

_METRIC_COLUMNS = (
    "rows_used_for_training bigint, rows_used_for_testing bigint, target_prevalence double, "
    f"{', '.join(f'{name} double' for name in METRICS)}, feature_columns array<string>"
)


def training_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Build the training table of complete claims with member features and the label."""
    return features.build_training_df(*read_feature_tables(spark, source))


def stratified_split(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = DEFAULT_SEED,
    test_percent: int = 20,
) -> DataFrame:
    """Randomly split labelled rows into train and test sets of exact size, stratified by label."""
    return sampling.stratified_split(
        _read_labelled_rows(spark, source), LABEL, seed, test_percent
    )


def standardize_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Standardize numeric features, add class weights and write the fitted scaling parameters."""
    labelled_df = _read_labelled_rows(spark, source)
    scaling, balance = preprocessing.fit_scaling(labelled_df)
    write_table(
        scaling.as_table(spark), f"{output_folder(spark, output, 'features')}/scaling"
    )
    return labelled_df.select(
        "claim_id",
        *named_columns(**scaling.scaled()),
        LABEL,
        *named_columns(class_weight=balance.weight()),
    )


def one_hot_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and write the category vocabulary, then one-hot encode all claims, complete or not."""
    members, claims = read_feature_tables(spark, source)
    vocabulary = write_table(
        preprocessing.fit_vocabulary(features.get_labelled_rows(members, claims)),
        f"{output_folder(spark, output, 'features')}/vocabulary",
    )
    joined_df = lookup_join(
        claims, members.select("member_id", "plan_type"), ["member_id"], "left"
    )
    return preprocessing.one_hot_encode(
        joined_df.select("claim_id", *CATEGORICAL_FEATURES), vocabulary
    )


def fit_readmission_coefficients(
    spark: SparkSession, source: Source, *, c: float = 1.0
) -> DataFrame:
    """Fit class-balanced logistic regression on all labelled claims and return the coefficients."""
    return _fit_on_all_labelled_rows(spark, source, c).as_table(spark)


def fit_save_load_score(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save the model, reload it as a scoring job would, and use it to score all claims.

    The model is saved to `model_path`, falling back to MODEL_PATH, then to an output subfolder.
    """
    folder = resolve_model_path(
        model_path, f"{output_folder(spark, output, 'model')}/{MODEL_FOLDER}"
    )
    _fit_on_all_labelled_rows(spark, source).save(spark, folder)
    return claim_scores(
        *read_feature_tables(spark, source), RiskModel.load(spark, folder)
    )


def train_readmission_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
    metrics_path: str | None = None,
    sample_request_path: str | None = None,
) -> DataFrame:
    """Train and evaluate on an 80/20 split, then save the model, metrics and a sample request."""
    metrics = train_and_save(
        *read_feature_tables(spark, source),
        output_folder(spark, output, "model"),
        seed,
        model_path=model_path,
        metrics_path=metrics_path,
        sample_request_path=sample_request_path,
    )
    return create_small_df(spark, [list(metrics.values())], _METRIC_COLUMNS)


def compare_retrained_model(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Compare a retrained model with the released model on the same holdout set."""
    released = RiskModel.for_job(spark, source, model_path)
    run = experiments.train_and_evaluate(_read_labelled_rows(spark, source), seed)
    return experiments.compare_models(
        run.test_rows, {"released": released, "retrained": run.model}
    )


def cross_validate_penalty(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED, folds: int = 5
) -> DataFrame:
    """Tune the regularization strength with stratified cross-validation."""
    return experiments.cross_validate(_read_labelled_rows(spark, source), seed, folds)


def quarterly_retrain_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest retraining by evaluating each quarter with a model trained on all earlier claims."""
    return experiments.quarterly_backtest(
        _read_labelled_rows(spark, source, keep=["service_date"])
    )


def train_and_save(
    members: DataFrame,
    claims: DataFrame,
    folder: str,
    seed: int,
    *,
    model_path: str | None = None,
    metrics_path: str | None = None,
    sample_request_path: str | None = None,
    unique_ids: bool = False,
) -> dict[str, Any]:
    """Train the model, save it with its metrics and a sample request, and return the metrics.

    Artifacts without an explicit path are written under `folder`. Set `unique_ids` only if both
    tables have been verified to have unique IDs, which rules out duplicate training rows.
    """
    spark = claims.sparkSession
    run = experiments.train_and_evaluate(
        features.get_labelled_rows(members, claims), seed, unique_ids
    )
    run.model.save(spark, model_path or f"{folder}/{MODEL_FOLDER}")
    files.write_report(spark, metrics_path or f"{folder}/{METRICS_FILE}", run.metrics)
    sample_request_path = sample_request_path or f"{folder}/{SAMPLE_REQUEST_FILE}"
    files.write_json(spark, sample_request_path, run.sample_request)
    return run.metrics


def _read_labelled_rows(
    spark: SparkSession, source: Source, keep: Sequence[str] = ()
) -> DataFrame:
    return features.get_labelled_rows(*read_feature_tables(spark, source), keep)


def _fit_on_all_labelled_rows(
    spark: SparkSession, source: Source, c: float = 1.0
) -> RiskModel:
    return fit_model(stage(_read_labelled_rows(spark, source).drop("claim_id")), c)
