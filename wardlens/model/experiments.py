"""Training with out-of-sample evaluation: holdout, cross-validation and quarterly backtesting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from wardlens.functions.columns import literal, sql_literals, named_columns
from wardlens.functions.measures import sigmoid
from wardlens.model.evaluation import METRICS, classification_metrics
from wardlens.model.risk_model import RiskModel
from wardlens.model.training import FitSpec, fit_model, fit_models
from wardlens.operators.frames import create_small_df, union
from wardlens.operators.joins import lookup_join, with_size_stats
from wardlens.operators.sampling import stratified_folds, stratified_split
from wardlens.schema import (
    BIGINT,
    CATEGORICAL_FEATURES,
    DOUBLE,
    FEATURES,
    INT,
    LABEL,
    NUMERIC_FEATURES,
    struct,
)
from wardlens.session import run_concurrently
from wardlens.sources.workspace import stage

C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
MIN_ROWS_PER_LABEL = 100


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its test set, test metrics, and one test row as a sample request."""

    model: RiskModel
    test_rows: DataFrame
    metrics: dict[str, Any]
    sample_request: dict[str, Any]


def train_and_evaluate(
    df: DataFrame, seed: int, distinct: bool = False
) -> TrainingResult:
    """Train on a stratified 80% of the labelled rows and evaluate on the remaining 20%."""
    split_df = stratified_split(df, LABEL, seed, distinct=distinct)
    stats_df = split_df.selectExpr(
        "count_if(split_name = 'train') AS train", f"avg({LABEL}) AS rate"
    )
    train_df, test_df = (
        split_df.filter(f"split_name = '{split_name}'")
        for split_name in ("train", "test")
    )
    model, stats = run_concurrently(
        df.sparkSession, [partial(fit_model, train_df), stats_df.first]
    )
    sample_df = test_df.select(*FEATURES).orderBy(xxhash64(*FEATURES))
    test_metrics, sample_row = run_concurrently(
        df.sparkSession,
        [classification_metrics(model.score(test_df)).first, sample_df.first],
    )
    metrics = {
        "rows_used_for_training": stats.train,
        "rows_used_for_testing": test_metrics.rows_used,
        "target_prevalence": stats.rate,
        **{name: test_metrics[name] for name in METRICS},
        "feature_columns": list(FEATURES),
    }
    return TrainingResult(model, test_df, metrics, sample_row.asDict())


def compare_models(df: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Compute classification metrics for each named model on the same labelled rows."""
    scored_df = union(
        model.score(df).selectExpr(f"{literal(name)} AS model", "probability", LABEL)
        for name, model in models.items()
    )
    return classification_metrics(scored_df, ["model"])


def cross_validate(
    df: DataFrame, seed: int, num_folds: int = 5, c_values: Sequence[float] = C_VALUES
) -> DataFrame:
    """Cross-validate each regularization value on the same folds and flag the best mean ROC AUC."""
    folds_df = stratified_folds(df, LABEL, seed, num_folds)
    fit_specs = {
        (fold, float(c)): FitSpec(frozenset(range(num_folds)) - {fold}, c)
        for fold in range(num_folds)
        for c in c_values
    }
    # Each row is scored once per C value, so shuffle only the fit index with each score.
    model_keys = [(fold, fit_no) for fit_no, (fold, _) in enumerate(fit_specs)]
    models = dict(
        zip(
            model_keys,
            fit_models(folds_df, "fold", list(fit_specs.values())),
            strict=True,
        )
    )
    scored_df = _score_by_key(folds_df, models, struct(fold=INT, fit_no=INT), on="fold")
    summary_cols = named_columns(
        folds=str(num_folds),
        rows_used="sum(rows_used)",
        mean_auc="avg(roc_auc)",
        min_auc="min(roc_auc)",
        max_auc="max(roc_auc)",
    )
    return (
        classification_metrics(scored_df, ["fit_no"])
        .groupBy(
            *named_columns(
                c=f"double(array({sql_literals(c for _, c in fit_specs)})[fit_no])"
            )
        )
        .agg(*summary_cols)
        .selectExpr("*", "row_number() OVER (ORDER BY mean_auc DESC, c) = 1 AS chosen")
    )


def quarterly_backtest(df: DataFrame) -> DataFrame:
    """Evaluate each quarter with enough history using a model trained on all earlier quarters."""
    dated_df = df.filter("service_date IS NOT NULL")
    quarter_expr = "unix_date(trunc(service_date, 'quarter')) AS quarter"
    dated_df = stage(dated_df.selectExpr(quarter_expr, *FEATURES, LABEL))
    fit_specs = _build_quarterly_fit_specs(dated_df)
    models = dict(
        zip(
            fit_specs,
            fit_models(dated_df, "quarter", list(fit_specs.values())),
            strict=True,
        )
    )
    key_schema = struct(quarter=INT, train_rows=BIGINT)
    scored_df = _score_by_key(dated_df, models, key_schema, on="quarter")
    return classification_metrics(scored_df, key_schema.names).selectExpr(
        "date_from_unix_date(quarter) AS quarter_start",
        "train_rows",
        "rows_used AS test_rows",
        "(true_positives + false_negatives) / rows_used AS test_prevalence",
        "roc_auc",
    )


def _build_quarterly_fit_specs(dated_df: DataFrame) -> dict[tuple[int, int], FitSpec]:
    """Build expanding-window fit specs, keyed by (test quarter, training row count).

    Quarters with fewer than `MIN_ROWS_PER_LABEL` earlier rows of either class are skipped.
    """
    count_cols = named_columns(
        ones=f"count_if({LABEL} = 1)", zeros=f"count_if({LABEL} = 0)"
    )
    fit_specs = {}
    train_quarters = frozenset()
    positives = 0
    negatives = 0
    for quarter, quarter_positives, quarter_negatives in sorted(
        dated_df.groupBy("quarter").agg(*count_cols).collect()
    ):
        if min(positives, negatives) >= MIN_ROWS_PER_LABEL:
            fit_specs[quarter, positives + negatives] = FitSpec(train_quarters)
        train_quarters = train_quarters | {quarter}
        positives = positives + quarter_positives
        negatives = negatives + quarter_negatives
    return fit_specs


def _score_by_key(
    df: DataFrame, models: Mapping[tuple, RiskModel], key_schema: StructType, on: str
) -> DataFrame:
    """Score each row with every fitted model that matches its join key `on`, in a single scan."""
    spark = df.sparkSession
    slope_fields = {f"{name}_slope": DOUBLE for name in NUMERIC_FEATURES}
    coefficient_rows = [
        (
            *key,
            model_no,
            model.base
            - sum(term.slope * term.center for term in model.numeric.values()),
            *(model.slope(name) for name in NUMERIC_FEATURES),
        )
        for model_no, (key, model) in enumerate(models.items())
    ]
    schema = StructType(
        key_schema.fields + struct(model_no=INT, base=DOUBLE, **slope_fields).fields
    )
    effects_df = _category_effects(spark, list(models.values()))
    for name in CATEGORICAL_FEATURES:
        lookup_df = effects_df.filter(f"feature = '{name}'")
        lookup_df = lookup_df.selectExpr(
            f"value AS {name}", f"effects AS {name}_effects"
        )
        df = lookup_join(df, with_size_stats(lookup_df), [name], "left", unique=True)
    log_odds_terms = [
        "base",
        *(f"{name}_slope * {name}" for name in NUMERIC_FEATURES),
        *(f"coalesce({name}_effects[model_no], 0D)" for name in CATEGORICAL_FEATURES),
    ]
    return lookup_join(
        df, create_small_df(spark, coefficient_rows, schema), [on]
    ).select(
        *key_schema.names,
        LABEL,
        *named_columns(probability=sigmoid(" + ".join(log_odds_terms))),
    )


def _category_effects(spark: SparkSession, models: Sequence[RiskModel]) -> DataFrame:
    """Build a lookup table of each category's effect per model, staged so Spark knows its size."""
    effect_rows = [
        (name, value, [model.categorical[name].get(value, 0.0) for model in models])
        for name in CATEGORICAL_FEATURES
        for value in set().union(*(model.categorical[name] for model in models))
    ]
    return stage(
        create_small_df(
            spark, effect_rows, "feature string, value string, effects array<double>"
        )
    )
