"""Jobs that score claims with the released model, evaluate it, and build reports from its scores.

The model location is resolved in this order: the `model_path` argument, MODEL_PATH, the source's
`risk_model` table, then the default folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.columns import named_columns
from wardlens.model import calibration, evaluation, features, insights
from wardlens.model.risk_model import RiskModel, prediction_exprs
from wardlens.schema import LABEL
from wardlens.session import run_concurrently
from wardlens.sources.tables import Source, read_tables, write_table
from wardlens.sources.workspace import output_folder


def score_claims(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score every complete claim, assign it a risk bucket, and write the scores."""
    scores_df = claim_scores(*_load_scoring_inputs(spark, source, model_path))
    return write_table(
        scores_df, f"{output_folder(spark, output, 'scores')}/scored_claims"
    )


def evaluate_released_model(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Evaluate the released model on labelled claims.

    Returns exact ROC AUC, confusion matrix counts, accuracy, precision, recall and F1.
    """
    return evaluation.classification_metrics(
        _score_labelled_claims(spark, source, model_path)
    )


def threshold_sweep(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Compute the flagged claim count, precision and recall at each alert threshold."""
    return evaluation.threshold_sweep(_score_labelled_claims(spark, source, model_path))


def risk_decile_lift(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Compare predicted and observed readmissions by risk decile, with lift and cumulative gain."""
    return evaluation.decile_lift(_score_labelled_claims(spark, source, model_path))


def model_quality_by_segment(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Compute model performance metrics by plan, region, gender and age band."""
    scored_df = _score_labelled_claims(
        spark, source, model_path, "plan_type", "region", "gender", "age"
    )
    return evaluation.quality_by_segment(scored_df)


def approx_monthly_roc_auc(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Estimate monthly ROC AUC from score histograms."""
    return evaluation.approx_monthly_roc_auc(
        _score_labelled_claims(spark, source, model_path, "service_date")
    )


def recalibrate_risk_scores(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Fit a calibration that maps class-balanced scores to readmission probabilities."""
    return calibration.recalibrate(_score_labelled_claims(spark, source, model_path))


def explain_claim_scores(
    spark: SparkSession, source: Source, *, top: int = 3, model_path: str | None = None
) -> DataFrame:
    """Return the `top` features that increase each claim's risk score the most."""
    members, claims, model = _load_scoring_inputs(spark, source, model_path)
    features_df = features.claim_features(members, claims, keep=["claim_id"])
    return insights.explain_scores(features_df, model, top)


def followup_worklist(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Build a ranked outreach list of members whose latest stay is high risk with no follow-up."""
    keep_columns = ["claim_id", "service_date", "followup_within_7d"]
    return insights.followup_worklist(
        _score_claims_by_member(spark, source, model_path, *keep_columns)
    )


def provider_risk_adjusted_readmissions(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Compare each provider's observed readmissions with those expected from patient risk."""
    return insights.risk_adjusted_readmissions(
        _score_labelled_claims(spark, source, model_path, "provider_id")
    )


def cohort_risk_mix(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Aggregate predicted risk and spend on high-risk stays by member cohort."""
    cohort_columns = ["plan_type", "region", "age", "chronic_conditions_count"]
    return insights.cohort_risk_mix(
        _score_claims_by_member(
            spark, source, model_path, *cohort_columns, "paid_amount"
        )
    )


def followup_opportunity(
    spark: SparkSession, source: Source, *, model_path: str | None = None
) -> DataFrame:
    """Estimate where a seven-day follow-up for every patient would most reduce predicted risk."""
    members, claims, model = _load_scoring_inputs(spark, source, model_path)
    keep_columns = ["diagnosis_group", "admission_type", "followup_within_7d"]
    # Also filter before the join, because predicates are not pushed down through a salted join.
    scored_df = features.scored_claims(
        members, claims.filter("followup_within_7d = 0"), model, keep_columns
    )
    return insights.followup_opportunity(scored_df, model)


def read_feature_tables(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Read members and claims without requiring every column; the model checks those it needs."""
    return read_tables(spark, source, "members", "claims", whole=False)


def claim_scores(members: DataFrame, claims: DataFrame, model: RiskModel) -> DataFrame:
    """Score every complete claim with the given model and select the published columns."""
    scored_df = features.scored_claims(members, claims, model, keep=["claim_id"])
    return scored_df.select(
        "claim_id", "member_id", *named_columns(**prediction_exprs())
    )


def _load_scoring_inputs(
    spark: SparkSession, source: Source, model_path: str | None
) -> tuple[DataFrame, DataFrame, RiskModel]:
    load_model = partial(RiskModel.for_job, spark, source, model_path)
    model, tables = run_concurrently(
        spark, [load_model, partial(read_feature_tables, spark, source)]
    )
    return *tables, model


def _score_claims_by_member(
    spark: SparkSession, source: Source, model_path: str | None, *keep_columns: str
) -> DataFrame:
    return features.scored_claims(
        *_load_scoring_inputs(spark, source, model_path), keep_columns, by_member=True
    )


def _score_labelled_claims(
    spark: SparkSession, source: Source, model_path: str | None, *keep_columns: str
) -> DataFrame:
    scored_df = features.scored_claims(
        *_load_scoring_inputs(spark, source, model_path), [LABEL, *keep_columns]
    )
    return scored_df.filter(features.HAS_BINARY_LABEL)
