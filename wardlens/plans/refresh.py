"""End-to-end pipelines: validate, apply the quality gate, train the model and publish the marts.

Every stage overwrites its outputs and never appends, so an interrupted run is safe to rerun.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.errors import DataValidationError
from wardlens.functions.columns import named_columns
from wardlens.functions.draws import DEFAULT_SEED
from wardlens.operators.frames import merge_summaries, create_small_df
from wardlens.operators.marts import COHORT_ANALYSIS, MARTS, UTILIZATION_MONTHLY
from wardlens.operators.validation import validate
from wardlens.plans import quality, synthetic, training
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.published_marts import publish_marts, read_marts
from wardlens.sources.tables import Source, resolve_table_path, read_tables
from wardlens.sources.workspace import output_folder, stage

_TRAINING_OUTPUTS = (
    training.MODEL_FOLDER,
    training.METRICS_FILE,
    training.SAMPLE_REQUEST_FILE,
)
_STAGE_COLUMNS = "stage_no int, stage string, outcome string, failed_checks array<string>, outputs_written int"
_QUARANTINE_SUMMARY = (
    "members_accepted bigint, members_quarantined bigint, claims_accepted bigint, "
    "claims_quarantined bigint, status string, rows_used_for_testing bigint, "
    "target_prevalence double, roc_auc double, mart_claims bigint, mart_paid double, "
    "cohort_members bigint"
)
_AUDITED_SUMMARY = (
    "status string, member_rows bigint, claim_rows bigint, failed_checks array<string>, "
    "outputs_written int, rows_used_for_training bigint, rows_used_for_testing bigint, "
    "target_prevalence double, roc_auc double, mart_rows array<bigint>, mart_claims bigint, "
    "mart_paid double"
)
_SYNTHETIC_SUMMARY = (
    "member_rows bigint, claim_rows bigint, status string, passed_checks int, "
    "rows_used_for_training bigint, rows_used_for_testing bigint, target_prevalence double, "
    "roc_auc double, marts_written int, mart_claims bigint"
)


def gated_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    fail_on_error: bool = False,
) -> DataFrame:
    """Refresh the model and marts only if validation passes, and return each stage's outcome.

    A validation failure is reported as FAIL in the first row, or raised as `DataValidationError`
    if `fail_on_error` is set.
    """
    members, claims = read_tables(spark, source, "members", "claims")
    failed_checks: list[str] = []
    try:
        refresh(members, claims, output_folder(spark, output, "refresh"), seed)
    except DataValidationError as exc:
        if fail_on_error:
            raise
        failed_checks = exc.failed_checks
    outcome = "SKIPPED" if failed_checks else "DONE"
    stage_results = [
        (1, "validate", "FAIL" if failed_checks else "PASS", failed_checks, 1),
        (2, "train", outcome, [], 0 if failed_checks else len(_TRAINING_OUTPUTS)),
        (3, "marts", outcome, [], 0 if failed_checks else len(MARTS)),
    ]
    return create_small_df(spark, stage_results, _STAGE_COLUMNS)


def refresh_audited_delivery(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run `gated_refresh` on `audited_members` and `audited_claims` and summarize its outputs."""
    folder = output_folder(spark, output, "refresh")
    table_paths = {
        name: resolve_table_path(spark, source, f"audited_{name}")
        for name in ("members", "claims")
    }
    stages_df = gated_refresh(
        spark, table_paths, folder, seed=seed, fail_on_error=fail_on_error
    )
    agg_exprs = named_columns(
        failed_checks="max(failed_checks)", outputs_written="sum(outputs_written)"
    )
    return _build_summary(spark, folder, _AUDITED_SUMMARY, stages_df.agg(*agg_exprs))


def quarantine_and_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Quarantine invalid rows, then refresh the model and marts from the valid rows."""
    folder = output_folder(spark, output, "refresh")
    members, claims = quality.quarantine_invalid_rows(spark, source, folder)
    refresh(members.accepted, claims.accepted, folder, seed)
    count_dfs = [
        df.selectExpr(f"count(*) AS {table}_{outcome}")
        for table, split in (("members", members), ("claims", claims))
        for outcome, df in split._asdict().items()
    ]
    return _build_summary(spark, folder, _QUARANTINE_SUMMARY, *count_dfs)


def synthetic_run(
    spark: SparkSession,
    output: str | None = None,
    *,
    members: int = synthetic.DEFAULT_MEMBERS,
    claims: int = synthetic.DEFAULT_CLAIMS,
    seed: int = DEFAULT_SEED,
    compressed: bool = False,
) -> DataFrame:
    """Write synthetic CSV tables of the given sizes, then validate, train and publish from them.

    The CSV files are by far the largest output, unless `compressed` is set to gzip them.
    """
    folder = output_folder(spark, output, "run")
    csv_dfs = synthetic.write_synthetic_tables(
        spark, folder, members, claims, seed, compressed
    )
    # Stage the tables as Parquet so that repeated downstream scans don't reparse the CSV files.
    refresh(
        *run_concurrently(spark, [partial(stage, df) for df in csv_dfs]), folder, seed
    )
    return _build_summary(spark, folder, _SYNTHETIC_SUMMARY)


def synthetic_run_end_to_end(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full pipeline on synthetic gzipped CSV tables with the source's row counts."""
    row_counts = synthetic.table_sizes(spark, source)
    return synthetic_run(spark, output, seed=seed, compressed=True, **row_counts)


def refresh(
    members: DataFrame, claims: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> None:
    """Validate the tables, train the model and publish the marts, writing outputs to `folder`.

    If validation fails, raises `DataValidationError` after writing the report and leaves any
    existing model and marts unchanged.
    """
    quality.write_validation_report(
        claims.sparkSession, validate(members, claims), folder, fail_on_error=True
    )
    training.train_and_save(members, claims, folder, seed, unique_ids=True)
    publish_marts(members, claims, folder)


def _build_summary(
    spark: SparkSession, folder: str, columns: str, *counts: DataFrame
) -> DataFrame:
    """Build a single-row summary of a refresh's outputs. Metrics from skipped stages are null."""
    report = files.read_json(spark, f"{folder}/{quality.REPORT_FILE}")
    schema = StructType.fromDDL(columns)
    summary_dfs = list(counts)
    metrics: dict[str, Any] = {
        "member_rows": report["row_counts"]["members"],
        "claim_rows": report["row_counts"]["claims"],
        **report["summary"],
    }
    if metrics["status"] == "PASS":
        marts = read_marts(spark, folder)
        agg_exprs = named_columns(
            mart_claims="sum(total_claims)", mart_paid="double(sum(total_paid))"
        )
        summary_dfs.append(marts[UTILIZATION_MONTHLY.name].agg(*agg_exprs))
        summary_dfs.append(
            marts[COHORT_ANALYSIS.name].agg(
                *named_columns(cohort_members="sum(members)")
            )
        )
        metrics |= files.read_json(spark, f"{folder}/{training.METRICS_FILE}")
        metrics["marts_written"] = len(marts)
        if "mart_rows" in schema.names:
            metrics["mart_rows"] = run_concurrently(
                spark, [mart.count for mart in marts.values()]
            )
    metrics |= merge_summaries(*summary_dfs).first().asDict()
    return create_small_df(
        spark, [[metrics.get(name) for name in schema.names]], schema
    )
