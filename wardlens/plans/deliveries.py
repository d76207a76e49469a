"""Jobs for CSV deliveries: `member_files` and `claim_files`, as tables of lines or as raw files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlens.errors import DataValidationError
from wardlens.functions.columns import named_columns
from wardlens.model.features import score_with_missing_features
from wardlens.model.risk_model import RiskModel, prediction_exprs
from wardlens.operators import constraints, deliveries, receipts, validation
from wardlens.operators.frames import cast_decimals_to_double, union
from wardlens.operators.marts import COHORT_ANALYSIS
from wardlens.plans.quality import write_validation_report, report_rows
from wardlens.schema import CLAIM_FEATURES, CLAIMS, MEMBER_FEATURES, MEMBERS, TABLES
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.csv_files import read_inferred
from wardlens.sources.published_marts import publish_marts, read_marts
from wardlens.sources.tables import Source, read_table, read_tables, write_table
from wardlens.sources.workspace import checkpoint, output_folder

# Maps each target table to its source delivery table.
DELIVERY_TABLES = {"members": "member_files", "claims": "claim_files"}


def ingest_member_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest member CSVs with varying schemas into one typed table; quarantine malformed lines."""
    return _ingest(spark, source, "members", output_folder(spark, output, "ingest"))


def ingest_claim_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest claim CSVs with varying schemas into one typed table; quarantine malformed lines."""
    return _ingest(spark, source, "claims", output_folder(spark, output, "ingest"))


def csv_files_to_marts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest both deliveries and publish the five marts; return the published cohort mart."""
    folder = output_folder(spark, output, "delivery")
    ingest_tasks = [
        partial(_ingest, spark, source, table, folder) for table in DELIVERY_TABLES
    ]
    publish_marts(*run_concurrently(spark, ingest_tasks), folder)
    return cast_decimals_to_double(
        COHORT_ANALYSIS.arrange(read_marts(spark, folder)[COHORT_ANALYSIS.name])
    )


def validate_csv_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    report_path: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the ten data quality checks on a raw delivery and write the JSON report.

    An unparseable value does not count as missing, but fails any rule that uses it.
    """
    delivery_dfs = read_tables(spark, source, *DELIVERY_TABLES.values())
    members, claims = (
        deliveries.parse_valid_rows(deliveries.split_lines(lines, schema.names), schema)
        for lines, schema in zip(delivery_dfs, (MEMBERS, CLAIMS), strict=True)
    )
    *check_results, line_count = run_concurrently(
        spark,
        [
            partial(
                checkpoint, validation.validate_member_rows(members, "missing_cells")
            ),
            partial(
                checkpoint, validation.validate_claim_rows(claims, "missing_cells")
            ),
            union(map(deliveries.data_lines, delivery_dfs)).count,
        ],
    )
    report = validation.build_validation_report(*check_results)
    folder = output_folder(spark, output, "validation")
    write_validation_report(spark, report, folder, fail_on_error, report_path)
    quarantined_count = line_count - report.member_rows - report.claim_rows
    return report_rows(spark, report).selectExpr(
        "*", f"{quarantined_count}L AS quarantined_lines"
    )


def csv_file_receipts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    report_path: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Build a validation receipt for each delivered file and write the receipts as JSON Lines."""
    path = (
        report_path or f"{output_folder(spark, output, 'receipts')}/file_receipts.json"
    )
    receipts_df = checkpoint(
        receipts.file_receipts(*read_tables(spark, source, *DELIVERY_TABLES.values()))
    )
    receipts_df.write.json(path, mode="overwrite")
    failed_receipts = receipts_df.filter("status = 'FAIL'")
    if fail_on_error and not failed_receipts.isEmpty():
        check_rows = (
            failed_receipts.selectExpr("explode(failed_checks)").distinct().collect()
        )
        failed_checks = [name for name in validation.CHECKS if (name,) in check_rows]
        raise DataValidationError(failed_checks or ["readable_lines"], path)
    return receipts_df


def score_delivery(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score a delivery with a saved model and list the missing features of each unscored claim.

    The model is loaded from `model_path`, falling back to MODEL_PATH and then the default folder.
    """
    model = RiskModel.load(spark, model_path)
    folder = output_folder(spark, output, "delivery")
    ingest_tasks = [
        partial(_ingest, spark, source, table, folder) for table in DELIVERY_TABLES
    ]
    members, claims = run_concurrently(spark, ingest_tasks)
    member_aliases = {f"member_{name}": name for name in deliveries.LINE_KEY}
    claim_keys = [*deliveries.LINE_KEY, "claim_id", "member_id"]
    scored_claims = score_with_missing_features(
        members.select("member_id", *named_columns(**member_aliases), *MEMBER_FEATURES),
        claims.select(*claim_keys, *CLAIM_FEATURES),
        model,
    )
    prediction_cols = named_columns(
        **prediction_exprs(), outcome="if(probability IS NULL, 'unscored', 'scored')"
    )
    predictions = scored_claims.select(
        *claim_keys, *member_aliases, "missing_features", *prediction_cols
    ).withColumn("model_version", expr("if(outcome = 'scored', model_version, NULL)"))
    return write_table(predictions, f"{folder}/delivery_scores", ["outcome"]).drop(
        "outcome"
    )


def release_and_score_delivery(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score a delivery with a copy of the source's model, saved alongside the scores."""
    folder = output_folder(spark, output, "delivery")
    RiskModel.load(spark, source).save(spark, f"{folder}/released_model")
    return score_delivery(spark, source, folder, model_path=f"{folder}/released_model")


def infer_csv_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each file's column types from all its values to reveal schema drift."""
    return union(
        deliveries.infer_schema(read_table(spark, source, delivery_table)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, delivery_table in DELIVERY_TABLES.items()
    )


def preview_csv(spark: SparkSession, *, path: str) -> DataFrame:
    """Read any CSV file or folder with schema inference."""
    return read_inferred(spark, path)


def schema_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delivered rows that would violate each declared database constraint."""
    members, claims = (
        deliveries.extract_text_cells(
            _read_split_lines(spark, source, table), TABLES[table]
        )
        for table in DELIVERY_TABLES
    )
    return constraints.count_violations(members, claims)


def _read_split_lines(spark: SparkSession, source: Source, table: str) -> DataFrame:
    return deliveries.split_lines(
        read_table(spark, source, DELIVERY_TABLES[table]), TABLES[table].names
    )


def _ingest(spark: SparkSession, source: Source, table: str, folder: str) -> DataFrame:
    """Write accepted and quarantined lines in one pass. Jobs can then use `folder` as a source."""
    path = f"{folder}/ingested_{table}"
    schema = TABLES[table]
    lines = deliveries.parse_lines(
        _read_split_lines(spark, source, table), schema
    ).drop("missing_cells")
    outcome_expr = "if(reason IS NULL, 'accepted', 'quarantined') AS outcome"
    written_df = write_table(lines.selectExpr("*", outcome_expr), path, ["outcome"])
    if not files.exists(spark, f"{path}/outcome=accepted"):
        write_table(lines.limit(0), f"{path}/outcome=accepted")
    return written_df.filter("outcome = 'accepted'").select(
        *deliveries.LINE_KEY, *schema.names
    )
