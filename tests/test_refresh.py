"""Tests for end-to-end pipeline runs, the data quality gate and the CLI."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import brute_force
from tests.support import connect_duckdb, read_json
from wardlens import cli
from wardlens.errors import InvalidSettingError
from wardlens.plans import quality_sql, refresh, training
from wardlens.schema import PRIMARY_KEYS
from wardlens.sources.workspace import output_folder


def snapshot(directory):
    outputs = (
        path for path in Path(directory).rglob("*") if "validation" not in path.name
    )
    return {path: path.read_bytes() for path in outputs if path.is_file()}


def test_synthetic_run_then_passing_and_failing_gated_refresh(
    spark, tiny_tables, tmp_path
):
    summary = refresh.synthetic_run(spark, f"{tmp_path}/run").first()
    assert summary[:6] + summary[8:] == (
        3000,
        18_000,
        "PASS",
        10,
        14_400,
        3600,
        5,
        18_000,
    )
    assert summary.target_prevalence == pytest.approx(0.26, abs=0.02)
    assert summary.roc_auc == pytest.approx(0.74, abs=0.03)

    output_dir = f"{tmp_path}/refreshed"
    assert refresh.gated_refresh(
        spark, f"{tmp_path}/run/synthetic", output_dir
    ).collect() == [
        (1, "validate", "PASS", [], 1),
        (2, "train", "DONE", [], 3),
        (3, "marts", "DONE", [], 5),
    ]
    assert read_json(f"{output_dir}/model_metrics.json")["roc_auc"] == pytest.approx(
        summary.roc_auc
    )

    snapshot_before = snapshot(output_dir)
    report = (
        connect_duckdb(tiny_tables).execute(quality_sql.VALIDATION_REPORT).fetchall()
    )
    assert refresh.gated_refresh(spark, tiny_tables, output_dir).collect() == [
        (1, "validate", "FAIL", [check[1] for check in sorted(report) if check[2]], 1),
        (2, "train", "SKIPPED", [], 0),
        (3, "marts", "SKIPPED", [], 0),
    ]
    assert (
        read_json(f"{output_dir}/validation_report.json")["summary"]["status"] == "FAIL"
    )
    assert snapshot(output_dir) == snapshot_before


def test_audited_delivery_summary_matches_outputs(spark, tiny_tables, tmp_path):
    claims_pdf = spark.read.parquet(f"{tiny_tables}/audited_claims.parquet").toPandas()
    summary = refresh.refresh_audited_delivery(
        spark, tiny_tables, str(tmp_path)
    ).first()
    assert (summary.status, summary.failed_checks, summary.outputs_written) == (
        "PASS",
        [],
        9,
    )
    assert (summary.mart_claims, summary.mart_paid) == (
        len(claims_pdf),
        float(claims_pdf.paid_amount.sum()),
    )
    assert summary.rows_used_for_testing == math.ceil(len(claims_pdf) / 5)
    assert summary.mart_rows[1::2] == [
        claims_pdf.diagnosis_group.nunique(),
        claims_pdf.member_id.nunique(),
    ]

    dirty_source = {
        f"audited_{table}": f"{tiny_tables}/{table}.parquet" for table in PRIMARY_KEYS
    }
    summary = refresh.refresh_audited_delivery(
        spark, dirty_source, str(tmp_path)
    ).first()
    assert summary.status == "FAIL" and "no_missing_values" in summary.failed_checks
    assert summary[4:] == (1, *[None] * 7)


def test_synthetic_run_matches_source_row_counts(spark, tiny_tables):
    summary = refresh.synthetic_run_end_to_end(spark, tiny_tables).first()
    row_counts_sql = (
        "SELECT (SELECT count(*) FROM members), (SELECT count(*) FROM claims)"
    )
    assert [summary[:2]] == connect_duckdb(tiny_tables).execute(
        row_counts_sql
    ).fetchall()
    assert (summary.status, summary.mart_claims) == ("PASS", summary.claim_rows)
    assert abs(summary.roc_auc - 0.744) < 0.015 + 2 / math.sqrt(
        summary.rows_used_for_testing
    )


def test_resumed_quarantine_refresh_matches_uninterrupted_run(
    spark, tiny_tables, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    uninterrupted = refresh.quarantine_and_refresh(spark, tiny_tables).first()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_marts", interrupt)
        refresh.quarantine_and_refresh(spark, tiny_tables, str(tmp_path))
    resumed = refresh.quarantine_and_refresh(spark, tiny_tables, str(tmp_path)).first()
    assert resumed.asDict() == pytest.approx(uninterrupted.asDict())
    assert resumed.roc_auc > 0.65


def test_quarantine_refresh_reconciles_with_source(spark, awkward_tables, tmp_path):
    summary = (
        refresh.quarantine_and_refresh(spark, awkward_tables, str(tmp_path))
        .first()
        .asDict()
    )
    expected = connect_duckdb(awkward_tables).execute(f"""
        WITH bad_members AS ({quality_sql.QUARANTINED_MEMBERS}),
             bad_claims AS ({quality_sql.QUARANTINED_CLAIMS})
        SELECT (SELECT count(*) FROM members) - (SELECT count(*) FROM bad_members),
               (SELECT count(*) FROM bad_members), count(*), (SELECT count(*) FROM bad_claims),
               ceil(count(*) / 5), avg(readmitted_30d),
               count(*), sum(paid_amount)::DOUBLE, count(DISTINCT member_id)
        FROM (FROM claims EXCEPT ALL SELECT * EXCLUDE (failed_checks) FROM bad_claims)
    """)
    assert summary.pop("status") == "PASS"
    accepted_source = {
        name: f"{tmp_path}/checked_{name}/outcome=accepted" for name in PRIMARY_KEYS
    }
    splits = dict(
        list(
            training.stratified_split(spark, accepted_source)
            .toPandas()
            .groupby("split_name")
        )
    )
    scores = brute_force.predict_probabilities(
        splits["test"], brute_force.fit_reference_model(splits["train"])
    )
    expected_auc = brute_force.roc_auc(scores, splits["test"].readmitted_30d)
    assert summary.pop("roc_auc") == pytest.approx(expected_auc)
    assert tuple(summary.values()) == pytest.approx(expected.fetchall()[0], rel=1e-12)


def test_output_folder_defaults_to_checkpoint_dir(spark):
    assert output_folder(spark, None, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        output_folder(SimpleNamespace(conf={}, sparkContext=context), None, "x")


def test_cli_runs_job_with_options(spark, tiny_tables, tmp_path, capsys):
    table_args = ["--table", "claims", f"{tiny_tables}/claims.parquet"]
    assert (
        cli.main(
            [
                "top-cost-drivers",
                *table_args,
                "--places",
                "2",
                "--save",
                f"{tmp_path}/top",
            ]
        )
        == 0
    )
    assert "diagnosis_group" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/top").count() == 2


def test_cli_reports_validation_failure(spark, tiny_tables, tmp_path, capsys):
    args = ["--source", tiny_tables, "--output", str(tmp_path)]
    assert cli.main(["validation-report", *args]) == 0
    assert cli.main(["validation-report", *args, "--fail-on-error"]) == 1
    assert cli.main(["gated-refresh", *args]) == 1
    assert "Validation failed" in capsys.readouterr().err


def test_cli_lists_jobs_but_not_helpers():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in ("synthetic-run", "kpis-from-marts", "score-claims")
    )
    assert not {"report-rows", "claim-scores", "table-sizes"} & set(cli.find_jobs())
