from wardlens import cli
from wardlens.llm import jobs


def test_text_job_runs_and_saves_result(spark, tiny_tables, tmp_path):
    options = [
        "--source",
        tiny_tables,
        "--min-words",
        "50",
        "--save",
        f"{tmp_path}/out",
    ]
    assert cli.main(["repeated-passages", *options], modules=[jobs]) == 0
    saved = spark.read.parquet(f"{tmp_path}/out")
    assert (
        saved.count() == spark.read.parquet(f"{tiny_tables}/documents.parquet").count()
    )
    assert saved.filter("n_removed BETWEEN 1 AND 49").count() == 0
    assert len(cli.find_jobs([jobs])) == 10
