"""The five marts as CSV folders named dashboard_<mart>, for dashboards and BI tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import MissingInput
from wardlens.operators.marts import MARTS, Mart, build_all_marts, member_rollup
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.csv_files import read_csv, write_csv
from wardlens.sources.workspace import cached


def _mart_path(folder: str, mart: Mart) -> str:
    return f"{folder}/dashboard_{mart.name}"


def publish_mart(mart: Mart, rows: DataFrame, folder: str) -> None:
    """Write a mart in its published order, overwriting any existing output."""
    write_csv(mart.arrange(rows), _mart_path(folder, mart))


def publish_marts(members: DataFrame, claims: DataFrame, folder: str) -> None:
    """Build and write all five marts concurrently."""
    with cached(member_rollup(members, claims)) as rollup:
        mart_dfs = build_all_marts(claims, rollup)
        writes = [
            partial(publish_mart, mart, mart_dfs[mart.name], folder) for mart in MARTS
        ]
        run_concurrently(claims.sparkSession, writes)


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five published marts, keyed by name. Raise if any is missing or incomplete."""
    missing = [
        mart.name
        for mart in MARTS
        if not files.is_complete(spark, _mart_path(folder, mart))
    ]
    if missing:
        raise MissingInput(
            f"Marts missing from {folder}: {', '.join(missing)}. Publish them first"
        )
    return {
        mart.name: read_csv(spark, _mart_path(folder, mart), mart.schema)
        for mart in MARTS
    }
