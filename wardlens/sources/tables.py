"""Locate, read and write the declared tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.errors import MissingInput
from wardlens.operators.frames import cast_to_schema, require_columns
from wardlens.schema import FILE_LINES, TABLES
from wardlens.session import run_concurrently
from wardlens.sources import csv_files, files

# A job's input location: a folder of tables, or a mapping from table name to path.
Source = str | Mapping[str, str]


def resolve_table_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return a table's path. In a folder, try NAME.parquet, NAME.csv, then accepted ingest output."""
    for path in _candidate_paths(source, name):
        if files.exists(spark, path):
            return path
    raise MissingInput(f"Table {name} not found in {source}")


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether `resolve_table_path` would find the table."""
    return any(files.exists(spark, path) for path in _candidate_paths(source, name))


def _candidate_paths(source: Source, name: str) -> list[str]:
    if isinstance(source, Mapping):
        return [str(source[name])] if name in source else []
    relative_paths = (
        f"{name}.parquet",
        f"{name}.csv",
        f"ingested_{name}/outcome=accepted",
    )
    return [f"{source}/{relative_path}" for relative_path in relative_paths]


def read_table(
    spark: SparkSession, source: Source, name: str, whole: bool = True
) -> DataFrame:
    """Read a table with the column order and types of its declared schema.

    Paths ending in .csv are read as CSV and all others as Parquet; either may be a single file or a
    folder. Missing columns raise an error, or are omitted if `whole` is False.
    """
    path = resolve_table_path(spark, source, name)
    declared_schema = TABLES[name]
    is_csv = path.endswith(".csv")
    if is_csv and declared_schema is FILE_LINES:
        return csv_files.read_lines(spark, path)
    raw_df = csv_files.read_raw_csv(spark, path) if is_csv else spark.read.parquet(path)
    if whole:
        require_columns(raw_df, declared_schema.names)
    schema = StructType(
        [field for field in declared_schema if field.name in raw_df.columns]
    )
    if is_csv:
        return csv_files.typed(raw_df, schema)
    return raw_df if raw_df.schema == schema else cast_to_schema(raw_df, schema)


def read_tables(
    spark: SparkSession, source: Source, *names: str, whole: bool = True
) -> list[DataFrame]:
    """Read several declared tables concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, source, name, whole) for name in names]
    )


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    indexed: Sequence[str] = (),
) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame that reads it back.

    The `indexed` columns get a Bloom filter in each row group.
    """
    bloom_options = {f"parquet.bloom.filter.enabled#{name}": True for name in indexed}
    bloom_options["parquet.bloom.filter.adaptive.enabled"] = True
    writer = frame.write.options(
        partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS, **bloom_options
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """Write tables concurrently, each to a subfolder named after it, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return run_concurrently(spark, write_tasks)
