"""DataFrame utilities shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from wardlens.errors import MissingColumns
from wardlens.functions.columns import named_columns, evaluate_once
from wardlens.operators.joins import estimated_bytes

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumns` listing any required columns missing from the DataFrame."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumns(missing)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames with at most one row per key into one row per key with all their columns.

    Unlike a join, this matches null keys, and needs no cross join when there is no key.
    """
    combined = union(summaries)
    agg_exprs = {name: f"max({name})" for name in combined.columns if name not in by}
    return combined.groupBy(*by).agg(*named_columns(**agg_exprs))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(f"cast({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Call this after all exact arithmetic is done."""
    return df.selectExpr(
        *(
            (
                f"double({field.name}) AS {field.name}"
                if isinstance(field.dataType, DecimalType)
                else field.name
            )
            for field in df.schema
        )
    )


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Make downstream operators compile into a separate Java method. The rows are unchanged.

    Spark fuses consecutive projections into one method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run several times slower. Packing rows into a struct starts a new method.
    """
    return df.selectExpr(f"{evaluate_once('struct(*)')} AS packed").select("packed.*")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a moderately sized table across the cores before expensive parsing.

    One task reads a whole Parquet row group, so a table with fewer row groups than there are cores
    leaves some idle. Larger tables and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 + 2 * size_bytes // _ROW_GROUP_BYTES
        else df
    )
