"""Helpers for running NumPy functions as Spark tasks over size-bounded batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.functions.columns import named_columns
from wardlens.llm.arrays import lengths_to_offsets, run_offsets
from wardlens.llm.worker_memory import release_memory_after
from wardlens.operators.frames import require_columns
from wardlens.operators.joins import estimated_bytes
from wardlens.session import is_local, settings, shuffle_partitions
from wardlens.sources import files
from wardlens.sources.workspace import output_folder, stage

# Output of a task function: a mapping from column name to values.
Columns = Mapping[str, Any]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 2 * 2**20
_ROW_BYTES = 512
_MIN_BYTES_PER_TASK = 2**19
_MODEST_BYTES = 32 * 2**20

_contexts_with_library = WeakSet()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, dropping other columns to avoid name collisions."""
    require_columns(docs, ["doc_id", "text"])
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame with few input files across cores. Return others unchanged."""
    size_bytes = estimated_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if size_bytes <= _MODEST_BYTES and 0 < len(df.inputFiles()) < n_partitions:
        return df.repartition(n_partitions)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Stage the DataFrame in shared storage and clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(df.sparkSession, cleanup_conf):
        return stage(df)


def release_executor_memory(spark: SparkSession) -> None:
    """Trigger GC on the executors to free memory from earlier jobs before a different workload.

    Until a full GC, a JVM retains its peak heap, along with unreachable native buffers and
    generated classes. Spark only requests full GCs on the driver.
    """
    n_tasks = 1 if is_local(spark) else spark.sparkContext.defaultParallelism
    one_row_per_task = spark.range(n_tasks, numPartitions=n_tasks)
    one_row_per_task.selectExpr("reflect('java.lang.System', 'gc')").collect()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 2 MiB of `column` each. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = run_offsets(
            lengths_to_offsets(sizes + _ROW_BYTES)[:-1] // _SLICE_BYTES
        )
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to each partition's iterator of record batches."""
    to_batch = _prepare_tasks(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: release_memory_after(map(to_batch, func(batches))), schema
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply a function to batch slices bounded by the byte size of column `by`."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, by)), schema
    )


def filter_by_text(
    df: DataFrame,
    inputs: Mapping[str, str],
    predicate: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Filter rows with a predicate over the named SQL `inputs`, which must include `text`."""
    _ship_library(df.sparkSession)
    _limit_batch_size(df.sparkSession)

    def evaluate_predicate(rows: pa.Array) -> pa.Array:
        slices = slice_batches([pa.RecordBatch.from_struct_array(rows)], "text")
        return pa.array(np.concatenate([np.zeros(0, bool), *map(predicate, slices)]))

    @arrow_udf("boolean")
    def predicate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(evaluate_predicate, batches))

    return df.where(predicate_udf(struct(*named_columns(**inputs))))


def group_by_partition_id(df: DataFrame, column: str) -> GroupedData:
    """Group by a column of consecutive ids. Unlike hashing, this balances groups across tasks."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), column).groupBy(
        column
    )


def apply_to_groups(
    groups: GroupedData, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a function to each group as a single table. The caller must bound the group size."""
    return apply_to_group_batches(
        groups, lambda batches: func(pa.Table.from_batches(batches)), schema
    )


def apply_to_group_batches(
    groups: GroupedData,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to each group's iterator of record batches."""
    to_batch = _prepare_tasks(groups.session, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(to_batch, func(batches))

    return groups.applyInArrow(apply, schema)


def apply_to_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to each left group and the matching right group, which may be empty."""
    to_batch = _prepare_tasks(left.session, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        results = func(left_group, right_group) if len(left_group) else []
        return pa.Table.from_batches(map(to_batch, results), arrow_schema)

    return left.cogroup(right).applyInArrow(apply, schema)


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into `count` blocks of roughly equal size.

    Block assignment is deterministic, so a retried task rebuilds the same block. Stages can
    therefore reference data by block id and offset. Spark shuffles the texts only once, no matter
    how often a plan uses the blocks.
    """

    groups: GroupedData
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        """Compute the total text size and partition into blocks averaging at most `block_bytes`."""
        texts = select_texts(docs)
        n_partitions = shuffle_partitions(docs.sparkSession)
        total_bytes = (
            texts.agg(expr("sum(coalesce(octet_length(text), 0) + 16L)")).first()[0]
            or 1
        )
        count = n_partitions * math.ceil(total_bytes / block_bytes / n_partitions)
        with_block_id = texts.withColumn(
            "block", expr(f"int(pmod(xxhash64(doc_id, text), {count}))")
        )
        return cls(group_by_partition_id(with_block_id, "block"), count)

    @staticmethod
    def in_order(block: pa.Table) -> pa.Table:
        """Sort a block into the canonical row order used by all stages. Null ids sort last."""
        return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _prepare_tasks(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Make the package importable in tasks and return a converter from columns to typed batches."""
    _ship_library(spark)
    _limit_batch_size(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Each batch has several off-heap copies, in the JVM and in the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * _SLICE_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(package, resources.files(package))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith((".py", ".sql")):
                archive.writestr(name, entry.read_bytes())
    path = output_folder(spark, None, "library") + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    files.remove_on_exit(spark, path)
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)
