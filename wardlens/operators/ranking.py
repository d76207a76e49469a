"""Global row numbers and running totals without a single-partition sort.

The table is range-partitioned by the sort order. Each partition is accumulated independently, then
offset by the totals of the preceding partitions. Only those totals, one row per partition, are
collected to the driver.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from wardlens.functions.columns import sql_literals, named_columns
from wardlens.session import shuffle_partitions, estimate_task_count
from wardlens.sources.workspace import checkpoint, stage

SOURCE_PARTITION = "_origin"
RANGE_PARTITION = "_slice"
RANGE_BUCKET = "_stretch"

# Spark numbers part files with five digits; beyond that their names no longer sort in order.
_MAX_ORDERED_FILES = 100_000

# Rows sampled per task to choose range boundaries. Sampling only affects partitioning.
_SAMPLES_PER_TASK = 400

# A hot value is salted in runs of this many consecutive stored rows, regardless of file size.
_ROWS_PER_RUN = 2**14

Order = Sequence[Column | str]
Amount = int | Decimal


def with_source_partition(df: DataFrame) -> DataFrame:
    """Add `SOURCE_PARTITION`, the row's current partition id.

    A sort sends all rows with equal keys to one task. Use this as the last sort key to split them.
    """
    return df.withColumn(SOURCE_PARTITION, spark_partition_id())


def sort_for_write(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort rows so the written output is ordered by file name and line."""
    file_count = min(shuffle_partitions(df.sparkSession), _MAX_ORDERED_FILES)
    return df.repartitionByRange(file_count, *order).sortWithinPartitions(*order)


def with_range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition evenly by `order` and add the partition id as `RANGE_PARTITION`.

    Ids increase with the sort order, and ties share a partition. Boundaries are sampled and differ
    between runs, so checkpoint the result if it is read twice.
    """
    return df.repartitionByRange(*order).withColumn(
        RANGE_PARTITION, spark_partition_id()
    )


def repartition_by_range_bucket(
    df: DataFrame, column: str, weight: int = 1
) -> DataFrame:
    """Add `RANGE_BUCKET`, increasing with a double column, and repartition by `RANGE_PARTITION`.

    Ties share a bucket. An even-numbered bucket lies within one partition. An odd-numbered bucket
    holds a single, possibly hot, value and is salted across partitions. Grouping by
    `RANGE_PARTITION` and additional keys needs no further shuffle. The task count scales with the
    row count times `weight`.
    """
    rows = stage(df)
    row_count = rows.count()
    num_tasks = estimate_task_count(df.sparkSession, row_count * weight)
    sample_df = rows.select(column).sample(
        min(1.0, _SAMPLES_PER_TASK * num_tasks / max(row_count, 1)), seed=0
    )
    probabilities = [task / num_tasks for task in range(1, num_tasks)]
    bounds = sorted(
        {
            value + 0.0
            for value in sample_df.approxQuantile(
                column, probabilities, 0.1 / num_tasks
            )
        }
    )
    # Binary search for the last boundary <= the row's value. Spark sorts NaN above every number.
    depth = len(bounds).bit_length()
    bounds_expr = f"array({sql_literals([-math.inf, *bounds, *[math.nan] * (2**depth - 1 - len(bounds))])})"
    rows = rows.selectExpr("*", "0 AS _cut")
    for step in (2**level for level in reversed(range(depth))):
        search_expr = (
            f"if({column} >= {bounds_expr}[_cut + {step}], _cut + {step}, _cut) AS _cut"
        )
        rows = rows.selectExpr("* EXCEPT (_cut)", search_expr)
    salt_expr = (
        f"pmod(hash(monotonically_increasing_id() DIV {_ROWS_PER_RUN}), {num_tasks})"
    )
    rows = rows.selectExpr(
        "*", f"int({column} <=> {bounds_expr}[_cut]) AS _on_cut"
    ).selectExpr(
        "* EXCEPT (_cut, _on_cut)",
        f"2 * _cut - _on_cut AS {RANGE_BUCKET}",
        f"pmod(_cut + _on_cut * {salt_expr}, {num_tasks}) AS {RANGE_PARTITION}",
    )
    return rows.repartitionById(num_tasks, RANGE_PARTITION)


def number_rows(df: DataFrame, order: Order, name: str) -> tuple[DataFrame, int]:
    """Prepend a 1-based row number column and return the DataFrame with its row count."""
    sorted_df = with_range_partition(df, order).sortWithinPartitions(*order)
    partitioned = checkpoint(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    offset_exprs, totals = _compute_partition_offsets(partitioned, {name: "1"})
    # The generated id holds the partition id in its upper bits and the row index in the lower 33.
    local_row_number = f"(_position & {2**33 - 1}) + 1"
    return (
        partitioned.selectExpr(
            f"{offset_exprs[name]} + {local_row_number} AS {name}", *df.columns
        ),
        totals[name],
    )


def running_totals(
    df: DataFrame, order: Order, **amounts: str
) -> tuple[DataFrame, dict[str, Amount]]:
    """Add an inclusive running total per keyword and return the DataFrame with the grand totals."""
    partitioned = checkpoint(with_range_partition(df, order))
    offset_exprs, totals = _compute_partition_offsets(partitioned, amounts)
    window = (
        Window.partitionBy(RANGE_PARTITION)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: expr(offset_exprs[name]) + expr(f"sum({amount})").over(window)
        for name, amount in amounts.items()
    }
    # The window's default hash partitioning could send several range partitions to one task.
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), RANGE_PARTITION
    )
    return repartitioned.withColumns(running_sums).drop(RANGE_PARTITION), totals


def _compute_partition_offsets(
    df: DataFrame, amounts: dict[str, str]
) -> tuple[dict[str, str], dict[str, Amount]]:
    """Return each amount's offset expression (sum over preceding partitions) and grand total."""
    sums = named_columns(
        **{name: f"coalesce(sum({amount}), 0)" for name, amount in amounts.items()}
    )
    partition_sums = {
        row[RANGE_PARTITION]: row
        for row in df.groupBy(RANGE_PARTITION).agg(*sums).collect()
    }
    partition_ids = range(max(partition_sums, default=-1) + 1)
    offset_exprs, totals = {}, {}
    for name in amounts:
        subtotals = (
            partition_sums[i][name] if i in partition_sums else 0 for i in partition_ids
        )
        offsets = list(accumulate(subtotals, initial=0))
        offset_exprs[name], totals[name] = (
            f"array({sql_literals(offsets)})[{RANGE_PARTITION}]",
            offsets[-1],
        )
    return offset_exprs, totals
