"""Lossless reading and writing of CSV files with headers, and readers for external CSV files."""

import csv
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from wardlens.errors import ChangedInput
from wardlens.functions.columns import identifier, named_columns
from wardlens.functions.csv_text import (
    inferred_type,
    parse_as,
    split_fields,
    type_inference_counts,
    null_if_missing,
    has_valid_quoting,
)
from wardlens.operators.frames import create_small_df
from wardlens.operators.joins import lookup_join, with_size_stats
from wardlens.operators.ranking import (
    SOURCE_PARTITION,
    running_totals,
    with_source_partition,
)
from wardlens.schema import BIGINT, TEXT
from wardlens.sources.files import SUCCESS_MARKER_OPTIONS, qualify_path
from wardlens.sources.workspace import checkpoint

_DIALECT = {"header": True, "escape": '"'}
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Multiline CSV files aren't splittable, so each must be small enough for a single task to read.
MAX_ROWS_PER_FILE = 1_000_000

# Spark's histogram is exact as long as it has a bin for each value, and unused bins take no space.
_UNLIMITED_BINS = 2**31 - 1

MALFORMED_LINE = "_malformed_line"


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a folder of CSV files, overwriting any existing output.

    Leading and trailing whitespace is preserved. Nulls are written as empty fields and empty
    strings as a pair of quotes. `compressed` files end in .csv.gz and are read like plain ones.
    """
    codec = _GZIP if compressed else {}
    df.write.options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **SUCCESS_MARKER_OPTIONS, **codec
    ).csv(
        path,
        mode="overwrite",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )


def write_csv_with_counts(df: DataFrame, path: str) -> dict[int, int]:
    """Write with `write_csv` and return the row counts by partition ID."""
    observation = Observation()
    metrics = named_columns(
        tasks=f"histogram_numeric({SOURCE_PARTITION}, {_UNLIMITED_BINS})"
    )
    write_csv(
        with_source_partition(df).observe(observation, *metrics).drop(SOURCE_PARTITION),
        path,
    )
    return {
        int(partition_id): int(count)
        for partition_id, count in observation.get["tasks"] or []
    }


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output losslessly, failing on a header mismatch or malformed record."""
    return spark.read.csv(
        path,
        schema=schema,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Empty fields are always null. The default nullValue would also null quoted empty strings.
        nullValue=uuid.uuid4().hex,
        **_DIALECT,
    )


def read_csv_with_row_numbers(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Read with `read_csv` and add a 1-based `row_no`, ordered by file name and line.

    Pass `partition_counts` from `write_csv_with_counts` to avoid an extra scan to count rows.
    """

    def add_file_row_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Number the rows within each file, which is always read in order by a single task."""
        rows_seen = Counter()
        for batch in batches:
            row_numbers = []
            for name, count in (
                entry.values() for entry in batch["file_name"].value_counts().tolist()
            ):
                row_numbers.append(rows_seen[name] + 1 + np.arange(count))
                rows_seen[name] += count
            yield batch.append_column("place", pa.array(np.concatenate(row_numbers)))

    df = read_csv(spark, path, schema).select("*", "_metadata.file_name")
    if partition_counts is None:
        file_counts = checkpoint(df.groupBy("file_name").count())
    else:
        file_counts = _rows_per_file(spark, df.inputFiles(), partition_counts)
    cumulative_counts, _ = running_totals(
        file_counts, ["file_name"], rows_so_far="count"
    )
    offsets = with_size_stats(
        cumulative_counts.selectExpr("file_name", "rows_so_far - count AS shift")
    )
    numbered_df = df.mapInArrow(
        add_file_row_numbers, StructType([*df.schema, StructField("place", BIGINT)])
    )
    return lookup_join(numbered_df, offsets, ["file_name"], unique=True).selectExpr(
        "place + shift AS row_no", *schema.names
    )


def _rows_per_file(
    spark: SparkSession, paths: Sequence[str], partition_counts: Mapping[int, int]
) -> DataFrame:
    """Derive per-file row counts, given that each partition fills its part-ID-... files in order."""
    names = [path.rpartition("/")[2] for path in paths]
    remaining = Counter(partition_counts)
    file_counts = {}
    for name in sorted(names, key=lambda name: (len(name), name)):
        partition_id = int(name.split("-")[1])
        file_counts[name] = min(remaining[partition_id], MAX_ROWS_PER_FILE)
        remaining[partition_id] -= file_counts[name]
    return create_small_df(spark, file_counts.items(), "file_name string, count bigint")


def read_raw_csv(
    spark: SparkSession,
    path: str,
    reader: DataStreamReader | None = None,
    default_header: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files as string columns named by their shared header, optionally as a stream.

    Missing trailing fields are null. A line with too many fields or an unclosed quote becomes an
    all-null row that fails validation, with its raw text in `MALFORMED_LINE`.
    """
    header, is_multiline = _detect_layout(spark, path)
    header, names = header or list(default_header), []
    for index, name in enumerate(header):
        is_valid_name = name and name.lower() not in map(str.lower, names)
        names.append(name if is_valid_name else f"{name}_{index}")
    raw_df = (
        (reader or spark.read)
        .schema(
            StructType([StructField(name, TEXT) for name in (*names, MALFORMED_LINE)])
        )
        .options(
            columnNameOfCorruptRecord=MALFORMED_LINE, columnPruning=False, **_DIALECT
        )
        .csv(path, multiLine=is_multiline, enforceSchema=names != header)
    )
    line = MALFORMED_LINE
    is_malformed = f"NOT {has_valid_quoting(line)} OR array_size({split_fields(line)}) > {len(names)}"
    exprs = {name: f"if({is_malformed}, NULL, {identifier(name)})" for name in names}
    return raw_df.select(
        *named_columns(**exprs, **{line: f"if({is_malformed}, {line}, NULL)"})
    )


def _detect_layout(spark: SparkSession, path: str) -> tuple[list[str], bool]:
    """Return the files' shared header and whether they contain multiline quoted fields.

    Input is multiline if, in every file, the lines with an odd quote count form opening and closing
    pairs. Otherwise each line is a record, and large files are splittable.
    """
    odd_quotes = """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    file_aggs = named_columns(
        header="min_by(value, place)",
        odd=f"count_if({odd_quotes})",
        opening=f"""count_if({odd_quotes} AND {has_valid_quoting("concat(value, quote)")})""",
        closing=f"""count_if({odd_quotes} AND {has_valid_quoting("concat(quote, value)")})""",
    )
    position_expr = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
    )
    layouts = (
        spark.read.text(path)
        .selectExpr("_metadata.file_path", position_expr, "value", "chr(34) AS quote")
        .filter("value != ''")
        .groupBy("file_path")
        .agg(*file_aggs)
        .groupBy(*named_columns(header="ltrim('\\uFEFF', header)"))
        .agg(
            *named_columns(
                spans_lines="sum(odd) > 0 AND every(2 * least(opening, closing) >= odd)"
            )
        )
        .take(2)
    )
    if len(layouts) > 1:
        raise ChangedInput(
            f"The files of {path} differ in their header. Ingest them first"
        )
    header, is_multiline = layouts[0] if layouts else ("", False)
    return next(csv.reader([header])), is_multiline


def typed(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. Missing-value markers and invalid values become null."""
    exprs = {
        field.name: parse_as(null_if_missing(field.name), field.dataType)
        for field in schema
    }
    return raw_df.select(*named_columns(**exprs))


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with schema inference. Numeric columns are cast; dates remain strings."""
    raw_df = read_raw_csv(spark, path).drop(MALFORMED_LINE)
    exprs = {name: null_if_missing(identifier(name)) for name in raw_df.columns}
    type_exprs = (
        inferred_type("count(*)", **type_inference_counts(expr))
        for expr in exprs.values()
    )
    data_types = dict(zip(exprs, raw_df.selectExpr(*type_exprs).first(), strict=True))
    cast_exprs = {name: f"cast({exprs[name]} AS {data_types[name]})" for name in exprs}
    return raw_df.select(*named_columns(**cast_exprs))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of `file_name`, `line_no` (1-based) and `line_text`.

    Large files are read in parallel blocks. A line's number is its position in its block plus the
    line count of earlier blocks, so no file has to go through a single task. Files in subfolders
    are identified by their full path, since their names may not be unique.
    """
    block_keys = ["file_name", "block_start"]
    depth = len(re.findall("/+", qualify_path(spark, path)))
    is_top_level = f"regexp_count(_metadata.file_path, '/+') <= {depth + 1}"
    lines = checkpoint(
        spark.read.text(path).select(
            *named_columns(
                file_name=f"if({is_top_level}, _metadata.file_name, _metadata.file_path)",
                block_start="_metadata.file_block_start",
                position="monotonically_increasing_id()",
                line_text="value",
            )
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        *named_columns(block_lines="count(*)", last="max(position)")
    )
    running_total = F.sum("block_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = with_size_stats(
        block_stats.select(*block_keys, (running_total - col("last")).alias("shift"))
    )
    return lookup_join(lines, offsets, block_keys).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )
