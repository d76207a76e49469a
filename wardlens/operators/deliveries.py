"""Parse CSV deliveries whose files have varying layouts and may contain malformed lines.

A delivery is a table of lines: `file_name`, `line_no` and `line_text`. Line 1 of each file is its
header. Headers are joined to the data lines, so lines are parsed in parallel and no file has to be
processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.functions.columns import (
    sql_literals,
    named_columns,
    null_count,
    evaluate_once,
)
from wardlens.functions.csv_text import (
    inferred_type,
    parse_as,
    split_fields,
    type_inference_counts,
    unescape,
    null_if_missing,
    has_valid_quoting,
)
from wardlens.operators.frames import (
    add_codegen_barrier,
    union,
    repartition_for_parallelism,
)
from wardlens.operators.joins import lookup_join, with_size_stats
from wardlens.schema import TEXT

LINE_KEY = ("file_name", "line_no")
IS_VALID_HEADER = (
    f"line_no = 1 AND line_text != '' AND {has_valid_quoting('line_text')}"
)

_ERROR_COLUMNS = ("reason", "line_text")


def _parse_headers(lines: DataFrame) -> DataFrame:
    valid_headers = lines.filter(IS_VALID_HEADER)
    return valid_headers.select(
        "file_name", *named_columns(header=split_fields("line_text"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines. Each is later parsed into a row or quarantined."""
    return lines.filter("line_no != 1 AND line_text != ''")


def split_lines(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Split data lines into `fields` and set `reason` for malformed lines.

    `positions` holds the index of each of `columns` in the file's header: the first exact match,
    or -1 if there is none. `width` is the number of header fields.
    """
    positions = (
        f"transform(cast(array({sql_literals(columns)}) AS ARRAY<STRING>), "
        "name -> int(array_position(header, name)) - 1)"
    )
    layouts = _parse_headers(lines).select(
        "file_name", *named_columns(width="size(header)", positions=positions)
    )
    data_df = repartition_for_parallelism(data_lines(lines))
    fields = evaluate_once(
        f"if({has_valid_quoting('line_text')}, {split_fields('line_text')}, NULL)"
    )
    reason = """CASE WHEN fields IS NULL THEN 'broken_quoting'
                     WHEN width IS NULL THEN 'no_readable_header'
                     WHEN size(fields) > width THEN 'too_many_fields' END"""
    return (
        lookup_join(data_df, with_size_stats(layouts), ["file_name"], "left")
        .selectExpr("*", f"{fields} AS fields")
        .selectExpr("*", f"{reason} AS reason")
    )


def extract_text_cells(split_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the cells of valid lines as strings, with null for absent cells and missing markers.

    `split_df` must come from `split_lines` called with the schema's columns.
    """
    return _cells(split_df.filter("reason IS NULL"), schema).drop(*_ERROR_COLUMNS)


def parse_lines(split_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the schema's types, keeping `reason` and `line_text` for malformed lines.

    Missing and unparseable cells both become null. `missing_cells` counts only the former.
    """
    parse_exprs = {field.name: parse_as(field.name, field.dataType) for field in schema}
    return _cells(split_df, schema).select(
        *LINE_KEY,
        *named_columns(**parse_exprs, missing_cells=null_count(schema.names)),
        *_ERROR_COLUMNS,
    )


def parse_valid_rows(split_df: DataFrame, schema: StructType) -> DataFrame:
    """Apply `parse_lines` to the well-formed lines and drop the error columns."""
    return parse_lines(split_df.filter("reason IS NULL"), schema).drop(*_ERROR_COLUMNS)


def _cells(split_df: DataFrame, schema: StructType) -> DataFrame:
    cell_exprs = {
        "reason": "reason",
        "line_text": "if(reason IS NULL, NULL, line_text)",
    }
    for index, field in enumerate(schema):
        cell = null_if_missing(f"get(usable, get(positions, {index}))")
        # Only unescape strings: a quote makes a number or date unparseable, escaped or not.
        cell_exprs[field.name] = unescape(cell) if field.dataType == TEXT else cell
    fields_df = split_df.selectExpr("*", "if(reason IS NULL, fields, NULL) AS usable")
    return add_codegen_barrier(
        fields_df.select(*LINE_KEY, *named_columns(**cell_exprs))
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each header field of each file."""
    group_keys = ["file_name", "column_no"]
    cells = (
        split_lines(lines)
        .filter("reason IS NULL")
        .selectExpr("file_name", "posexplode(fields) AS (place, field)")
        .selectExpr(
            "file_name", "place + 1 AS column_no", f"{null_if_missing('field')} AS cell"
        )
    )
    cell_stats = cells.groupBy(*group_keys).agg(
        *named_columns(reached="count(*)", **type_inference_counts("cell"))
    )
    header_columns = (
        _parse_headers(lines)
        .selectExpr("file_name", "posexplode(header) AS (place, field)")
        .selectExpr(
            "file_name", "place + 1 AS column_no", f"{unescape('field')} AS column_name"
        )
    )
    counts = {
        name: f"coalesce(sum({name}), 0)"
        for name in cell_stats.columns
        if name not in group_keys
    }
    return (
        union([cell_stats, header_columns])
        .groupBy(*group_keys)
        .agg(*named_columns(column_name="max(column_name)", **counts))
        # Every line has a first field, so the maximum count is the file's number of valid rows.
        .selectExpr("*", "max(reached) OVER (PARTITION BY file_name) AS data_rows")
        .selectExpr(
            *group_keys,
            "column_name",
            f"{inferred_type('data_rows', 'present', 'numbers', 'integers')} AS inferred_type",
            "data_rows",
            "data_rows - present AS missing_cells",
        )
    )
