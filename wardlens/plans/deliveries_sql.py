"""DuckDB SQL for parsing and validating CSV deliveries."""

from pyspark.sql.types import StructField

from wardlens.functions.csv_text import NULL_MARKERS
from wardlens.plans.marts_sql import COHORT_ANALYSIS
from wardlens.plans.quality_sql import (
    CLAIM_RULES,
    MEMBER_EXISTS,
    failed,
    null_cells,
    null_count_sql,
    build_validation_report_sql,
)
from wardlens.plans.scoring_sql import BUCKET, PROBABILITY
from wardlens.schema import DATE, FEATURES, INT, MAX_LENGTHS, PRIMARY_KEYS, TABLES, TEXT

NUMBER_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"

_DELIVERY_TABLES = {"members": "member_files", "claims": "claim_files"}
_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _split_lines_sql(delivery_table: str) -> str:
    return f"""
SELECT file_name, line_no,
       list_transform(
           regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
           lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM {delivery_table}
WHERE line_text <> '' AND regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
"""


def _valid_lines_sql(delivery_table: str) -> str:
    return f"""
SELECT file_name, body.line_no, body.fields, head.fields AS header
FROM ({_split_lines_sql(delivery_table)}) body JOIN ({_split_lines_sql(delivery_table)}) head USING (file_name)
WHERE head.line_no = 1 AND body.line_no <> 1 AND len(body.fields) <= len(head.fields)
"""


def _cell_expr(position: str) -> str:
    return f"CASE WHEN fields[{position}] NOT IN {NULL_MARKERS} THEN fields[{position}] END"


def _typed_value_expr(column: StructField) -> str:
    name = column.name
    if column.dataType == TEXT:
        return name
    patterns = {DATE: "'[0-9]{4}-[0-9]{2}-[0-9]{2}'", INT: r"' *[+-]?[0-9]+(\.0+)? *'"}
    return (
        f"CASE WHEN regexp_full_match({name}, {patterns.get(column.dataType, NUMBER_PATTERN)}) "
        f"THEN try_cast(trim({name}) AS {column.dataType.simpleString()}) END"
    )


def _table_ctes(table: str) -> str:
    """Build the CTEs for a delivery's string values and its typed rows."""
    positions = {
        name: f"list_position(header, '{name}')" for name in TABLES[table].names
    }
    text_cols = ", ".join(
        f"{_cell_expr(position)} AS {name}" for name, position in positions.items()
    )
    typed_cols = ", ".join(
        f"{_typed_value_expr(column)} AS {column.name}" for column in TABLES[table]
    )
    return f"""
{table}_cells AS (SELECT file_name, line_no, {text_cols} FROM ({_valid_lines_sql(_DELIVERY_TABLES[table])})),
{table} AS (SELECT file_name, line_no, {typed_cols} FROM {table}_cells)
"""


_DELIVERY_CTES = f"WITH {_table_ctes('members')}, {_table_ctes('claims')}"

DELIVERED_MEMBERS = f"WITH {_table_ctes('members')} SELECT * FROM members"

DELIVERED_CLAIMS = f"WITH {_table_ctes('claims')} SELECT * FROM claims"

DELIVERED_COHORTS = f"{_DELIVERY_CTES} {COHORT_ANALYSIS}"

DELIVERY_REPORT = f"""
{_DELIVERY_CTES}
SELECT *, (
    SELECT count(*) FROM (FROM member_files UNION ALL FROM claim_files)
    WHERE line_no <> 1 AND line_text <> ''
) - member_rows - claim_rows AS quarantined_lines
FROM ({build_validation_report_sql(null_cells("members_cells", "claims_cells"))})
"""

INFERRED_SCHEMAS = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, file_name, column_no::INT AS column_no, column_name,
       CASE WHEN count(line_no) = 0 OR bool_or(NOT regexp_full_match(cell, {NUMBER_PATTERN})) THEN 'string'
            WHEN count(try_cast(trim(cell) AS BIGINT)) FILTER (cell NOT LIKE '%.%') = count(*)
            THEN 'bigint' ELSE 'double' END AS inferred_type,
       count(line_no) AS data_rows, count(line_no) - count(cell) AS missing_cells
FROM (
    SELECT file_name, column_no, column_name, line_no, {_cell_expr("column_no")} AS cell
    FROM (
        SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
        FROM ({_split_lines_sql(delivery_table)})
        WHERE line_no = 1
    ) LEFT JOIN ({_valid_lines_sql(delivery_table)}) USING (file_name)
)
GROUP BY file_name, column_no, column_name
""" for table, delivery_table in _DELIVERY_TABLES.items())


def _constraints(table: str) -> list[tuple[str, str, str]]:
    """Return a (column, constraint, violation count expression) tuple for each constraint."""
    key = PRIMARY_KEYS[table]
    constraints = [(key, "primary_key", f"count(*) - count(DISTINCT {key})")]
    for column in TABLES[table]:
        name = column.name
        constraints.append((name, "not_null", f"count(*) - count({name})"))
        if column.dataType == TEXT:
            too_long = f"length({name}) > {MAX_LENGTHS[name]}"
            constraints.append((name, "max_length", f"count(*) FILTER ({too_long})"))
        else:
            constraints.append(
                (
                    name,
                    "data_type",
                    f"count({name}) - count({_typed_value_expr(column)})",
                )
            )
    return constraints


_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', '{constraint}', {count_expr} FROM {table}_cells"
    for table in PRIMARY_KEYS
    for column, constraint, count_expr in _constraints(table)
)

CONSTRAINT_VIOLATIONS = f"""
{_DELIVERY_CTES}
SELECT *, violations = 0 AS passed
FROM (
    {_VIOLATIONS}
    UNION ALL
    SELECT 'claims', 'member_id', 'foreign_key', count(member_id)
    FROM claims ANTI JOIN members USING (member_id)
) counts(table_name, column_name, constraint_name, violations)
"""


def _receipts_sql(table: str, rules: dict[str, str]) -> str:
    key = PRIMARY_KEYS[table]
    delivery_table = _DELIVERY_TABLES[table]
    rules = {
        f"{table}_unique_{key}": f"count({key}) OVER (PARTITION BY {key}) = 1",
        "no_missing_values": "gaps = 0",
        **rules,
    }
    violation_counts = ", ".join(
        f"count(*) FILTER ('{name}' IN faults)" for name in rules
    )
    return f"""
SELECT * EXCLUDE (tallies),
       list_where({list(rules)}, list_transform(tallies, lambda n: n > 0)) AS failed_checks,
       list_filter(tallies, lambda n: n > 0) AS failed_rows,
       if(header_readable AND quarantined_lines + bad_rows = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT '{table}' AS table_name, file_name,
           file_name IN (SELECT file_name FROM ({_split_lines_sql(delivery_table)}) WHERE line_no = 1) header_readable,
           count(faults) AS data_rows,
           count(*) FILTER (line_no <> 1 AND line_text <> '') - count(faults) AS quarantined_lines,
           count(*) FILTER (len(faults) > 0) AS bad_rows, [{violation_counts}] AS tallies
    FROM {delivery_table} LEFT JOIN (
        SELECT file_name, line_no, {failed(rules)} AS faults
        FROM {table} JOIN (
            SELECT file_name, line_no, {null_count_sql(TABLES[table].names)} AS gaps FROM {table}_cells
        ) USING (file_name, line_no)
    ) USING (file_name, line_no)
    GROUP BY file_name
)
"""


FILE_RECEIPTS = f"""
{_DELIVERY_CTES}
{_receipts_sql("members", {"member_age_in_range": "age BETWEEN 18 AND 100"})}
UNION ALL
{_receipts_sql("claims", {"claims_member_fk_integrity": MEMBER_EXISTS, **CLAIM_RULES})}
"""

DELIVERY_SCORES = f"""
{_DELIVERY_CTES},
pairs AS (
    SELECT *, {failed({name: f"{name} IS NOT NULL" for name in FEATURES})} AS missing_features
    FROM claims LEFT JOIN (
        SELECT * RENAME (file_name AS member_file_name, line_no AS member_line_no) FROM members
    ) USING (member_id)
)
SELECT file_name, line_no, claim_id, member_id, member_file_name, member_line_no, missing_features,
       round(p, 4) AS risk_probability, if(p IS NULL, NULL, {BUCKET}) AS risk_bucket,
       if(p IS NULL, NULL, '1.0.0') AS model_version
FROM (SELECT *, if(len(missing_features) = 0, {PROBABILITY}, NULL) AS p FROM pairs)
"""
