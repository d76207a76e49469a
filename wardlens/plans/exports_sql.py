"""DuckDB SQL for the expected results of database and warehouse loads."""

from wardlens.plans.quality_sql import null_count_sql
from wardlens.schema import CLAIMS, MAX_LENGTHS, MEMBERS, PRIMARY_KEYS, TABLES

DATABASE_CONTROL_TOTALS = f"""
SELECT 'members' AS table_name, count(*) AS row_count, count(DISTINCT member_id) AS distinct_ids,
       coalesce(sum({null_count_sql(MEMBERS.names)}), 0)::BIGINT AS null_cells,
       NULL::DOUBLE AS total_paid
FROM members
UNION ALL
SELECT 'claims', count(*), count(DISTINCT claim_id),
       coalesce(sum({null_count_sql(CLAIMS.names)}), 0)::BIGINT, sum(paid_amount)::DOUBLE
FROM claims
"""


def _constraint_cases_sql(table: str) -> str:
    columns = TABLES[table].names
    too_long = (
        f"length({name}) > {MAX_LENGTHS[name]}"
        for name in columns
        if name in MAX_LENGTHS
    )
    return f"""WHEN {null_count_sql(columns)} > 0 THEN 'not_null'
        WHEN {" OR ".join(too_long)} THEN 'max_length'
        WHEN count(*) OVER (PARTITION BY {PRIMARY_KEYS[table]}) > 1 THEN 'primary_key'"""


WAREHOUSE_OUTCOMES = f"""
WITH judged_members AS (
    SELECT member_id, CASE {_constraint_cases_sql("members")} ELSE 'loaded' END AS outcome FROM members
),
judged_claims AS (
    SELECT CASE {_constraint_cases_sql("claims")}
        WHEN member_id IN (SELECT member_id FROM judged_members WHERE outcome = 'loaded')
        THEN 'loaded' ELSE 'foreign_key' END AS outcome
    FROM claims
)
SELECT 'members' AS table_name, outcome, count(*) AS row_count FROM judged_members GROUP BY 2
UNION ALL
SELECT 'claims', outcome, count(*) FROM judged_claims GROUP BY 2
"""
