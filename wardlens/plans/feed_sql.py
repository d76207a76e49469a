"""DuckDB SQL that fully recomputes the claims and marts with the change feed applied."""

from wardlens.plans.marts_sql import (
    MEMBER_ROLLUP,
    UTILIZATION_MONTHLY,
    rounded_quotient,
)

_MERGE_CTES = """
WITH added AS (
    SELECT * EXCLUDE (feed_id, changed_at, change_type)
    FROM claim_feed
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, feed_id DESC) = 1
        AND change_type <> 'void'
),
changed AS (FROM claims SEMI JOIN claim_feed USING (claim_id) UNION ALL FROM added),
merged AS (FROM claims ANTI JOIN claim_feed USING (claim_id) UNION ALL FROM added)
"""

MERGED_CLAIMS = f"{_MERGE_CTES} SELECT * FROM merged"

REFRESHED_UTILIZATION = f"""
{_MERGE_CTES}
SELECT *, coalesce(service_month, '') IN (
    SELECT coalesce(strftime(service_date, '%Y-%m'), '') FROM changed
) AS touched
FROM (WITH claims AS (FROM merged) {UTILIZATION_MONTHLY})
"""

REFRESHED_MEMBER_ROLLUP = f"""
{_MERGE_CTES}
SELECT *, (member_id IN (SELECT member_id FROM changed)) IS TRUE AS touched
FROM (WITH claims AS (FROM merged) {MEMBER_ROLLUP})
"""

FEED_RESTATEMENTS = f"""
{_MERGE_CTES},
months AS (
    SELECT strftime(service_date, '%Y-%m') AS service_month,
           count(*) FILTER (side = 'changed') AS changes,
           count(*) FILTER (side = 'added') AS rows_added,
           coalesce(sum(paid_amount) FILTER (side = 'before'), 0) AS earlier,
           coalesce(sum(paid_amount) FILTER (side = 'after'), 0) AS later
    FROM (
        SELECT 'before' AS side, * FROM claims UNION ALL SELECT 'after', * FROM merged
        UNION ALL SELECT 'changed', * FROM changed UNION ALL SELECT 'added', * FROM added
    )
    GROUP BY 1
)
SELECT service_month, changes - rows_added AS rows_removed, rows_added,
       earlier::DOUBLE AS paid_before, later::DOUBLE AS paid_after,
       if(earlier > 0, {rounded_quotient("100 * (later - earlier)", "earlier")}, NULL) AS paid_change_pct
FROM months
WHERE changes > 0
"""
