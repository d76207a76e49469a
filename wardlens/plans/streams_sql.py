"""DuckDB SQL for the streaming jobs' output tables after all input is processed."""

from wardlens.plans.quality_sql import (
    CLAIM_RULES,
    MEMBER_EXISTS,
    failed,
    null_count_sql,
)
from wardlens.plans.requests_sql import PARSED_REQUESTS
from wardlens.plans.scoring_sql import PREDICTION, PROBABILITY
from wardlens.schema import CLAIMS, FEATURES

_CHANGES = "SELECT DISTINCT * FROM claim_feed WHERE change_type <> 'void'"

_CHANGE_CHECKS = {
    "no_missing_values": f"{null_count_sql(CLAIMS.names)} = 0",
    "claims_member_fk_integrity": "enrolled",
    **CLAIM_RULES,
}

CHECKED_CHANGES = f"""
SELECT feed_id, claim_id, {failed(_CHANGE_CHECKS)} AS failed_checks,
       len(failed_checks) = 0 AS accepted
FROM (SELECT *, {MEMBER_EXISTS} AS enrolled FROM ({_CHANGES}))
"""

SCORED_CHANGES = f"""
SELECT feed_id, claim_id, member_id, {PREDICTION}
FROM (
    SELECT *, {PROBABILITY} AS p
    FROM ({_CHANGES}) JOIN members USING (member_id)
    WHERE {null_count_sql(FEATURES)} = 0
)
"""

HOURLY_RISK_MIX = f"""
{PARSED_REQUESTS}
SELECT date_trunc('hour', utc_time) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (sent_records IS NULL) AS unreadable_requests,
       (coalesce(sum(len(sent_records)), 0) - coalesce(sum(good), 0))::BIGINT AS invalid_records,
       coalesce(sum(low), 0)::BIGINT AS low_records,
       coalesce(sum(good - low - high), 0)::BIGINT AS medium_records,
       coalesce(sum(high), 0)::BIGINT AS high_records,
       sum(risk) / sum(good) AS mean_probability
FROM calls
LEFT JOIN (
    SELECT call_no, count(*) AS good, sum(p) AS risk,
           count(*) FILTER (p < 0.3) AS low, count(*) FILTER (p >= 0.6) AS high
    FROM scored
    GROUP BY 1
) USING (call_no)
WHERE delivery = 1
GROUP BY 1
"""
