"""The spend analyses in DuckDB SQL."""

from wardlens.plans.marts_sql import COST_MEASURES, rounded_quotient

_DIAGNOSIS_PAID = "sum(sum(paid_amount)) OVER (PARTITION BY diagnosis_group)"

PROCEDURE_COST_DRIVERS = f"""
SELECT diagnosis_group, procedure_group, {COST_MEASURES},
       {rounded_quotient("100 * coalesce(sum(paid_amount), 0)", _DIAGNOSIS_PAID)} AS paid_share_pct
FROM claims
WHERE diagnosis_group IS NOT NULL AND procedure_group IS NOT NULL
GROUP BY 1, 2
"""


def _percent_change_sql(metric: str, prior_alias: str) -> str:
    change_sql = rounded_quotient(
        f"100 * (this.{metric} - {prior_alias}.{metric})", f"{prior_alias}.{metric}"
    )
    return f"CASE WHEN {prior_alias}.{metric} > 0 THEN {change_sql} END"


SPEND_GROWTH_BY_DIAGNOSIS = f"""
WITH months AS (
    SELECT diagnosis_group AS dx, date_trunc('month', service_date) AS began,
           count(claim_id) AS volume, coalesce(sum(paid_amount), 0) AS paid
    FROM claims
    WHERE diagnosis_group IS NOT NULL AND service_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.dx AS diagnosis_group, strftime(this.began, '%Y-%m') AS service_month,
       this.volume AS claim_count, this.paid::DOUBLE AS total_paid,
       {_percent_change_sql("paid", "month_ago")} AS paid_change_month_pct,
       {_percent_change_sql("paid", "year_ago")} AS paid_change_year_pct,
       {_percent_change_sql("volume", "year_ago")} AS claims_change_year_pct
FROM months this
LEFT JOIN months month_ago
       ON month_ago.dx = this.dx AND month_ago.began + INTERVAL 1 MONTH = this.began
LEFT JOIN months year_ago
       ON year_ago.dx = this.dx AND year_ago.began + INTERVAL 1 YEAR = this.began
"""

HIGH_COST_MEMBERS = """
SELECT row_number() OVER costliest AS place, member_id, total_claims, paid::DOUBLE AS total_paid,
       sum(paid) OVER costliest / nullif(sum(paid) OVER (), 0) AS cumulative_share
FROM (
    SELECT member_id, count(claim_id) AS total_claims, coalesce(sum(paid_amount), 0) AS paid
    FROM claims
    WHERE member_id IS NOT NULL
    GROUP BY 1
)
WINDOW costliest AS (ORDER BY paid DESC, member_id)
QUALIFY place <= ceil(count(*) OVER () / 100)
"""

COST_PER_MEMBER_MONTH = f"""
WITH cover AS (
    SELECT member_id, plan_type, date_trunc('month', enrollment_date) AS since
    FROM members
    WHERE member_id IS NOT NULL AND plan_type IS NOT NULL AND enrollment_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY enrollment_date, plan_type) = 1
),
months AS (
    SELECT plan_type, date_trunc('month', service_date) AS began,
           count(claim_id) AS claim_count, coalesce(sum(paid_amount), 0) AS paid
    FROM claims JOIN cover USING (member_id)
    WHERE service_date >= since
    GROUP BY 1, 2
)
SELECT plan_type, strftime(began, '%Y-%m') AS service_month, count(*) AS enrolled_members,
       claim_count, paid::DOUBLE AS total_paid,
       {rounded_quotient("paid", "count(*)")} AS paid_per_member,
       {rounded_quotient("1000 * claim_count", "count(*)")} AS claims_per_thousand
FROM months JOIN cover USING (plan_type)
WHERE since <= began
GROUP BY plan_type, began, claim_count, paid
"""

CARE_EPISODES = """
WITH stays AS (
    SELECT member_id, service_date, paid_amount, coalesce(service_date, 'infinity') AS day,
           (discharge_date - service_date BETWEEN 0 AND 365) IS TRUE AS has_end,
           CASE WHEN has_end THEN discharge_date ELSE service_date END AS until
    FROM claims WHERE member_id IS NOT NULL
),
starts AS (
    SELECT DISTINCT member_id, day, service_date AS start_date
    FROM stays own
    WHERE NOT EXISTS (
        FROM stays other
        WHERE other.member_id = own.member_id
          AND other.service_date < own.service_date AND other.until >= own.service_date
    )
)
SELECT stays.member_id, (row_number() OVER timeline)::INT AS episode_no, start_date,
       max(until) AS end_date, count(*) AS claim_rows,
       count(*) FILTER (NOT has_end) AS unknown_ends,
       coalesce(sum(paid_amount), 0)::DOUBLE AS total_paid,
       (lead(start_date) OVER timeline - end_date)::INT AS days_to_next,
       coalesce(days_to_next <= 30, false) AS readmitted
FROM stays ASOF JOIN starts ON stays.member_id = starts.member_id AND stays.day >= starts.day
GROUP BY stays.member_id, start_date
WINDOW timeline AS (PARTITION BY stays.member_id ORDER BY start_date)
"""
