"""The five SQL reports in DuckDB SQL. DuckDB rounds ties away from zero."""


def _rounded_mean_sql(expr: str) -> str:
    return f"round((100 * sum({expr}))::DOUBLE / count({expr})) / 100"


MONTHLY_TREND = f"""
SELECT date_trunc('month', service_date)::DATE AS service_month,
       count(*) AS total_claims,
       count(DISTINCT member_id) AS unique_members,
       {_rounded_mean_sql("length_of_stay")} AS avg_length_of_stay,
       {_rounded_mean_sql("100 * readmitted_30d::BIGINT")} AS readmission_rate_pct,
       sum(paid_amount)::DOUBLE AS total_paid_amount
FROM claims
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

COST_DRIVERS = f"""
SELECT diagnosis_group,
       count(*) AS claim_count,
       sum(paid_amount)::DOUBLE AS total_paid_amount,
       {_rounded_mean_sql("paid_amount")} AS avg_paid_amount,
       {_rounded_mean_sql("100 * readmitted_30d::BIGINT")} AS readmission_rate_pct
FROM claims
GROUP BY 1
ORDER BY 3 DESC NULLS FIRST, 1 NULLS LAST
"""

PROVIDER_SCORECARD = f"""
SELECT provider_id, provider_name, provider_specialty,
       count(*) AS claim_count,
       {_rounded_mean_sql("paid_amount")} AS avg_paid_amount,
       {_rounded_mean_sql("length_of_stay")} AS avg_length_of_stay,
       {_rounded_mean_sql("100 * followup_within_7d::BIGINT")} AS followup_rate_pct,
       {_rounded_mean_sql("100 * readmitted_30d::BIGINT")} AS readmission_rate_pct
FROM claims
GROUP BY 1, 2, 3
HAVING claim_count >= 30
ORDER BY 8 NULLS LAST, 5 DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

COHORT_ANALYSIS = f"""
SELECT plan_type, region, chronic_band,
       count(*) AS members,
       sum(paid)::DOUBLE AS cohort_total_paid,
       {_rounded_mean_sql("paid")} AS avg_paid_per_member,
       round(round(100 * avg(rate), 8)) / 100 AS avg_readmission_rate_pct
FROM (
    SELECT member_id, plan_type, region,
           CASE WHEN chronic_conditions_count <= 1 THEN '0-1'
                WHEN chronic_conditions_count <= 3 THEN '2-3' ELSE '4+' END AS chronic_band,
           sum(paid_amount) AS paid, 100 * avg(readmitted_30d) AS rate
    FROM members JOIN claims USING (member_id)
    GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2, 3
ORDER BY 5 DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3
"""

FOLLOWUP_IMPACT = f"""
SELECT followup_within_7d,
       count(*) AS claims,
       {_rounded_mean_sql("100 * readmitted_30d::BIGINT")} AS readmission_rate_pct,
       {_rounded_mean_sql("length_of_stay")} AS avg_length_of_stay
FROM claims
GROUP BY 1
ORDER BY 1 DESC NULLS FIRST
"""
