"""DuckDB SQL for the dashboard's KPIs, chart series and top-N rankings."""

from wardlens.plans.marts_sql import (
    COHORT_ANALYSIS,
    COST_DRIVERS,
    MEMBER_ROLLUP,
    PROVIDER_PERFORMANCE,
    UTILIZATION_MONTHLY,
    to_exact_decimal,
    mean,
)

EXECUTIVE_KPIS = f"""
WITH months AS ({UTILIZATION_MONTHLY}),
latest AS (FROM months WHERE service_month IS NOT NULL ORDER BY service_month DESC LIMIT 1),
rates AS (
    SELECT avg(readmission_rate) AS unrounded, {mean(to_exact_decimal("readmission_rate"))} AS shown
    FROM ({MEMBER_ROLLUP})
)
SELECT paid AS total_paid,
       claim_count AS total_claims,
       (SELECT unrounded FROM rates) AS avg_readmission_rate,
       (SELECT service_month FROM latest) AS latest_month,
       (SELECT total_claims FROM latest) AS latest_month_claims,
       (SELECT total_paid FROM latest) AS latest_month_paid,
       (SELECT readmission_rate FROM latest) AS latest_month_readmission_rate,
       format('${{:,}}', round_even(paid, 0)::BIGINT) AS total_paid_label,
       format('{{:,}}', claim_count) AS total_claims_label,
       (SELECT format('{{:.2f}}%', shown) FROM rates) AS readmission_label
FROM (
    SELECT coalesce(sum({to_exact_decimal("total_paid")}), 0)::DOUBLE AS paid,
           coalesce(sum(total_claims), 0)::BIGINT AS claim_count
    FROM months
)
"""

MONTHLY_TREND_SERIES = f"""
SELECT service_month, total_paid, readmission_rate
FROM ({UTILIZATION_MONTHLY})
WHERE service_month IS NOT NULL
ORDER BY 1
"""

TOP_COST_DRIVERS = f"""
SELECT row_number() OVER (ORDER BY total_paid DESC, diagnosis_group)::INT AS place,
       diagnosis_group, claim_count, avg_paid_per_claim, readmission_rate, total_paid
FROM ({COST_DRIVERS})
ORDER BY place
LIMIT 10
"""

PROVIDER_COST_VS_READMISSION = f"""
SELECT * EXCLUDE (avg_length_of_stay, followup_rate) FROM ({PROVIDER_PERFORMANCE})
"""

BEST_PROVIDERS = f"""
SELECT row_number() OVER (
           ORDER BY readmission_rate NULLS LAST, provider_id, provider_name, provider_specialty
       )::INT AS place, *
FROM ({PROVIDER_PERFORMANCE})
ORDER BY place
LIMIT 20
"""

COHORT_MATRIX = f"""
SELECT plan_type, chronic_band, avg(avg_readmission_rate) AS avg_readmission_rate,
       sum(members)::BIGINT AS members
FROM ({COHORT_ANALYSIS})
GROUP BY 1, 2
"""

COHORT_HEATMAP = f"""
SELECT chronic_band,
       max(rate) FILTER (plan_type = 'Bronze') AS bronze,
       max(rate) FILTER (plan_type = 'Silver') AS silver,
       max(rate) FILTER (plan_type = 'Gold') AS gold,
       max(rate) FILTER (plan_type = 'Platinum') AS platinum
FROM (
    SELECT plan_type, chronic_band, {mean(to_exact_decimal("avg_readmission_rate"))} AS rate
    FROM ({COHORT_ANALYSIS})
    GROUP BY 1, 2
)
GROUP BY 1
"""

HIGHEST_RISK_COHORTS = f"""
SELECT row_number() OVER (
           ORDER BY avg_readmission_rate DESC NULLS LAST, plan_type, region, age_band, chronic_band
       )::INT AS place, *
FROM ({COHORT_ANALYSIS})
ORDER BY place
LIMIT 20
"""
