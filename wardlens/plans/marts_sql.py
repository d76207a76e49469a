"""DuckDB SQL for the marts.

Means are computed from integer hundredths with a single division, so rounding ties stay exact.
"""


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded half-even to two decimals; null if the denominator is 0."""
    scaled = (
        f"(10000 * ({numerator}))::DOUBLE / nullif(100 * ({denominator}), 0)::DOUBLE"
    )
    return f"(round_even({scaled}, 0) / 100)"


def mean(expr: str) -> str:
    """Return SQL for the mean of the non-null values, rounded half-even to two decimals."""
    return rounded_quotient(f"sum({expr})", f"count({expr})")


def to_exact_decimal(expr: str) -> str:
    """Return SQL that casts a double already rounded to two places to an exact decimal."""
    return f"{expr}::DECIMAL(18, 2)"


AGE_BAND = """CASE WHEN age BETWEEN 17 AND 34 THEN '18-34' WHEN age BETWEEN 35 AND 49 THEN '35-49'
    WHEN age BETWEEN 50 AND 64 THEN '50-64' WHEN age BETWEEN 65 AND 120 THEN '65+'
    ELSE 'Unknown' END"""

CHRONIC_BAND = """CASE WHEN chronic_conditions_count BETWEEN -1 AND 1 THEN '0-1'
    WHEN chronic_conditions_count BETWEEN 2 AND 3 THEN '2-3'
    WHEN chronic_conditions_count BETWEEN 4 AND 99 THEN '4+' ELSE 'Unknown' END"""

UTILIZATION_MONTHLY = f"""
SELECT strftime(service_date, '%Y-%m') AS service_month,
       count(claim_id) AS total_claims,
       count(DISTINCT member_id) AS unique_members,
       {mean("length_of_stay")} AS avg_length_of_stay,
       {mean("100 * readmitted_30d::BIGINT")} AS readmission_rate,
       coalesce(sum(paid_amount), 0)::DOUBLE AS total_paid
FROM claims
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

COST_MEASURES = f"""count(claim_id) AS claim_count,
       coalesce(sum(allowed_amount), 0)::DOUBLE AS total_allowed,
       coalesce(sum(paid_amount), 0)::DOUBLE AS total_paid,
       {mean("paid_amount")} AS avg_paid_per_claim,
       {mean("100 * readmitted_30d::BIGINT")} AS readmission_rate"""

COST_DRIVERS = f"""
SELECT diagnosis_group, {COST_MEASURES}
FROM claims
WHERE diagnosis_group IS NOT NULL
GROUP BY 1
ORDER BY total_paid DESC, 1
"""

PROVIDER_PERFORMANCE = f"""
SELECT provider_id, provider_name, provider_specialty,
       count(claim_id) AS claim_count,
       {mean("paid_amount")} AS avg_paid_per_claim,
       {mean("length_of_stay")} AS avg_length_of_stay,
       {mean("100 * readmitted_30d::BIGINT")} AS readmission_rate,
       {mean("100 * followup_within_7d::BIGINT")} AS followup_rate
FROM claims
WHERE provider_id IS NOT NULL AND provider_name IS NOT NULL AND provider_specialty IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(claim_id) >= 30
ORDER BY sum(readmitted_30d) / count(readmitted_30d) NULLS LAST,
         avg(paid_amount) DESC NULLS LAST, 1, 2, 3
"""

MEMBER_ROLLUP = f"""
SELECT totals.*, region, plan_type, age, chronic_conditions_count,
       risk_score_baseline::DOUBLE AS risk_score_baseline,
       {AGE_BAND} AS age_band,
       {CHRONIC_BAND} AS chronic_band
FROM (
    SELECT member_id,
           count(claim_id) AS total_claims,
           coalesce(sum(paid_amount), 0)::DOUBLE AS total_paid,
           {mean("length_of_stay")} AS avg_length_of_stay,
           {mean("100 * readmitted_30d::BIGINT")} AS readmission_rate,
           {mean("prior_ed_visits_6m")} AS avg_prior_ed_visits
    FROM claims
    WHERE member_id IS NOT NULL
    GROUP BY 1
) totals
LEFT JOIN members ON members.member_id = totals.member_id
ORDER BY totals.member_id
"""

COHORT_ANALYSIS = f"""
SELECT plan_type, region, age_band, chronic_band,
       count(*) AS members,
       sum({to_exact_decimal("total_paid")})::DOUBLE AS total_cost,
       {mean(to_exact_decimal("total_paid"))} AS avg_cost_per_member,
       {mean(to_exact_decimal("readmission_rate"))} AS avg_readmission_rate
FROM ({MEMBER_ROLLUP})
WHERE plan_type IS NOT NULL AND region IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY total_cost DESC, 1, 2, 3, 4
"""

_CONTROL_TOTAL_COLUMNS = (
    ("utilization_monthly", UTILIZATION_MONTHLY, "total_claims", "total_paid"),
    ("cost_drivers", COST_DRIVERS, "claim_count", "total_paid"),
    ("provider_performance", PROVIDER_PERFORMANCE, "claim_count", None),
    ("member_rollup", MEMBER_ROLLUP, "total_claims", "total_paid"),
    ("cohort_analysis", COHORT_ANALYSIS, "members", "total_cost"),
)

MART_CONTROL_TOTALS = "UNION ALL".join(f"""
SELECT '{name}' AS mart, count(*) AS row_count, coalesce(sum({count_col}), 0)::BIGINT AS counted,
       {f"coalesce(sum({to_exact_decimal(paid_col)}), 0)" if paid_col else "NULL"}::DOUBLE AS paid
FROM ({mart_sql})
""" for name, mart_sql, count_col, paid_col in _CONTROL_TOTAL_COLUMNS)

MART_RECONCILIATION = f"""
SELECT mart, source_claims, mart_claims, mart_claims - source_claims AS claims_gap,
       source_paid::DOUBLE AS source_paid, paid AS mart_paid,
       ({to_exact_decimal("paid")} - totals.source_paid)::DOUBLE AS paid_gap,
       coalesce(claims_gap = 0, true) AND coalesce(paid_gap = 0, true) AS reconciled
FROM (
    SELECT *, CASE WHEN mart <> 'cohort_analysis' THEN counted END AS mart_claims,
           (SELECT count(*) FROM claims) AS source_claims,
           (SELECT coalesce(sum(paid_amount), 0) FROM claims) AS source_paid
    FROM ({MART_CONTROL_TOTALS})
) totals
"""
