"""Scoring, evaluation and score-based reports for the released model in DuckDB SQL."""

from wardlens.plans.marts_sql import AGE_BAND, CHRONIC_BAND
from wardlens.plans.training_sql import COMPLETE_CLAIMS
from wardlens.schema import CATEGORICAL_FEATURES, FEATURES

_SLOPE = "weight / coalesce(nullif(spread, 0), 1)"


def _sum_terms_sql(expr: str, predicate: str) -> str:
    return f"coalesce((SELECT sum({expr}) FROM risk_model WHERE {predicate}), 0)"


def _contribution_sql(feature: str) -> str:
    if feature in CATEGORICAL_FEATURES:
        category_slope = _sum_terms_sql(_SLOPE, f"term = '{feature}=' || {feature}")
        centering_offset = _sum_terms_sql(
            f"center * {_SLOPE}", f"starts_with(term, '{feature}=')"
        )
        return f"({category_slope} - {centering_offset})"
    predicate = f"term = '{feature}'"
    return f"({_sum_terms_sql(_SLOPE, predicate)} * ({feature}::DOUBLE - {_sum_terms_sql('center', predicate)}))"


_INTERCEPT = _sum_terms_sql(f"(1 - center) * {_SLOPE}", "term = 'intercept'")

LOG_ODDS = " + ".join([_INTERCEPT, *map(_contribution_sql, FEATURES)])
PROBABILITY = f"1 / (1 + exp(-({LOG_ODDS})))"
BUCKET = "CASE WHEN p < 0.3 THEN 'low' WHEN p < 0.6 THEN 'medium' ELSE 'high' END"
PREDICTION = f"round(p, 4) AS risk_probability, {BUCKET} AS risk_bucket, '1.0.0' AS model_version"

_SCORED = f"SELECT *, {PROBABILITY} AS p FROM ({COMPLETE_CLAIMS})"

LABELLED_SCORES = (
    f"SELECT *, readmitted_30d AS y FROM ({_SCORED}) WHERE readmitted_30d IN (0, 1)"
)

SCORED_CLAIMS = f"SELECT claim_id, member_id, {PREDICTION} FROM ({_SCORED})"


def _confusion_metrics_sql(scores_sql: str, group_keys: str) -> str:
    """Build a query for confusion matrix counts and ROC AUC (rank-sum formula) per group."""
    return f"""
SELECT {group_keys}, count(*) AS n,
       count(*) FILTER (y = 1 AND p >= 0.5) AS tp, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
       count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 0 AND p < 0.5) AS tn,
       (sum(y * midrank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY p)
              + (count(*) OVER (PARTITION BY {group_keys}, p) - 1) / 2 AS midrank
    FROM ({scores_sql})
)
GROUP BY ALL
"""


_PRECISION_AND_RECALL = """coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall"""
_F1_SCORE = 'coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score'

MODEL_EVALUATION = f"""
SELECT n AS rows_used, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       tn AS true_negatives, roc_auc, coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy,
       {_PRECISION_AND_RECALL}, {_F1_SCORE}
FROM ({_confusion_metrics_sql(LABELLED_SCORES, "NULL")})
"""

_SEGMENTS = f"""
SELECT p, y, unnest(['plan_type', 'region', 'gender', 'age_band']) AS dimension,
       unnest([plan_type, region, gender, {AGE_BAND}]) AS segment
FROM ({LABELLED_SCORES})
"""

QUALITY_BY_SEGMENT = f"""
SELECT dimension, segment, n AS claim_rows, (tp + fn) / n AS prevalence,
       (tp + fp) / n AS flagged_rate, {_PRECISION_AND_RECALL}, roc_auc
FROM ({_confusion_metrics_sql(_SEGMENTS, "dimension, segment")})
"""

THRESHOLD_SWEEP = f"""
WITH labelled AS ({LABELLED_SCORES}),
counts AS (
    SELECT pct, count(*) FILTER (y = 1) AS tp, count(*) FILTER (y = 0) AS fp,
           (SELECT count(*) FROM labelled WHERE y = 1) - count(*) FILTER (y = 1) AS fn,
           (SELECT count(*) FROM labelled WHERE y = 0) AS negatives
    FROM range(1, 100) thresholds(pct) LEFT JOIN labelled ON p >= pct / 100
    GROUP BY pct
)
SELECT pct::INT AS threshold_pct, tp + fp AS flagged, tp AS true_positives, {_PRECISION_AND_RECALL},
       coalesce(fp / nullif(negatives, 0), 0) AS false_positive_rate, {_F1_SCORE}
FROM counts
"""

DECILE_LIFT = f"""
SELECT decile, count(*) AS claim_rows, sum(y)::BIGINT AS readmissions, avg(p) AS mean_probability,
       avg(y) AS observed_rate, avg(y) / nullif(max(overall_rate), 0) AS lift,
       sum(sum(y)) OVER (ORDER BY decile) / nullif(sum(sum(y)) OVER (), 0) AS captured_share
FROM (
    SELECT p, y, avg(y) OVER () AS overall_rate,
           (1 + 10 * (rank() OVER (ORDER BY p DESC) - 1) // count(*) OVER ())::INT AS decile
    FROM ({LABELLED_SCORES})
)
GROUP BY decile
"""

_CONTRIBUTION_COLUMNS = ", ".join(
    f"{_contribution_sql(name)} AS {name}_part" for name in FEATURES
)
_EFFECTS = ", ".join(
    f"{{lack: round(avg({name}_part) OVER () - {name}_part, 13), place: {index}, name: '{name}'}}"
    for index, name in enumerate(FEATURES)
)

SCORE_EXPLANATIONS = f"""
SELECT claim_id, member_id, {BUCKET} AS risk_bucket,
       list_transform(greatest_three, lambda effect: effect.name) AS top_features,
       list_transform(greatest_three, lambda effect: -effect.lack) AS top_effects
FROM (
    SELECT claim_id, member_id, p, list_sort([{_EFFECTS}])[1:3] AS greatest_three
    FROM (SELECT *, {_CONTRIBUTION_COLUMNS} FROM ({_SCORED}))
)
"""

FOLLOWUP_WORKLIST = f"""
SELECT row_number() OVER (ORDER BY round(p, 4) DESC, member_id) AS priority,
       member_id, claim_id, service_date, round(p, 4) AS risk_probability
FROM (
    FROM ({_SCORED})
    WHERE claim_id IS NOT NULL AND service_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY service_date DESC, p DESC, claim_id, followup_within_7d
    ) = 1
)
WHERE p >= 0.6 AND followup_within_7d = 0
"""

RISK_ADJUSTED_READMISSIONS = f"""
SELECT provider_id, count(*) AS claim_rows, sum(y)::BIGINT AS observed,
       max(k) * sum(p) AS expected, observed / nullif(expected, 0) AS observed_to_expected,
       observed_to_expected * 100 * max(overall_rate) AS adjusted_rate_pct
FROM (
    SELECT *, sum(y) OVER () / sum(p) OVER () AS k, avg(y) OVER () AS overall_rate
    FROM ({LABELLED_SCORES})
)
WHERE provider_id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 30
"""

COHORT_RISK_MIX = f"""
SELECT plan_type, region, {AGE_BAND} AS age_band, {CHRONIC_BAND} AS chronic_band,
       count(*) AS scored_claims,
       count(*) FILTER (p < 0.3) AS low_claims,
       count(*) FILTER (p >= 0.3 AND p < 0.6) AS medium_claims,
       count(*) FILTER (p >= 0.6) AS high_claims,
       count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (p >= 0.6) AS high_risk_members,
       avg(p) AS mean_probability,
       coalesce(sum(paid_amount) FILTER (p >= 0.6), 0)::DOUBLE AS high_risk_paid
FROM ({_SCORED})
WHERE region IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

FOLLOWUP_OPPORTUNITY = f"""
SELECT diagnosis_group, admission_type, count(*) AS claim_rows,
       avg(p) AS mean_probability, avg(followed) AS mean_probability_with_followup,
       count(*) FILTER (p >= 0.6) AS high_claims,
       count(*) FILTER (followed >= 0.6) AS high_claims_with_followup
FROM (
    SELECT *, {PROBABILITY} AS followed
    FROM (SELECT * REPLACE (1 AS followup_within_7d) FROM ({_SCORED}) WHERE followup_within_7d = 0)
)
GROUP BY 1, 2
"""
