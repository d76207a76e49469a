"""DuckDB SQL for the training table and feature preprocessing."""

from wardlens.plans.quality_sql import null_count_sql
from wardlens.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

COMPLETE_CLAIMS = f"""
SELECT * FROM claims JOIN members USING (member_id) WHERE {null_count_sql(FEATURES)} = 0
"""

TRAINING_FRAME = f"""
SELECT claim_id, age, chronic_conditions_count, risk_score_baseline::DOUBLE AS risk_score_baseline,
       length_of_stay, prior_ed_visits_6m, medication_adherence::DOUBLE AS medication_adherence,
       allowed_amount::DOUBLE AS allowed_amount, paid_amount::DOUBLE AS paid_amount,
       followup_within_7d, admission_type, diagnosis_group, provider_specialty, plan_type,
       readmitted_30d
FROM ({COMPLETE_CLAIMS})
WHERE readmitted_30d IS NOT NULL
"""

LABELLED_ROWS = f"SELECT * FROM ({TRAINING_FRAME}) WHERE readmitted_30d IN (0, 1)"

_SCALED = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
    for name in NUMERIC_FEATURES
)

STANDARDIZED_FEATURES = f"""
SELECT claim_id, {_SCALED}, readmitted_30d,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY readmitted_30d)) AS class_weight
FROM ({LABELLED_ROWS})
"""

_CATEGORIES = " UNION ".join(
    f"SELECT {index} AS feature_no, {name} AS category FROM labelled"
    for index, name in enumerate(CATEGORICAL_FEATURES)
)
_CATEGORY_INDICES = ", ".join(
    f"(SELECT place FROM vocabulary WHERE feature_no = {index} AND category = {name})"
    for index, name in enumerate(CATEGORICAL_FEATURES)
)

ONE_HOT_FEATURES = f"""
WITH labelled AS ({LABELLED_ROWS}),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY feature_no, category) - 1)::INT AS place
    FROM ({_CATEGORIES})
)
SELECT claim_id, admission_type, diagnosis_group, provider_specialty, plan_type,
       (SELECT count(*)::INT FROM vocabulary) AS width,
       list_filter(places, lambda place: place IS NOT NULL) AS active_indexes
FROM (SELECT *, [{_CATEGORY_INDICES}] AS places FROM claims LEFT JOIN members USING (member_id))
"""
