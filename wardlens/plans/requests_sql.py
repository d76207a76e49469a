"""The scoring request jobs in DuckDB SQL.

DuckDB's JSON parser accepts trailing commas and NaN, and keeps the first value of a duplicate key.
These queries are therefore only valid for logs without such payloads; the tests check those cases
against Python's JSON parser.
"""

from wardlens.plans.deliveries_sql import NUMBER_PATTERN
from wardlens.plans.quality_sql import failed
from wardlens.plans.scoring_sql import BUCKET, PREDICTION, PROBABILITY
from wardlens.plans.training_sql import TRAINING_FRAME
from wardlens.schema import CATEGORICAL_FEATURES, CATEGORIES, FEATURES, NUMERIC_FEATURES


def _parse_feature_sql(name: str) -> str:
    type_sql = f"json_type(sent, '$.{name}')"
    value_sql = f"json_extract_string(sent, '$.{name}')"
    if name in CATEGORICAL_FEATURES:
        return f"CASE WHEN {type_sql} = 'VARCHAR' THEN {value_sql} END AS {name}"
    return f"""CASE WHEN {type_sql} = 'BOOLEAN' THEN ({value_sql} = 'true')::DOUBLE
        WHEN {type_sql} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match({value_sql}, {NUMBER_PATTERN})
        THEN try_cast(trim({value_sql}) AS DOUBLE) END AS {name}"""


def _integer_range_rule(name: str, min_value: int, max_value: int) -> dict[str, str]:
    return {
        name: f"{name} BETWEEN {min_value} AND {max_value} AND {name} = floor({name})"
    }


_RULES = {
    **_integer_range_rule("age", 18, 100),
    **_integer_range_rule("chronic_conditions_count", 0, 15),
    "risk_score_baseline": "risk_score_baseline BETWEEN 0 AND 1",
    **_integer_range_rule("length_of_stay", 1, 60),
    **_integer_range_rule("prior_ed_visits_6m", 0, 30),
    "medication_adherence": "medication_adherence BETWEEN 0 AND 1",
    "allowed_amount": "allowed_amount >= 0 AND isfinite(allowed_amount)",
    "paid_amount": "paid_amount >= 0 AND isfinite(paid_amount)",
    "followup_within_7d": "followup_within_7d IN (0, 1)",
    **{name: f"{name} IN {CATEGORIES[name]}" for name in CATEGORICAL_FEATURES},
}

# `calls` has one row per request delivery; `checked` and `scored` have one row per record.
PARSED_REQUESTS = f"""
WITH calls AS MATERIALIZED (
    SELECT row_number() OVER () AS call_no, request_id, timezone('UTC', received_at) AS utc_time,
           row_number() OVER (PARTITION BY request_id) AS delivery,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN NULL
                WHEN endpoint <> '/predict/batch' THEN [body]
                WHEN json_type(body, '$.records') = 'ARRAY' THEN json_extract(body, '$.records[*]')
           END AS sent_records
    FROM (SELECT *, if(json_valid(payload), payload::JSON, NULL) AS body FROM score_requests)
),
records AS MATERIALIZED (
    SELECT * EXCLUDE (sent), {", ".join(map(_parse_feature_sql, FEATURES))}
    FROM (
        SELECT * EXCLUDE (sent_records), unnest(sent_records) AS sent,
               (generate_subscripts(sent_records, 1) - 1)::INT AS record_no
        FROM calls
    )
),
checked AS (SELECT *, {failed(_RULES)} AS invalid_fields FROM records),
scored AS (SELECT *, {PROBABILITY} AS p FROM checked WHERE len(invalid_fields) = 0)
"""

REQUEST_RECORDS = f"""
{PARSED_REQUESTS} SELECT request_id, record_no, {", ".join(FEATURES)} FROM records
"""

CHECKED_RECORDS = f"""
{PARSED_REQUESTS}
SELECT request_id, record_no, invalid_fields, len(invalid_fields) = 0 AS is_valid FROM checked
"""

SCORED_RECORDS = (
    f"{PARSED_REQUESTS} SELECT request_id, record_no, {PREDICTION} FROM scored"
)

REQUEST_RESPONSES = f"""
{PARSED_REQUESTS}
SELECT request_id,
       CASE WHEN sent_records IS NULL THEN 'unreadable'
            WHEN len(sent_records) = 0 OR len(sent_records) > 500 THEN 'bad_size'
            WHEN len(probabilities) = len(sent_records) THEN 'scored' ELSE 'invalid' END AS outcome,
       len(sent_records)::INT AS record_count,
       if(outcome = 'scored', probabilities, NULL) AS risk_probabilities,
       if(outcome = 'scored', buckets, NULL) AS risk_buckets,
       if(outcome = 'scored', '1.0.0', NULL) AS model_version
FROM calls
LEFT JOIN (
    SELECT call_no, list(round(p, 4) ORDER BY record_no) AS probabilities,
           list({BUCKET} ORDER BY record_no) AS buckets
    FROM scored
    GROUP BY 1
) USING (call_no)
"""

_UNPIVOT_FEATURES = f"""unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]) AS number,
           unnest([{"NULL, " * len(NUMERIC_FEATURES)}{", ".join(CATEGORICAL_FEATURES)}]) AS word"""
_BIN = "coalesce(word, len(list_filter(points, lambda point: point < number))::VARCHAR) AS bin"

FEATURE_DRIFT = f"""
{PARSED_REQUESTS},
baseline AS (SELECT {_UNPIVOT_FEATURES} FROM ({TRAINING_FRAME})),
arrived AS (
    SELECT utc_time::DATE AS request_day, {_UNPIVOT_FEATURES}
    FROM checked
    WHERE len(invalid_fields) = 0 AND delivery = 1
),
cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * n + 9) // 10]) AS points
    FROM (
        SELECT feature, list_sort(list(number)) AS sorted, count(*) AS n FROM baseline GROUP BY 1
    )
),
expected AS (
    SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS b
    FROM (SELECT feature, {_BIN} FROM baseline JOIN cuts USING (feature))
    GROUP BY 1, 2
),
seen AS (
    SELECT request_day, feature, bin, count(*) AS hits
    FROM (SELECT request_day, feature, {_BIN} FROM arrived LEFT JOIN cuts USING (feature))
    GROUP BY 1, 2, 3
),
days AS (SELECT request_day, feature, sum(hits)::BIGINT AS records FROM seen GROUP BY 1, 2),
shares AS (
    SELECT request_day, feature, greatest(b, 0.0001) AS b, hits
    FROM (SELECT request_day, feature, bin, b FROM days JOIN expected USING (feature))
    FULL JOIN seen USING (request_day, feature, bin)
)
SELECT request_day, feature, records,
       CASE WHEN EXISTS (FROM baseline) THEN sum((c - b) * ln(c / b)) END AS psi
FROM (
    SELECT *, greatest(hits / records, 0.0001) AS c
    FROM shares JOIN days USING (request_day, feature)
)
GROUP BY 1, 2, 3
"""
