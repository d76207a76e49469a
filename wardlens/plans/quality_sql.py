"""Validation, quarantine and data quality diagnostics in DuckDB SQL."""

from collections.abc import Iterable, Mapping

from wardlens.schema import CATEGORIES, CLAIMS, MEMBERS, PRIMARY_KEYS, TABLES, TEXT


def null_count_sql(columns: Iterable[str]) -> str:
    """Build a SQL expression that counts a row's nulls across the given columns."""
    return "(" + " + ".join(f"({column} IS NULL)::INT" for column in columns) + ")"


def failed(rules: Mapping[str, str]) -> str:
    """Build a SQL expression listing the names of the rules that evaluate to false or null."""
    failure_exprs = ", ".join(
        f"if({rule}, NULL, '{name}')" for name, rule in rules.items()
    )
    return f"list_filter([{failure_exprs}], lambda name: name IS NOT NULL)"


MEMBER_EXISTS = "member_id IN (SELECT member_id FROM members)"

CLAIM_RULES = {
    "financial_amount_logic": "paid_amount >= 0 AND paid_amount <= allowed_amount",
    "date_order_valid": "service_date <= discharge_date",
    "admission_type_valid": f"admission_type IN {CATEGORIES['admission_type']}",
    "diagnosis_group_valid": f"diagnosis_group IN {CATEGORIES['diagnosis_group']}",
    "readmitted_30d_binary": "readmitted_30d = 0 OR readmitted_30d = 1",
}


def build_validation_report_sql(missing_count_sql: str) -> str:
    """Build the members and claims validation query, given SQL that counts missing values."""
    violation_counts = {
        "members_unique_member_id": "count(*) - count(DISTINCT member_id) FROM members",
        "claims_unique_claim_id": "count(*) - count(DISTINCT claim_id) FROM claims",
        "no_missing_values": missing_count_sql,
        "claims_member_fk_integrity": f"count(*) FROM claims WHERE ({MEMBER_EXISTS}) IS NOT TRUE",
        "member_age_in_range": "count(*) FROM members WHERE age IS NULL OR age < 18 OR age > 100",
        **{
            name: f"count(*) FROM claims WHERE ({rule}) IS NOT TRUE"
            for name, rule in CLAIM_RULES.items()
        },
    }
    checks_sql = " UNION ALL ".join(
        f"SELECT {check_no}, '{name}', {count_sql}"
        for check_no, (name, count_sql) in enumerate(violation_counts.items(), start=1)
    )
    return f"""
SELECT check_no, check_name, found::BIGINT AS violations, found = 0 AS passed,
       if(max(found) OVER () = 0, 'PASS', 'FAIL') AS status,
       (SELECT count(*) FROM members) AS member_rows, (SELECT count(*) FROM claims) AS claim_rows
FROM ({checks_sql}) checks(check_no, check_name, found)
"""


def null_cells(members_table: str, claims_table: str) -> str:
    """Build a SQL expression for the total null count across the members and claims tables."""
    return (
        f"(SELECT coalesce(sum({null_count_sql(MEMBERS.names)}), 0) FROM {members_table}) "
        f"+ (SELECT coalesce(sum({null_count_sql(CLAIMS.names)}), 0) FROM {claims_table})"
    )


VALIDATION_REPORT = build_validation_report_sql(null_cells("members", "claims"))

_MEMBER_CHECKS = {
    "members_unique_member_id": "count(member_id) OVER (PARTITION BY member_id) = 1",
    "no_missing_values": f"{null_count_sql(MEMBERS.names)} = 0",
    "member_age_in_range": "age >= 18 AND age <= 100",
}
_CHECKED_MEMBERS = f"SELECT *, {failed(_MEMBER_CHECKS)} AS failed_checks FROM members"

QUARANTINED_MEMBERS = f"FROM ({_CHECKED_MEMBERS}) WHERE len(failed_checks) > 0"

_CLAIM_CHECKS = {
    "claims_unique_claim_id": "copies = 1",
    "no_missing_values": f"{null_count_sql(CLAIMS.names)} = 0",
    "claims_member_fk_integrity": "member_accepted",
    **CLAIM_RULES,
}

QUARANTINED_CLAIMS = f"""
SELECT * EXCLUDE (copies, member_accepted), {failed(_CLAIM_CHECKS)} AS failed_checks
FROM (
    SELECT *, count(claim_id) OVER (PARTITION BY claim_id) AS copies,
           member_id IN (
               SELECT member_id FROM ({_CHECKED_MEMBERS}) WHERE len(failed_checks) = 0
           ) AS member_accepted
    FROM claims
)
WHERE len(failed_checks) > 0
"""

ORPHAN_CLAIMS = f"SELECT * FROM claims WHERE ({MEMBER_EXISTS}) IS NOT TRUE"

DUPLICATE_KEYS = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, {key} AS id_value, count(*) AS row_count,
       count(DISTINCT row({", ".join(TABLES[table].names)})) AS versions,
       {failed({name: f"count(DISTINCT [{name}]) = 1" for name in TABLES[table].names})}
           AS differing_columns
FROM {table}
WHERE {key} IS NOT NULL
GROUP BY {key}
HAVING count(*) > 1
""" for table, key in PRIMARY_KEYS.items())

MISSING_VALUE_PROFILE = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column.name} IS NULL) AS null_cells,
       count(*) FILTER ({f"length({column.name}) = 0" if column.dataType == TEXT else "false"})
           AS empty_cells,
       null_cells / nullif(row_count, 0) AS null_share
FROM {table}
""" for table in PRIMARY_KEYS for column in TABLES[table])

PROVIDER_DATA_QUALITY = f"""
WITH flagged AS (
    SELECT provider_id,
           {null_count_sql(CLAIMS.names)} > 0 AS missing,
           ({MEMBER_EXISTS}) IS NOT TRUE AS orphan,
           ({CLAIM_RULES["financial_amount_logic"]}) IS NOT TRUE AS amount,
           ({CLAIM_RULES["date_order_valid"]}) IS NOT TRUE AS dates,
           ({CLAIM_RULES["readmitted_30d_binary"]}) IS NOT TRUE AS flag,
           ({CLAIM_RULES["admission_type_valid"]}) IS NOT TRUE
               OR ({CLAIM_RULES["diagnosis_group_valid"]}) IS NOT TRUE AS code
    FROM claims
),
usual AS (
    SELECT provider_id, provider_name, provider_specialty,
           count(*) OVER (PARTITION BY provider_id) AS identities
    FROM claims
    WHERE provider_name IS NOT NULL AND provider_specialty IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY count(*) DESC, provider_name, provider_specialty
    ) = 1
)
SELECT flagged.provider_id, count(*) AS claim_rows, coalesce(max(identities), 0) AS identities,
       max(provider_name) AS usual_name, max(provider_specialty) AS usual_specialty,
       count(*) FILTER (missing) AS missing_rows,
       count(*) FILTER (orphan) AS orphan_rows,
       count(*) FILTER (amount) AS bad_amount_rows,
       count(*) FILTER (dates) AS bad_date_rows,
       count(*) FILTER (flag) AS bad_label_rows,
       count(*) FILTER (code) AS bad_code_rows,
       count(*) FILTER (missing OR orphan OR amount OR dates OR flag OR code) AS bad_rows
FROM flagged
LEFT JOIN usual ON usual.provider_id IS NOT DISTINCT FROM flagged.provider_id
GROUP BY 1
"""

READMISSION_FLAG_AUDIT = """
WITH stays AS (FROM claims WHERE member_id IS NOT NULL AND discharge_date >= service_date)
SELECT stay.claim_id, stay.member_id, stay.discharge_date, stay.readmitted_30d,
       later.service_date AS next_service_date,
       if(later.service_date - stay.discharge_date <= 30, 1, 0) AS seen_within_30d,
       stay.readmitted_30d = seen_within_30d AS agrees
FROM stays stay
ASOF LEFT JOIN stays later
    ON later.member_id = stay.member_id AND stay.discharge_date < later.service_date
"""

CLAIMS_WITHOUT_COVERAGE = """
WITH periods AS (
    SELECT member_id AS holder, cover_start, coalesce(cover_end, 'infinity') AS until
    FROM member_coverage WHERE cover_start <= until
)
SELECT claim_id, member_id, service_date, paid_amount, last_covered_date, next_covered_date,
       CASE WHEN member_id IS NULL OR service_date IS NULL THEN 'not_checkable'
            WHEN last_covered_date IS NULL AND next_covered_date IS NULL THEN 'never_covered'
            WHEN last_covered_date IS NULL THEN 'before_cover'
            WHEN next_covered_date IS NULL THEN 'after_cover' ELSE 'in_gap' END AS reason
FROM claims, LATERAL (
    SELECT count(*) FILTER (service_date BETWEEN cover_start AND until) AS covering,
           max(until) FILTER (until < service_date) AS last_covered_date,
           min(cover_start) FILTER (cover_start > service_date) AS next_covered_date
    FROM periods WHERE holder = member_id
)
WHERE covering = 0
"""
