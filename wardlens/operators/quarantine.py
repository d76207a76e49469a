"""Row-level quality checks, used to quarantine invalid rows instead of failing a run.

Each `check_*` function adds `failed_checks`, the names of the row's failed checks in report order.
"""

from pyspark.sql import DataFrame

from wardlens.functions.columns import violated_rules, named_columns, all_not_null
from wardlens.operators.joins import (
    fits_broadcast,
    flag_matches,
    sparse_join,
    with_size_stats,
)
from wardlens.operators.validation import CLAIM_RULES, MEMBER_RULES
from wardlens.schema import CLAIMS, MEMBERS

IS_ACCEPTED = "size(failed_checks) = 0"

# Claim checks that don't depend on other claims. They require the `enrolled` column.
SINGLE_CLAIM_RULES = {
    "no_missing_values": all_not_null(CLAIMS.names),
    "claims_member_fk_integrity": "enrolled",
    **CLAIM_RULES,
}


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null ids that occur more than once, shuffling only the id column."""
    counts = df.filter(f"{key} IS NOT NULL").groupBy(key).count()
    return with_size_stats(counts.filter("count > 1").select(key))


def flag_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add a `repeated` flag that is true if another row has the same id."""
    return flag_matches(df, find_duplicate_ids(df, key), key, "repeated")


def flag_enrolled(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Add an `enrolled` flag that is true if the claim's member id is in `members`."""
    return flag_matches(claims, members, "member_id", "enrolled")


def _find_unknown_member_ids(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Return member ids that are not `enrolled`, including null. Only distinct ids are shuffled."""
    member_ids = members.selectExpr("member_id", "member_id IS NOT NULL AS enrolled")
    all_ids = member_ids.union(claims.selectExpr("member_id", "false AS enrolled"))
    enrollment = all_ids.groupBy("member_id").agg(
        *named_columns(enrolled="max(enrolled)")
    )
    return with_size_stats(enrollment.filter("NOT enrolled"))


def flag_claim_keys(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Add the `repeated` and `enrolled` flags, each computed from its id column alone.

    Claims are joined only to the invalid ids, to avoid shuffling valid rows. If those ids are too
    many to broadcast, they are first combined into id pairs so no full row is shuffled twice.
    """
    id_columns = ["claim_id", "member_id"]
    duplicate_ids = find_duplicate_ids(claims, "claim_id").selectExpr(
        "*", "true AS repeated"
    )
    unknown_ids = _find_unknown_member_ids(claims, members)

    def with_key_flags(df: DataFrame) -> DataFrame:
        return sparse_join(
            sparse_join(df, duplicate_ids, ["claim_id"]), unknown_ids, ["member_id"]
        )

    if fits_broadcast(duplicate_ids) and fits_broadcast(unknown_ids):
        flagged = with_key_flags(claims)
    else:
        invalid_pairs = (
            with_key_flags(claims.select(*id_columns))
            .filter("repeated OR NOT enrolled")
            .distinct()
        )
        flagged = sparse_join(claims, with_size_stats(invalid_pairs), id_columns)
    return flagged.selectExpr(
        *claims.columns,
        "repeated IS TRUE AS repeated",
        "enrolled IS NOT FALSE AS enrolled",
    )


def check_members(members: DataFrame) -> DataFrame:
    """Check each member. All rows with a duplicate id fail, since the correct one is unknown."""
    rules = {
        "members_unique_member_id": "member_id IS NOT NULL AND NOT repeated",
        "no_missing_values": all_not_null(MEMBERS.names),
        **MEMBER_RULES,
    }
    return _with_failed_checks(
        flag_duplicates(members, "member_id"), members.columns, rules
    )


def check_claims(claims: DataFrame, accepted_members: DataFrame) -> DataFrame:
    """Check each claim. The accepted claims and members together pass dataset validation."""
    rules = {
        "claims_unique_claim_id": "claim_id IS NOT NULL AND NOT repeated",
        **SINGLE_CLAIM_RULES,
    }
    return _with_failed_checks(
        flag_claim_keys(claims, accepted_members), claims.columns, rules
    )


def check_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Check the claim in each change record. Multiple changes to the same claim are allowed."""
    return _with_failed_checks(
        flag_enrolled(changes, members), changes.columns, SINGLE_CLAIM_RULES
    )


def _with_failed_checks(
    flagged: DataFrame, columns: list[str], rules: dict[str, str]
) -> DataFrame:
    return flagged.selectExpr(*columns, f"{violated_rules(rules)} AS failed_checks")
