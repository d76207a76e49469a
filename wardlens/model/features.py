"""Training and scoring datasets, built by joining claims to member features.

Each claim is joined to every member row with the same `member_id`, and a joined row is kept if all
13 features are non-null. No other cleaning is applied: duplicates are retained and value ranges are
not validated. `keep` lists additional passthrough columns from either table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.errors import MissingColumns
from wardlens.functions.columns import violated_rules, all_not_null
from wardlens.functions.measures import sigmoid
from wardlens.model.risk_model import RiskModel
from wardlens.operators.frames import cast_decimals_to_double
from wardlens.operators.joins import lookup_join
from wardlens.schema import CLAIM_FEATURES, FEATURES, LABEL, MEMBER_FEATURES, MEMBERS

HAS_BINARY_LABEL = f"{LABEL} IN (0, 1)"


def claim_features(
    members_df: DataFrame, claims_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `member_id` and features of each joined row with no null features."""
    return _join_complete_rows(members_df, claims_df, [*keep, *FEATURES])


def scored_claims(
    members_df: DataFrame,
    claims_df: DataFrame,
    model: RiskModel,
    keep: Sequence[str] = (),
    by_member: bool = False,
) -> DataFrame:
    """Return the `member_id`, `log_odds` and unrounded `probability` of each complete joined row.

    Each table's features are reduced to a partial score before the join, so they are never shuffled.
    Set `by_member` if the result will be grouped by member, so Spark won't split a skewed key.
    """
    joined_df = _join_complete_rows(members_df, claims_df, keep, model, by_member)
    log_odds_df = joined_df.selectExpr(
        "* EXCEPT (member_part, claim_part)", "member_part + claim_part AS log_odds"
    )
    return log_odds_df.selectExpr("*", f"{sigmoid('log_odds')} AS probability")


def score_with_missing_features(
    members_df: DataFrame, claims_df: DataFrame, model: RiskModel
) -> DataFrame:
    """Left join claims to members, scoring complete rows and listing `missing_features` for the rest.

    `member_id` must be the only column the two tables have in common.
    """
    scored_df = model.score(lookup_join(claims_df, members_df, ["member_id"], "left"))
    return scored_df.selectExpr(
        "* EXCEPT (probability)",
        f"{violated_rules({name: f'{name} IS NOT NULL' for name in FEATURES})} AS missing_features",
        f"if({all_not_null(FEATURES)}, probability, NULL) AS probability",
    )


def build_training_df(
    members_df: DataFrame, claims_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the claim ID, features and label of each labelled row, with decimals cast to double."""
    features_df = claim_features(members_df, claims_df, ["claim_id", LABEL, *keep])
    labelled_df = features_df.filter(f"{LABEL} IS NOT NULL")
    return cast_decimals_to_double(
        labelled_df.selectExpr("claim_id", *FEATURES, LABEL, *keep)
    )


def get_labelled_rows(
    members_df: DataFrame, claims_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the training rows whose label is 0 or 1."""
    return build_training_df(members_df, claims_df, keep).filter(HAS_BINARY_LABEL)


def _join_complete_rows(
    members_df: DataFrame,
    claims_df: DataFrame,
    columns: Sequence[str],
    model: RiskModel | None = None,
    by_member: bool = False,
) -> DataFrame:
    member_cols = ["member_id", *(name for name in columns if name in MEMBERS.names)]
    claim_cols = ["member_id", *(name for name in columns if name not in MEMBERS.names)]
    missing_cols = [
        name
        for name in (*member_cols, *MEMBER_FEATURES)
        if name not in members_df.columns
    ]
    missing_cols += [
        name for name in (*claim_cols, *CLAIM_FEATURES) if name not in claims_df.columns
    ]
    if missing_cols:
        raise MissingColumns(list(dict.fromkeys(missing_cols)))
    members_df = members_df.filter(all_not_null(MEMBER_FEATURES))
    claims_df = claims_df.filter(all_not_null(CLAIM_FEATURES))
    if model:
        members_df = model.with_effects(members_df, MEMBER_FEATURES)
        claims_df = model.with_effects(claims_df, CLAIM_FEATURES)
        member_cols.append(f"{model.member_part()} AS member_part")
        claim_cols.append(f"{model.claim_part()} AS claim_part")
    claims_df, members_df = claims_df.selectExpr(*claim_cols), members_df.selectExpr(
        *member_cols
    )
    return lookup_join(claims_df, members_df, ["member_id"], splittable=not by_member)
