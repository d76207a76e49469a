"""What the scores tell care managers: whom to call, why, and where risk concentrates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wardlens.errors import InvalidSettingError
from wardlens.functions.bands import (
    HIGH_RISK,
    RISK_BUCKETS,
    age_band,
    chronic_band,
    risk_bucket,
)
from wardlens.functions.columns import literal, sql_literals, named_columns, record
from wardlens.functions.measures import sigmoid, total
from wardlens.model.risk_model import RiskModel, prediction_exprs
from wardlens.operators.frames import add_codegen_barrier
from wardlens.operators.marts import COHORT_KEYS, MIN_PROVIDER_CLAIMS
from wardlens.operators.ranking import number_rows
from wardlens.schema import FEATURES, LABEL
from wardlens.sources.workspace import checkpoint


def explain_scores(rows: DataFrame, model: RiskModel, top: int = 3) -> DataFrame:
    """The features that raise each claim's score most, with their effects on the log-odds.

    A feature's effect is its contribution minus its mean contribution over all rows, so a row's
    13 effects add up to its distance from the mean log-odds. Ties follow the feature order.
    """
    if not 1 <= top <= len(FEATURES):
        raise InvalidSettingError(f"top must be between 1 and {len(FEATURES)}")
    shown = ["claim_id", "member_id", "risk_bucket"]
    contributions = {f"{name}_part": model.contribution(name) for name in FEATURES}
    probability = sigmoid(f"{model.member_part()} + {model.claim_part()}")
    parts = model.with_effects(rows).select(
        "claim_id",
        "member_id",
        *named_columns(risk_bucket=risk_bucket(probability), **contributions),
    )
    # A constant contribution must have an effect of exactly 0, which a summed mean can miss.
    centres = {
        part: f"if(min({part}) = max({part}), min({part}), avg({part}))"
        for part in contributions
    }
    # Counting the ids makes both passes need the same columns, so they share the rows' shuffle.
    means = parts.selectExpr(
        record(**centres, claims="count(claim_id)", ids="count(member_id)")
    )
    parts = parts.withColumn("means", means.scalar())
    # Negated, so that the greatest effects sort first. An array without nulls sorts much faster.
    negated = (f"coalesce(means.{part} - {part}, 0D)" for part in contributions)
    ranked = parts.selectExpr(*shown, f"array({', '.join(negated)}) AS negated")
    ranked = add_codegen_barrier(ranked).selectExpr(
        "*", "sort_array(negated) AS ranked"
    )
    for place in range(top):
        # After a tie, the search for the feature goes on behind the one just found.
        tied = f"ranked[{place}] = ranked[{place - 1}]"
        skip = f"if({tied}, feature_{place - 1}, 0)" if place else "0"
        found = f"array_position(slice(negated, {skip} + 1, {len(FEATURES)}), ranked[{place}])"
        ranked = ranked.selectExpr("*", f"int({skip} + {found}) AS feature_{place}")
    names = (
        f"element_at(array({sql_literals(FEATURES)}), feature_{place})"
        for place in range(top)
    )
    effects = (f"0D - ranked[{place}]" for place in range(top))
    return ranked.selectExpr(
        *shown,
        f"array({', '.join(names)}) AS top_features",
        f"array({', '.join(effects)}) AS top_effects",
    )


def followup_worklist(scored: DataFrame) -> DataFrame:
    """The members whose latest stay scores high and had no follow-up, riskiest first.

    Among stays of the same day the riskier counts, then the smaller claim id.
    """
    stay = record(
        days_ago="-unix_date(service_date)",
        safety="-probability",
        claim_id="claim_id",
        followed_up="followup_within_7d",
    )
    latest = (
        scored.filter("claim_id IS NOT NULL AND service_date IS NOT NULL")
        .groupBy("member_id")
        .agg(*named_columns(stay=f"min({stay})"))
    )
    due = latest.filter(
        f"-stay.safety >= {literal(HIGH_RISK)} AND stay.followed_up = 0"
    ).select(
        "member_id",
        *named_columns(
            claim_id="stay.claim_id",
            service_date="date_from_unix_date(-stay.days_ago)",
            risk_probability=prediction_exprs("-stay.safety")["risk_probability"],
        ),
    )
    worklist, _ = number_rows(due, [desc("risk_probability"), "member_id"], "priority")
    return worklist


def risk_adjusted_readmissions(
    scored: DataFrame, min_claims: int = MIN_PROVIDER_CLAIMS
) -> DataFrame:
    """Each provider's observed readmissions against those expected from their patients' scores.

    Scores are rescaled so that, over all rows, expected and observed readmissions are equal.
    """
    sums = named_columns(
        claim_rows="count(*)",
        observed=f"count_if({LABEL} = 1)",
        risk="sum(probability)",
    )
    providers = checkpoint(scored.groupBy("provider_id").agg(*sums))
    overall = providers.selectExpr(
        "try_divide(sum(observed), sum(risk)) AS level",
        "sum(observed) / sum(claim_rows) AS rate",
    ).first()
    expected = f"{literal(overall.level)} * risk"
    ratio = f"try_divide(observed, {expected})"
    return providers.filter(
        f"provider_id IS NOT NULL AND claim_rows >= {min_claims}"
    ).select(
        "provider_id",
        "claim_rows",
        "observed",
        *named_columns(
            expected=expected,
            observed_to_expected=ratio,
            adjusted_rate_pct=f"{ratio} * 100 * {literal(overall.rate)}",
        ),
    )


def cohort_risk_mix(scored: DataFrame) -> DataFrame:
    """Per cohort: claims by risk bucket, members at high risk, and spend on high-risk stays."""
    keys = named_columns(
        age_band=age_band(), chronic_band=chronic_band(), bucket=risk_bucket()
    )
    counts = {
        "scored_claims": "count(*)",
        **{
            f"{bucket}_claims": f"count_if(bucket = '{bucket}')"
            for bucket in RISK_BUCKETS
        },
    }
    high_paid = total("if(bucket = 'high', paid_amount, NULL)")
    per_member = (
        scored.filter("region IS NOT NULL")
        .select("*", *keys)
        .groupBy(*COHORT_KEYS, "member_id")
        .agg(*named_columns(**counts, risk="sum(probability)", high_paid=high_paid))
    )
    return per_member.groupBy(*COHORT_KEYS).agg(
        *named_columns(
            **{name: f"sum({name})" for name in counts},
            members="count(*)",
            high_risk_members="count_if(high_claims > 0)",
            mean_probability="sum(risk) / sum(scored_claims)",
            high_risk_paid="double(sum(high_paid))",
        )
    )


def followup_opportunity(scored: DataFrame, model: RiskModel) -> DataFrame:
    """Stays without a follow-up, scored as they are and as if they had had one.

    The difference is the model's association, not a proven effect.
    """
    followed = sigmoid(f"log_odds + {literal(model.slope('followup_within_7d'))}")
    both = scored.filter("followup_within_7d = 0").select(
        "*", *named_columns(followed=followed)
    )
    return both.groupBy("diagnosis_group", "admission_type").agg(
        *named_columns(
            claim_rows="count(*)",
            mean_probability="avg(probability)",
            mean_probability_with_followup="avg(followed)",
            high_claims=f"count_if(probability >= {literal(HIGH_RISK)})",
            high_claims_with_followup=f"count_if(followed >= {literal(HIGH_RISK)})",
        )
    )
