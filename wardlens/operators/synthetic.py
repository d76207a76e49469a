"""Generate synthetic members, providers and claims at any scale.

Every value is a function of the seed and a row number. Member and provider attributes on a claim
are therefore recomputed from their row numbers, so no joins are needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.errors import InvalidSettingError
from wardlens.functions.columns import lookup, named_columns
from wardlens.functions.draws import DEFAULT_SEED, RandomDraws
from wardlens.functions.measures import clamp, sigmoid
from wardlens.model.risk_model import RiskModel, Term
from wardlens.operators.frames import cast_to_schema, add_codegen_barrier
from wardlens.operators.ranking import sort_for_write
from wardlens.operators.sampling import sample_with_replacement
from wardlens.schema import CATEGORIES, CLAIMS, MEMBERS

PROVIDER_COUNT = 80

# Uniform date ranges as (start date, number of days).
DATE_RANGES = {
    "enrollment_date": ("2021-01-01", 1200),
    "service_date": ("2023-01-01", 730),
}

# Poisson distributions as (mean, max). Length of stay is the number of nights plus one.
POISSON_PARAMS = {
    "chronic_conditions_count": (2.2, 8),
    "nights": (3.2, 20),
    "prior_ed_visits_6m": (1.4, 12),
}

# Normal distributions as (mean, standard deviation, min, max). The mean may reference other columns.
NORMAL_PARAMS = {
    "age": ("57", 16, 18, 95),
    "risk_score": (
        "0.12D + 0.004D * age + 0.08D * chronic_conditions_count",
        0.07,
        0.05,
        0.98,
    ),
    "medication_adherence": ("0.76D", 0.15, 0.2, 1),
    "cost": (
        "850 + 520 * length_of_stay + 115 * prior_ed_visits_6m + base_cost",
        500,
        300,
        50000,
    ),
    "paid_share": ("0.79D", 0.09, 0.48, 0.98),
}

# Probability of a follow-up within 7 days, as (expression, min, max).
FOLLOWUP_PARAMS = (
    "0.85D - 0.04D * prior_ed_visits_6m - 0.03D * chronic_conditions_count",
    0.25,
    0.93,
)

# Probability of each value, in `CATEGORIES` order. Other categorical columns are sampled uniformly.
CATEGORY_PROBABILITIES = {
    "gender": (0.50, 0.48, 0.02),
    "plan_type": (0.28, 0.37, 0.24, 0.11),
    "admission_type": (0.53, 0.20, 0.27),
    "diagnosis_group": (0.20, 0.17, 0.22, 0.12, 0.19, 0.10),
}

# Base cost in dollars that each diagnosis adds to the allowed amount.
BASE_COSTS = {
    "Cardiology": 2400,
    "Pulmonology": 1750,
    "Orthopedics": 2300,
    "Oncology": 3000,
    "Endocrinology": 1600,
    "Nephrology": 2100,
}

# Ground-truth log-odds coefficients for synthetic readmissions.
TRUE_WEIGHTS = {
    "intercept": -3.0,
    "age": 0.018,
    "chronic_conditions_count": 0.34,
    "prior_ed_visits_6m": 0.24,
    "length_of_stay": 0.16,
    "followup_within_7d": -1.05,
    "medication_adherence": -1.25,
    "admission_type=Emergency": 0.95,
    "diagnosis_group=Cardiology": 0.38,
    "plan_type=Bronze": 0.22,
}
TRUE_RISK_MODEL = RiskModel(
    Term(name, 0.0, 1.0, weight) for name, weight in TRUE_WEIGHTS.items()
)
_TRUE_LOG_ODDS = TRUE_RISK_MODEL.log_odds_among(TRUE_RISK_MODEL.categorical)

# Standard deviation of the noise added to the log-odds, and bounds on the resulting probability.
RISK_NOISE = 0.55
RISK_BOUNDS = (0.01, 0.98)


def members(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate members with ids from M000001. Baseline risk rises with age and chronic conditions."""
    rng = RandomDraws(seed, "member_no")
    members_df = _with_member_columns(spark.range(1, count + 1).toDF("member_no"), seed)
    detail_cols = named_columns(
        gender=_random_category(rng, "gender"),
        region=_random_category(rng, "region"),
        risk_score_baseline=_random_amount(rng, "risk_score"),
        enrollment_date=_random_date(rng, "enrollment_date"),
    )
    return cast_to_schema(members_df.select("*", *detail_cols), MEMBERS)


def providers(
    spark: SparkSession, count: int = PROVIDER_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate providers with ids from P0001, each with one specialty that matches its claims."""
    return _with_provider_columns(
        spark.range(1, count + 1).toDF("provider_no"), seed
    ).drop("provider_no")


def claims(
    spark: SparkSession,
    count: int,
    member_count: int,
    seed: int = DEFAULT_SEED,
    provider_count: int = PROVIDER_COUNT,
) -> DataFrame:
    """Generate 2023-2024 claims for uniformly sampled members and providers, sorted by service date."""
    if count > 0 and min(member_count, provider_count) < 1:
        raise InvalidSettingError("Claims need at least one member and one provider")
    member_no = (
        f"1 + {RandomDraws(seed, 'claim_no').below('member', max(member_count, 1))}"
    )
    dated_claims = _with_sorted_service_dates(
        spark.range(1, count + 1).toDF("claim_no"), seed
    )
    member_claims = _with_member_columns(
        dated_claims.select("*", *named_columns(member_no=member_no)), seed
    )
    return cast_to_schema(
        _with_stay_columns(member_claims, seed, provider_count), CLAIMS
    )


def claims_for(members: DataFrame, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate claims for uniformly sampled `members` rows, including the member attributes used.

    Rows with a null id, age or chronic condition count are excluded. If no rows remain, the result
    is empty.
    """
    member_fields = [
        MEMBERS[name] for name in ("age", "chronic_conditions_count", "plan_type")
    ]
    candidates = members.select("member_id", *(field.name for field in member_fields))
    candidates = candidates.dropna(
        subset=["member_id", "age", "chronic_conditions_count"]
    )
    sampled = sample_with_replacement(candidates, count, seed).toDF(
        "claim_no", *candidates.columns
    )
    stays = _with_stay_columns(
        _with_sorted_service_dates(sampled, seed), seed, PROVIDER_COUNT
    )
    return cast_to_schema(stays, StructType(CLAIMS.fields + member_fields))


def _with_sorted_service_dates(df: DataFrame, seed: int) -> DataFrame:
    """Add `service_date` and sort while the rows are narrow, before generating the other columns."""
    date_cols = named_columns(
        service_date=_random_date(RandomDraws(seed, "claim_no"), "service_date")
    )
    return sort_for_write(df.select("*", *date_cols), ["service_date", "claim_no"])


def _with_stay_columns(
    member_claims: DataFrame, seed: int, provider_count: int
) -> DataFrame:
    """Add the remaining claim columns, given `claim_no`, the service date and member attributes."""
    rng = RandomDraws(seed, "claim_no")
    stays = member_claims.select(
        "*",
        *named_columns(
            claim_id=_padded_id_expr("C", "claim_no", digits=7),
            provider_no=f"1 + {rng.below('provider', max(provider_count, 1))}",
            diagnosis_group=_random_category(rng, "diagnosis_group"),
            procedure_group=_random_category(rng, "procedure_group"),
            admission_type=_random_category(rng, "admission_type"),
            length_of_stay=f"1 + {_random_count(rng, 'nights')}",
            prior_ed_visits_6m=_random_count(rng, "prior_ed_visits_6m"),
            medication_adherence=_random_amount(rng, "medication_adherence"),
        ),
    )
    stays = stays.select(
        "*", *named_columns(base_cost=lookup(BASE_COSTS, "diagnosis_group"))
    )
    enriched_stays = _with_provider_columns(add_codegen_barrier(stays), seed).select(
        "*",
        *named_columns(
            discharge_date="service_date + length_of_stay",
            allowed_amount=_random_amount(rng, "cost"),
            followup_within_7d=rng.flag("followup", clamp(*FOLLOWUP_PARAMS)),
        ),
    )
    outcome_cols = named_columns(
        paid_amount=f"allowed_amount * {_random_amount(rng, 'paid_share')}",
        readmitted_30d=_readmission_label_expr(rng),
    )
    return enriched_stays.select("*", *outcome_cols)


def generate_readmission_labels(
    training_rows: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample labels for real feature rows from `TRUE_RISK_MODEL`. Identical rows get the same label."""
    label = _readmission_label_expr(RandomDraws(seed, ", ".join(training_rows.columns)))
    return training_rows.select(
        "claim_id",
        *named_columns(base_probability=sigmoid(_TRUE_LOG_ODDS), readmitted_30d=label),
    )


def _readmission_label_expr(rng: RandomDraws) -> str:
    """Build the readmission label expression. Noise models unobserved patient factors."""
    probability = sigmoid(rng.normal("unobserved", _TRUE_LOG_ODDS, RISK_NOISE))
    return rng.flag("readmitted", clamp(probability, *RISK_BOUNDS))


def _with_member_columns(df: DataFrame, seed: int) -> DataFrame:
    """Add the member id and the attributes that claims depend on, derived from `member_no`."""
    rng = RandomDraws(seed, "member_no")
    return df.select(
        "*",
        *named_columns(
            member_id=_padded_id_expr("M", "member_no", digits=6),
            age=f"rint({_random_amount(rng, 'age')})",
            plan_type=_random_category(rng, "plan_type"),
            chronic_conditions_count=_random_count(rng, "chronic_conditions_count"),
        ),
    )


def _with_provider_columns(df: DataFrame, seed: int) -> DataFrame:
    return df.select(
        "*",
        *named_columns(
            provider_id=_padded_id_expr("P", "provider_no", digits=4),
            provider_name=_padded_id_expr("Provider ", "provider_no", digits=3),
            provider_specialty=_random_category(
                RandomDraws(seed, "provider_no"), "provider_specialty"
            ),
        ),
    )


def _random_date(rng: RandomDraws, name: str) -> str:
    start_date, num_days = DATE_RANGES[name]
    return f"DATE'{start_date}' + int({rng.below(name, num_days)})"


def _random_count(rng: RandomDraws, name: str) -> str:
    return rng.poisson(name, *POISSON_PARAMS[name])


def _random_amount(rng: RandomDraws, name: str) -> str:
    mean, stddev, *bounds = NORMAL_PARAMS[name]
    return clamp(rng.normal(name, mean, stddev), *bounds)


def _random_category(rng: RandomDraws, column: str) -> str:
    return rng.choice(column, CATEGORIES[column], CATEGORY_PROBABILITIES.get(column))


def _padded_id_expr(prefix: str, number: str, digits: int) -> str:
    """Build an id expression: `prefix` followed by `number`, zero-padded to at least `digits`."""
    number_str = f"string({number})"
    return f"concat('{prefix}', repeat('0', {digits} - length({number_str})), {number_str})"
