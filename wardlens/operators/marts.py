"""The five dashboard marts.

Input rows are not deduplicated, and strings are compared exactly. Measures are exact decimals,
rounded half-even to two places. Sums and means ignore nulls; with no values, a sum is 0 and a mean
is null. Builders return unsorted rows, and `Mart.arrange` sorts them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last
from pyspark.sql.types import DecimalType, StructType

from wardlens.functions.bands import age_band, chronic_band
from wardlens.functions.columns import named_columns, all_not_null
from wardlens.functions.dates import month_label, month_start
from wardlens.functions.measures import mean, rate, total
from wardlens.operators.frames import merge_summaries, union
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import SOURCE_PARTITION, with_source_partition
from wardlens.schema import BIGINT, MEMBERS, TEXT, struct

MIN_PROVIDER_CLAIMS = 30
PROVIDER_KEYS = ("provider_id", "provider_name", "provider_specialty")
COHORT_KEYS = ("plan_type", "region", "age_band", "chronic_band")
MEMBER_ATTRIBUTES = (
    "region",
    "plan_type",
    "age",
    "chronic_conditions_count",
    "risk_score_baseline",
)

_TOTAL_TYPE = DecimalType(22, 2)
_MEAN_TYPE = DecimalType(18, 2)


@dataclass(frozen=True)
class Mart:
    """A mart's output schema, sort order and control total columns."""

    name: str
    schema: StructType
    order: tuple[str, ...]
    count_column: str
    paid_column: str | None
    descending: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Sort by the mart's sort order, nulls last, and select its output columns."""
        order = [
            desc_nulls_last(name) if name in self.descending else asc_nulls_last(name)
            for name in self.order
        ]
        return (
            with_source_partition(df)
            .orderBy(*order, SOURCE_PARTITION)
            .selectExpr(*self.schema.names)
        )


UTILIZATION_MONTHLY = Mart(
    name="utilization_monthly",
    schema=struct(
        service_month=TEXT,
        total_claims=BIGINT,
        unique_members=BIGINT,
        avg_length_of_stay=_MEAN_TYPE,
        readmission_rate=_MEAN_TYPE,
        total_paid=_TOTAL_TYPE,
    ),
    order=("service_month",),
    count_column="total_claims",
    paid_column="total_paid",
)
COST_DRIVERS = Mart(
    name="cost_drivers",
    schema=struct(
        diagnosis_group=TEXT,
        claim_count=BIGINT,
        total_allowed=_TOTAL_TYPE,
        total_paid=_TOTAL_TYPE,
        avg_paid_per_claim=_MEAN_TYPE,
        readmission_rate=_MEAN_TYPE,
    ),
    order=("total_paid", "diagnosis_group"),
    descending=("total_paid",),
    count_column="claim_count",
    paid_column="total_paid",
)
PROVIDER_PERFORMANCE = Mart(
    name="provider_performance",
    schema=struct(
        **dict.fromkeys(PROVIDER_KEYS, TEXT),
        claim_count=BIGINT,
        avg_paid_per_claim=_MEAN_TYPE,
        avg_length_of_stay=_MEAN_TYPE,
        readmission_rate=_MEAN_TYPE,
        followup_rate=_MEAN_TYPE,
    ),
    order=("unrounded_rate", "unrounded_paid", *PROVIDER_KEYS),
    descending=("unrounded_paid",),
    count_column="claim_count",
    paid_column=None,
)
MEMBER_ROLLUP = Mart(
    name="member_rollup",
    schema=struct(
        member_id=TEXT,
        total_claims=BIGINT,
        total_paid=_TOTAL_TYPE,
        avg_length_of_stay=_MEAN_TYPE,
        readmission_rate=_MEAN_TYPE,
        avg_prior_ed_visits=_MEAN_TYPE,
        **{name: MEMBERS[name].dataType for name in MEMBER_ATTRIBUTES},
        age_band=TEXT,
        chronic_band=TEXT,
    ),
    order=("member_id",),
    count_column="total_claims",
    paid_column="total_paid",
)
COHORT_ANALYSIS = Mart(
    name="cohort_analysis",
    schema=struct(
        **dict.fromkeys(COHORT_KEYS, TEXT),
        members=BIGINT,
        total_cost=_TOTAL_TYPE,
        avg_cost_per_member=_MEAN_TYPE,
        avg_readmission_rate=_MEAN_TYPE,
    ),
    order=("total_cost", *COHORT_KEYS),
    descending=("total_cost",),
    count_column="members",
    paid_column="total_cost",
)
MARTS = (
    UTILIZATION_MONTHLY,
    COST_DRIVERS,
    PROVIDER_PERFORMANCE,
    MEMBER_ROLLUP,
    COHORT_ANALYSIS,
)

MONTHLY_MEASURES = {
    "total_claims": "count(claim_id)",
    "avg_length_of_stay": mean("length_of_stay"),
    "readmission_rate": rate("readmitted_30d"),
    "total_paid": total("paid_amount"),
}


def monthly_totals(claims: DataFrame) -> DataFrame:
    """Compute the monthly mart's measures, except for the expensive distinct member count."""
    return (
        claims.groupBy(*named_columns(month=month_start("service_date")))
        .agg(*named_columns(**MONTHLY_MEASURES))
        .selectExpr(f"{month_label('month')} AS service_month", *MONTHLY_MEASURES)
    )


def utilization_monthly(claims: DataFrame) -> DataFrame:
    """Aggregate volume, distinct members, length of stay, readmissions and spend by service month.

    Claims without a date form one row with a null month, so the mart accounts for all spend.
    """
    # Count distinct members separately to avoid shuffling the other partial sums with every id.
    member_counts = (
        claims.groupBy(*named_columns(month=month_start("service_date")))
        .agg(*named_columns(unique_members="count(DISTINCT member_id)"))
        .selectExpr(f"{month_label('month')} AS service_month", "unique_members")
    )
    monthly_df = merge_summaries(
        monthly_totals(claims), member_counts, by=["service_month"]
    )
    return monthly_df.selectExpr(*UTILIZATION_MONTHLY.schema.names)


def cost_drivers(
    claims: DataFrame, by: Sequence[str] = ("diagnosis_group",)
) -> DataFrame:
    """Aggregate volume, amounts and readmission rate by group, excluding claims with a null key."""
    measures = named_columns(
        claim_count="count(claim_id)",
        total_allowed=total("allowed_amount"),
        total_paid=total("paid_amount"),
        avg_paid_per_claim=mean("paid_amount"),
        readmission_rate=rate("readmitted_30d"),
    )
    return claims.filter(all_not_null(by)).groupBy(*by).agg(*measures)


def provider_performance(
    claims: DataFrame, min_claims: int = MIN_PROVIDER_CLAIMS
) -> DataFrame:
    """Aggregate cost, length of stay, readmission and follow-up rates by provider.

    Providers below `min_claims` are excluded. The two `unrounded_` columns are only sort keys.
    """
    measures = named_columns(
        claim_count="count(claim_id)",
        avg_paid_per_claim=mean("paid_amount"),
        avg_length_of_stay=mean("length_of_stay"),
        readmission_rate=rate("readmitted_30d"),
        followup_rate=rate("followup_within_7d"),
        unrounded_rate="try_divide(sum(readmitted_30d), count(readmitted_30d))",
        unrounded_paid="try_divide(sum(paid_amount), count(paid_amount))",
    )
    providers = (
        claims.filter(all_not_null(PROVIDER_KEYS))
        .groupBy(*PROVIDER_KEYS)
        .agg(*measures)
    )
    return providers.filter(f"claim_count >= {min_claims}")


def member_rollup(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claims by member and add attributes and bands, once per matching `members` row.

    Claims are aggregated before the join, so a member with many claims does not cause skew.
    An id that isn't enrolled keeps its totals, with null attributes.
    """
    measures = named_columns(
        total_claims="count(claim_id)",
        total_paid=total("paid_amount"),
        avg_length_of_stay=mean("length_of_stay"),
        readmission_rate=rate("readmitted_30d"),
        avg_prior_ed_visits=mean("prior_ed_visits_6m"),
    )
    totals = claims.filter("member_id IS NOT NULL").groupBy("member_id").agg(*measures)
    attributes = members.select("member_id", *MEMBER_ATTRIBUTES)
    return lookup_join(
        totals, attributes, ["member_id"], "left", unique_facts=True
    ).select("*", *named_columns(age_band=age_band(), chronic_band=chronic_band()))


def cohort_analysis(rollup: DataFrame) -> DataFrame:
    """Aggregate the member mart into members, cost and readmission rate by plan, region and bands.

    Members are weighted equally in the rate, regardless of their claim count.
    """
    measures = named_columns(
        members="count(*)",
        total_cost=total("total_paid"),
        avg_cost_per_member=mean("total_paid"),
        avg_readmission_rate=mean("readmission_rate"),
    )
    return (
        rollup.filter(all_not_null(["plan_type", "region"]))
        .groupBy(*COHORT_KEYS)
        .agg(*measures)
    )


def build_all_marts(claims: DataFrame, rollup: DataFrame) -> dict[str, DataFrame]:
    """Return the five marts by name. `rollup` feeds two of them, so the caller may persist it."""
    return {
        UTILIZATION_MONTHLY.name: utilization_monthly(claims),
        COST_DRIVERS.name: cost_drivers(claims),
        PROVIDER_PERFORMANCE.name: provider_performance(claims),
        MEMBER_ROLLUP.name: rollup,
        COHORT_ANALYSIS.name: cohort_analysis(rollup),
    }


def control_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Return one row per mart with its row count and the sums of its count and paid columns."""
    return union(
        marts[mart.name].agg(
            *named_columns(
                mart=f"'{mart.name}'",
                row_count="count(*)",
                counted=f"coalesce(sum({mart.count_column}), 0)",
                paid=total(mart.paid_column) if mart.paid_column else "NULL",
            )
        )
        for mart in MARTS
    )


def reconcile(claims: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Reconcile each mart's claim and paid totals against the claims table, exact to the cent.

    A negative gap indicates excluded rows, and a positive gap indicates double-counted rows.
    """
    source_totals = claims.selectExpr(
        f"struct(count(*) AS claims, {total('paid_amount')} AS paid)"
    )
    mart_claims = f"if(mart = '{COHORT_ANALYSIS.name}', NULL, counted)"
    comparison_columns = named_columns(
        source_claims="source.claims",
        mart_claims=mart_claims,
        claims_gap=f"{mart_claims} - source.claims",
        source_paid="source.paid",
        mart_paid="paid",
        paid_gap="paid - source.paid",
    )
    return (
        control_totals(marts)
        .withColumn("source", source_totals.scalar())
        .select("mart", *comparison_columns)
        .selectExpr(
            "*",
            "coalesce(claims_gap, 0) = 0 AND coalesce(paid_gap, 0) = 0 AS reconciled",
        )
    )
