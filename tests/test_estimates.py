"""Approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests import brute_force
from tests.support import collect_sorted, connect_duckdb
from wardlens.operators import estimates
from wardlens.plans import scoring, scoring_sql, spend


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def test_unique_members_at_every_grain(spark, source):
    exact = connect_duckdb(source).execute("""
        SELECT ['month_diagnosis', 'month', 'diagnosis', 'all'][1 + grouping(label, dx)],
               label, dx, count(*), count(DISTINCT member_id)
        FROM (SELECT strftime(service_date, '%Y-%m') AS label, diagnosis_group AS dx, * FROM claims)
        WHERE label IS NOT NULL AND dx IS NOT NULL
        GROUP BY CUBE (label, dx)
        HAVING count(*) > 0
    """)
    assert collect_sorted(spend.approx_unique_members(spark, source)) == sorted(
        exact.fetchall(), key=repr
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    claims = spark.range(300_000).selectExpr(
        "string(id DIV 2) AS member_id",
        "DATE'2025-01-01' AS service_date",
        "string(id % 3) AS diagnosis_group",
    )
    result = estimates.approx_unique_members(claims).drop("claim_rows")
    for row in result.collect():
        exact = 100_000 if row.diagnosis_group else 150_000
        assert row.unique_members == pytest.approx(exact, rel=0.05)
    duplicated_df = claims.union(claims.repartition(3)).coalesce(1)
    assert collect_sorted(
        estimates.approx_unique_members(duplicated_df).drop("claim_rows")
    ) == collect_sorted(result)


def assert_quantile_ranks(row, amounts):
    size = len(amounts)
    assert (row.claim_rows, row.paid_max) == (size, amounts[-1])
    for quantile, value in zip((0.5, 0.9, 0.99), row[2:5]):
        ranks = range(bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1)
        assert any(abs(rank - quantile * size) <= 0.002 * size + 1 for rank in ranks)


def test_provider_percentiles_are_within_rank_error(spark, source):
    exact = connect_duckdb(source).execute("""
        SELECT provider_id, list(paid_amount::DOUBLE ORDER BY paid_amount) FROM claims
        WHERE provider_id IS NOT NULL AND paid_amount IS NOT NULL GROUP BY 1 HAVING count(*) >= 30
    """)
    amounts_by_provider = dict(exact.fetchall())
    actual = spend.approx_paid_percentiles(spark, source).collect()
    assert sorted(row.provider_id for row in actual) == sorted(amounts_by_provider)
    for row in actual:
        assert_quantile_ranks(row, amounts_by_provider[row.provider_id])


def test_provider_percentiles_across_many_partitions(spark):
    claims = spark.range(0, 400_000, 1, 40).selectExpr(
        "'P1' AS provider_id",
        "cast(id * 7919 % 400000 AS DECIMAL(12, 2)) AS paid_amount",
    )
    assert_quantile_ranks(
        estimates.approx_paid_percentiles(claims).first(), range(400_000)
    )


def test_monthly_roc_auc_is_within_error_bounds(spark, source):
    exact = connect_duckdb(source).execute(f"""
        SELECT strftime(service_date, '%Y-%m'), list([p, y]) FROM ({scoring_sql.LABELLED_SCORES})
        WHERE service_date IS NOT NULL GROUP BY 1
    """)
    scores_by_month = dict(exact.fetchall())
    actual = scoring.approx_monthly_roc_auc(spark, source).collect()
    assert sorted(row.service_month for row in actual) == sorted(scores_by_month)
    for month, positives, negatives, auc in actual:
        scores, labels = zip(*scores_by_month[month])
        assert (positives, negatives) == (labels.count(1), labels.count(0))
        low, high = (
            brute_force.roc_auc(scores, labels, 0.00099, tie_weight)
            for tie_weight in (0, 1)
        )
        assert auc is None if low is None else low - 1e-12 <= auc <= high + 1e-12
