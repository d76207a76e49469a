"""Building care episodes takes one shuffle and one sort, regardless of claim count per member."""

from datetime import date

from tests.support import measured, physical_plan
from wardlens.functions.columns import named_columns
from wardlens.operators.stays import care_episodes


def one_day_stays(spark, num_rows, member_id_expr, day_offset_expr):
    date_expr = f"DATE'2025-01-01' + int({day_offset_expr})"
    columns = named_columns(
        member_id=member_id_expr,
        service_date=date_expr,
        discharge_date=date_expr,
        paid_amount="1.25",
    )
    return spark.range(0, num_rows, 1, 4).select(*columns)


def test_unskewed_stays_are_shuffled_once_without_hash_aggregation(spark):
    episodes = care_episodes(
        one_day_stays(spark, 2000, "string(id DIV 2)", "id % 2 * 40")
    )
    plan = physical_plan(episodes)
    assert "Aggregate" not in plan
    assert plan.count("Sort [") == 1
    with measured(spark) as metrics:
        assert len(episodes.collect()) == 2000
    assert metrics["shuffled"] == 2000


def test_skewed_member_is_preaggregated_by_day_before_shuffle(spark):
    episodes = care_episodes(
        one_day_stays(spark, 60_000, "'M1'", "nullif(id % 3, 2) * 10")
    )
    with measured(spark) as metrics:
        actual = sorted(episodes.collect())
    assert actual == [
        ("M1", 1, date(2025, 1, 1), date(2025, 1, 1), 20_000, 0, 25_000, 10, True),
        ("M1", 2, date(2025, 1, 11), date(2025, 1, 11), 20_000, 0, 25_000, None, False),
        ("M1", 3, None, None, 20_000, 20_000, 25_000, None, False),
    ]
    assert metrics["shuffled"] < 100
