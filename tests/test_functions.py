"""Edge cases for scalar and aggregate expressions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.support import evaluate_expression
from wardlens.functions import bands, columns, dates, measures
from wardlens.session import settings


def test_age_bands(spark):
    expected = {
        16: "Unknown",
        17: "18-34",
        34: "18-34",
        35: "35-49",
        49: "35-49",
        50: "50-64",
    }
    expected |= {64: "50-64", 65: "65+", 120: "65+", 121: "Unknown", None: "Unknown"}
    assert evaluate_expression(spark, bands.age_band("x"), expected, "int") == list(
        expected.values()
    )


def test_chronic_bands(spark):
    expected = {
        -2: "Unknown",
        -1: "0-1",
        1: "0-1",
        2: "2-3",
        3: "2-3",
        4: "4+",
        99: "4+",
    }
    expected |= {100: "Unknown", None: "Unknown"}
    assert evaluate_expression(spark, bands.chronic_band("x"), expected, "int") == list(
        expected.values()
    )


def test_risk_buckets(spark):
    expected = {
        0.29996: "low",
        0.3: "medium",
        0.59996: "medium",
        0.6: "high",
        None: None,
    }
    assert evaluate_expression(
        spark, bands.risk_bucket("x"), expected, "double"
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["10.12", "10.13"], "10.12"),
        (["1.01", "1.02"], "1.02"),
        (["-10.12", "-10.13"], "-10.12"),
        (["9999999999.99", "9999999999.98"], "9999999999.98"),
    ],
)
def test_mean_rounds_half_to_even(spark, amounts, expected):
    actual = evaluate_expression(
        spark, measures.mean("x"), map(Decimal, amounts), "decimal(12,2)"
    )
    assert actual == [Decimal(expected)]


def test_all_null_input_gives_zero_total_and_null_rate(spark):
    assert evaluate_expression(spark, measures.total("x"), [None], "decimal(12,2)") == [
        0
    ]
    assert evaluate_expression(spark, measures.rate("x"), [None], "int") == [None]


def test_dollar_and_percent_formatting(spark):
    amounts = map(Decimal, ["1234.50", "1235.50", "-7.00", "1234567.89"])
    labels = evaluate_expression(
        spark, measures.format_dollars("x"), amounts, "decimal(22,2)"
    )
    assert labels == ["$1,234", "$1,236", "$-7", "$1,234,568"]
    rates = [Decimal("12.30"), None]
    assert evaluate_expression(
        spark, measures.format_percent("x"), rates, "decimal(18,2)"
    ) == ["12.30%", None]


def test_clamp_and_sigmoid(spark):
    assert evaluate_expression(
        spark, measures.clamp("x", 1, 3), [0.0, 2.5, 9.0], "double"
    ) == [1, 2.5, 3]
    assert evaluate_expression(
        spark, measures.sigmoid("x"), [-900.0, 0.0, 900.0], "double"
    ) == [0, 0.5, 1]


def test_sql_literals_round_trip(spark):
    strings = [
        "",
        "it's",
        "a\\",
        "\\n",
        "\\%",
        "${spark.master}",
        "${env:HOME}",
        "{x}",
        "é😀\n\0",
    ]
    values = [
        *strings,
        None,
        -3,
        2**40,
        1e-300,
        -0.1,
        Decimal("-1.50"),
        date(2025, 2, 3),
    ]
    assert (
        list(spark.range(1).selectExpr(*map(columns.literal, values)).first()) == values
    )


def test_null_rule_result_counts_as_violation(spark):
    violations_expr = columns.violated_rules({"positive": "x > 0", "small": "x < 5"})
    assert evaluate_expression(spark, violations_expr, [1, 9, None], "int") == [
        [],
        ["small"],
        ["positive", "small"],
    ]


@pytest.mark.parametrize("zone", ["Asia/Kathmandu", "America/St_Johns"])
def test_date_keys_ignore_session_time_zone(spark, zone):
    instant = datetime(2026, 1, 31, 23, 50, tzinfo=timezone.utc)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, dates.utc_day("x"), [instant], "timestamp"
        ) == [instant.date()]
        hour = evaluate_expression(
            spark, f"unix_seconds({dates.utc_hour('x')})", [instant], "timestamp"
        )
        assert hour == [instant.replace(minute=0).timestamp()]
        assert evaluate_expression(
            spark, dates.month_label("x"), [date(2025, 3, 1)], "date"
        ) == ["2025-03"]
