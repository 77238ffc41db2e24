"""Tests that compare column expressions with Python's built-in arithmetic and formatting."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbline import DateRange, Rule
from ebbline.functions.display import (
    format_money,
    format_percent,
    format_decimal,
    rounded_quotient,
    round_ratio,
)
from ebbline.functions.money import exact_sum, finite_or_null, round_to_cent
from ebbline.functions.strength import export_ibs, indicator_ibs, trading_ibs
from ebbline.functions.utc import add_utc_months, local_midnight, utc_date, utc_minute
from ebbline.session import session_settings
from tests.compare import collect_rows

INF = math.inf


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, **columns):
        df = spark.createDataFrame(pa.table(columns))
        return [
            row["value"] for row in collect_rows(df.select(expression.alias("value")))
        ]

    return evaluate_expression


def test_round_to_cent_matches_python_two_decimal_formatting(evaluate):
    rng = Random(1)
    boundaries = [i / 1000 for i in range(-20_005, 20_005, 5)] + [
        i / 8 for i in range(-99, 99)
    ]
    amounts = [
        math.nextafter(boundary, direction)
        for boundary in boundaries
        for direction in (-INF, boundary, INF)
    ]
    amounts += [
        rng.uniform(-1, 1) * 10 ** rng.uniform(-4, 18) for _ in range(30_000)
    ] + [-0.0, 1e308]
    rounded = evaluate(round_to_cent("amount"), amount=amounts)
    assert list(map(repr, rounded)) == [
        repr(float(f"{amount:.2f}")) for amount in amounts
    ]


def test_exact_sum_is_exact_to_the_cent(evaluate):
    assert evaluate(exact_sum("amount"), amount=[0.1, 0.2, None, -0.3]) == [0.0]
    assert evaluate(exact_sum("amount"), amount=pa.array([None], pa.float64())) == [0.0]


def test_exact_sum_does_not_overflow_on_extreme_amounts(evaluate):
    assert evaluate(exact_sum("amount"), amount=[1e300, 5.0]) == [1e300]
    assert evaluate(exact_sum("amount"), amount=[2.0**56] * 8) == [2.0**59]


def test_non_finite_amounts_become_null(evaluate):
    assert evaluate(
        finite_or_null("x"), x=[1.5, -1e308, math.nan, INF, -INF, None]
    ) == [1.5, -1e308, None, None, None, None]


def test_ibs_variants_differ_only_on_flat_and_incomplete_bars(evaluate):
    bars = {
        "high": [4.0, 2.0, 2.0, 2.0, 2.0, 4.0, 0.0],
        "low": [0.0, 2.0, 2.0, 2.0, 2.0, 0.0, 4.0],
        "close": [5.0, 2.0, 3.0, 1.0, None, None, 1.0],
    }
    assert evaluate(trading_ibs(), **bars) == [1.25, 0, 0, 0, 0, 0, 0.75]
    assert evaluate(export_ibs(), **bars) == [1.25, 0, 0, 0, 0, None, 0.75]
    assert evaluate(indicator_ibs(), **bars) == [1.25, 0, INF, -INF, 0, 0, 0.75]


def test_quotients_round_ties_to_even(evaluate):
    pairs = [
        (num, denom) for num in range(-60, 60) for denom in (3, 8, 40, 200, 1000)
    ] + [(10**18 + 1, 8 * 10**18)]
    numerators, denominators = zip(*pairs, strict=True)
    expected = [float(round(Fraction(num, denom), 2)) for num, denom in pairs]
    assert (
        evaluate(
            rounded_quotient("top", "bottom", 2), top=numerators, bottom=denominators
        )
        == expected
    )


def test_formats_money_decimals_and_percentages(evaluate):
    value_col = F.col("x")
    assert evaluate(format_money(value_col), x=[-1234.5, 0.07, -0.0, None]) == [
        "$-1,234.50",
        "$0.07",
        "$-0.00",
        "$nan",
    ]
    assert evaluate(format_decimal(value_col), x=[1234.5, INF, None]) == [
        "1234.50",
        "inf",
        "nan",
    ]
    assert evaluate(format_percent(value_col), x=[62.5, 100.0]) == ["62.5%", "100.0%"]
    assert evaluate(format_decimal(round_ratio("x")), x=[0.025, 0.035, -0.001]) == [
        "0.02",
        "0.04",
        "-0.00",
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_date_arithmetic_ignores_session_time_zone(spark, evaluate, zone):
    timestamps = [
        datetime(2024, 3, 31, 0, 30, 59, 7, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(utc_date("ts"), ts=timestamps) == [
            date(2024, 3, 31),
            date(1969, 12, 31),
        ]
        assert evaluate(utc_minute("ts"), ts=timestamps) == [
            ts.replace(second=0, microsecond=0) for ts in timestamps
        ]
        month_before = [
            timestamps[0].replace(month=2, day=29),
            timestamps[1].replace(month=11, day=30),
        ]
        assert evaluate(add_utc_months("ts", -1), ts=timestamps) == month_before


def test_local_midnight_returns_start_of_day_across_dst_gaps_and_overlaps(evaluate):
    dst_days = {
        "day": [date(2018, 11, 4), date(2023, 11, 5)],
        "zone": ["America/Sao_Paulo", "America/Havana"],
    }
    expected = [
        datetime(2018, 11, 4, 3, tzinfo=UTC),
        datetime(2023, 11, 5, 4, tzinfo=UTC),
    ]
    assert evaluate(local_midnight("day", F.col("zone")), **dst_days) == expected


@pytest.mark.parametrize(
    "wrong",
    [{"entry_threshold": 1.5}, {"exit_threshold": math.nan}, {"min_last_days": 0}],
)
def test_rule_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Rule(**wrong)


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        DateRange(date(2024, 1, 2), date(2024, 1, 1))
