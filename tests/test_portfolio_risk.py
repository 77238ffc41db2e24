"""Tests for value at risk, returns, circular shifts and set overlaps, using dense arrays and hand-computed values."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from ebbline import Rule
from ebbline.operators.overlap import estimate_set_overlaps
from ebbline.operators.scenarios import value_at_risk
from ebbline.operators.shifts import run_shift_test
from ebbline.plans.portfolio import portfolio_returns, portfolio_value_at_risk
from ebbline.plans.tuning import parameter_entry_overlap
from tests.builders import bar, write_tables
from tests.compare import assert_matches_sql, collect_values

SINGLE_POSITION_RULE = Rule(min_last_days=1, max_open_positions=1)


@pytest.fixture
def held_through_a_split(tmp_path):
    """Write flat bars that each signal an entry, with split-adjusted returns of 0%, 10%, -20% and 25%."""
    prices = [100.0, 100.0, 110.0, 44.0, 55.0]
    bars = [
        bar(i, *[price] * 4, stock_splits=2.0 * (i == 3))
        for i, price in enumerate(prices)
    ]
    return write_tables(
        tmp_path, price_bars=bars, instruments=[{"symbol": "A", "point_value": 10.0}]
    )


@pytest.mark.parametrize(("window", "tail"), [(1, 1), (7, 3)])
def test_tiled_value_at_risk_matches_dense_matrix_product(spark, window, tail):
    rng = np.random.default_rng(window)
    exposures_pdf = pd.DataFrame(
        (
            f"S{symbol_id}",
            date(2024, 1, 1) + timedelta(2 * i),
            rng.choice([0, 0, 50, -7.5]),
            rng.normal(),
        )
        for symbol_id in range(12)
        for i in range(rng.integers(40), rng.integers(60, 121))
        if rng.random() < (0.05 if symbol_id < 3 else 0.8)
    ).set_axis(["symbol", "date", "exposure", "change"], axis=1)
    dense_pdf = exposures_pdf.pivot(index="date", columns="symbol")
    exposures = dense_pdf.exposure.ffill(limit_area="inside").fillna(0).to_numpy()
    scenario_pnl = np.c_[
        exposures @ dense_pdf.change.fillna(0).to_numpy().T, [np.nan] * len(dense_pdf)
    ]

    actual = collect_values(
        value_at_risk(
            spark.createDataFrame(exposures_pdf), window, tail, tile_symbols=4
        ),
        "*",
    )
    assert [row[0] for row in actual] == list(dense_pdf.index[window - 1 :])
    for day, (_, *metrics) in enumerate(actual, window - 1):
        tail_pnl = np.sort(scenario_pnl[day, day - window + 1 : day + 1])[:tail]
        expected = [
            exposures[day].sum(),
            -tail_pnl[-1],
            -tail_pnl.mean(),
            scenario_pnl[day, day + 1],
        ]
        assert np.array(metrics, float) == pytest.approx(
            expected, nan_ok=True, abs=1e-9
        )


def test_value_at_risk_does_not_treat_stock_split_as_loss(spark, held_through_a_split):
    risk_df = portfolio_value_at_risk(
        spark,
        held_through_a_split,
        rule=SINGLE_POSITION_RULE,
        window_days=4,
        confidence=0.5,
    )
    fourth_day, fifth_day = (row[1:] for row in collect_values(risk_df, "*"))
    assert fourth_day == pytest.approx(
        (440, 0, 44, 110)
    ) and fifth_day == pytest.approx((550, 0, 55, None))


def test_portfolio_returns_for_continuously_held_symbol(spark, held_through_a_split):
    volatility = np.std([0, 0.1, -0.2, 0.25], ddof=1) * 252**0.5
    expected = (2024, 4, 0.1, 0.1, volatility, 252 * 0.0375 / volatility, 1, -0.2)
    assert collect_values(
        portfolio_returns(spark, held_through_a_split, rule=SINGLE_POSITION_RULE), "*"
    ) == [pytest.approx(expected)]


def test_blockwise_shift_scores_match_brute_force_circular_shifts(spark):
    rng = np.random.default_rng(1)
    series = {"IDLE": (np.ones(20), np.zeros(20))}
    for length in (1, 7, 8, 9, 16, 23, 100):
        series[f"S{length:03d}"] = (
            rng.integers(-3, 4, length) / 8,
            np.r_[1, rng.integers(0, 3, length - 1)] / 2,
        )
    rows = [
        (symbol, position, *map(float, values))
        for symbol in series
        for position, values in enumerate(zip(*series[symbol]))
    ]
    returns_df = spark.createDataFrame(
        rows, ["symbol", "position", "market_return", "weight"]
    )
    actual = collect_values(run_shift_test(returns_df, block_rows=8), "*")
    assert [row[0] for row in actual] == list(series)[1:]
    for symbol, *metrics in actual:
        market_returns, weights = series[symbol]
        scores = np.array(
            [
                market_returns @ np.roll(weights, -shift)
                for shift in range(len(market_returns))
            ]
        )
        at_least_observed = scores >= scores[0]
        assert metrics == pytest.approx(
            [
                len(scores),
                scores[0],
                scores.mean(),
                at_least_observed.sum(),
                at_least_observed.mean(),
            ]
        )


@pytest.mark.parametrize("data_set", ["awkward", "market"])
def test_entry_overlap_is_exact_for_small_sets(spark, request, data_set):
    tables = request.getfixturevalue(data_set)
    assert_matches_sql(
        parameter_entry_overlap(spark, tables), tables, "exact_entry_overlap"
    )


def test_overlap_estimate_is_within_four_standard_errors_for_large_sets(spark):
    candidates_df = spark.range(900_000).selectExpr(
        "id", "explode(array(1, 2, 3, 900)) AS set_id"
    )
    multiples_df = candidates_df.filter("id % set_id = 0")
    actual = collect_values(
        estimate_set_overlaps(
            multiples_df, ["id"], multiples_df.select("set_id").distinct()
        ),
        "*",
    )
    errors = [
        abs(overlap - 900_000 // np.lcm(a, b)) / size_a
        for a, b, size_a, _, overlap in actual
    ]
    assert len(errors) == 6 and 0 < max(errors) < 4 / 256
    assert all(overlap <= size_b == 900_000 // b for _, b, _, size_b, overlap in actual)
