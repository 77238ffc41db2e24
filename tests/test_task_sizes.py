"""Test that task count, not task size, scales with input size, regardless of the shuffle partition setting."""

import pytest

from ebbline.operators.bars import build_bar_series
from ebbline.operators.chunks import MIN_ROWS_SETTING, TASK_ROWS_SETTING
from ebbline.operators.regimes import compute_market_stress
from ebbline.operators.returns import compute_daily_exposures
from ebbline.plans.portfolio import portfolio_value_at_risk
from ebbline.session import session_settings
from ebbline.settings import DEFAULT_RULE
from ebbline.sources.tables import read_bars, read_instruments
from tests.builders import bar, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.plans import get_shuffle_partition_counts

# Splits the 1,500 bars in `tables` into 6 tasks and forces symbol A to be chunked, including within a day.
SMALL_TASK_CONF = {TASK_ROWS_SETTING: "250", MIN_ROWS_SETTING: "400"}


@pytest.fixture
def tables(tmp_path):
    bars = [
        bar(
            n / bars_per_day,
            100.0,
            150.0 + n % 5,
            50.0,
            51.0 + n * n % 97,
            symbol=symbol,
        )
        for symbol, bars_per_day in {"A": 3, "B": 1, "C": 1}.items()
        for n in range(300 * bars_per_day)
    ]
    return write_tables(tmp_path, price_bars=bars)


def test_market_regimes(spark, tables):
    with session_settings(spark, SMALL_TASK_CONF):
        stress = compute_market_stress(build_bar_series(read_bars(spark, tables)), 5)
        assert get_shuffle_partition_counts(stress, "symbol") == [
            6,
            6,
        ] and get_shuffle_partition_counts(stress, "market_date") == [6]
    assert_same_rows(
        collect_rows(stress),
        collect_rows(
            compute_market_stress(build_bar_series(read_bars(spark, tables)), 5)
        ),
    )


def test_portfolio_value_at_risk(spark, tables):
    bars = read_bars(spark, tables, "dividends", "stock_splits")
    with session_settings(spark, SMALL_TASK_CONF):
        assert get_shuffle_partition_counts(
            compute_daily_exposures(
                bars, read_instruments(spark, tables), DEFAULT_RULE
            ),
            "symbol",
        ) == [6, 6]
    # Downstream stages process 900 daily rows.
    with session_settings(spark, {**SMALL_TASK_CONF, TASK_ROWS_SETTING: "150"}):
        risk = portfolio_value_at_risk(spark, tables)
        assert (
            get_shuffle_partition_counts(risk, "symbol")
            == get_shuffle_partition_counts(risk, "block")
            == [6]
        )
    assert_matches_sql(risk, tables, "portfolio_value_at_risk")
