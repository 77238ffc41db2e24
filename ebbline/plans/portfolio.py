"""Portfolio-level backtest analytics: equity curves, PnL attribution and benchmarks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.money import cents, exact_sum, round_to_cent, total_cents
from ebbline.functions.utc import format_utc_date, utc_date
from ebbline.operators.holdings import mark_to_market, with_holdings
from ebbline.operators.instruments import with_instrument
from ebbline.operators.performance import compute_trade_statistics
from ebbline.operators.quantiles import compute_profit_distribution
from ebbline.operators.ranges import with_holding_period_extremes
from ebbline.operators.returns import (
    compute_bar_returns,
    compute_daily_exposures,
    compute_equal_weight_returns,
    compute_yearly_returns,
)
from ebbline.operators.scenarios import value_at_risk
from ebbline.operators.series import Series
from ebbline.operators.shifts import run_shift_test
from ebbline.operators.signals import (
    next_bar_columns,
    build_signal_series,
    build_tradable_series,
)
from ebbline.operators.trades import closed_trades, positions
from ebbline.plans.backtests import backtest_stored_bars
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.folders import PathLike
from ebbline.sources.tables import read_bars, read_instruments


def _load_signals_with_point_value(
    spark: SparkSession, data_dir: PathLike, rule: Rule
) -> Series:
    signals = build_signal_series(
        read_bars(spark, data_dir), rule, **next_bar_columns()
    )
    return signals.transform(
        with_instrument, read_instruments(spark, data_dir), "point_value"
    )


def portfolio_equity(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Combine all symbols' closed trades into one daily equity curve with drawdown and position count.

    Trades are aggregated by date before the running totals, so the unpartitioned window has only one row per date.
    """
    fills = backtest_stored_bars(spark, data_dir, rule).selectExpr(
        "stack(2, entry_date, true, double(NULL), exit_date, false, pnl_dollars) AS (ts, is_entry, pnl_dollars)"
    )
    daily_totals = fills.groupBy(utc_date("ts").alias("trade_date")).agg(
        F.expr("count_if(is_entry) AS opened"),
        F.expr("count_if(NOT is_entry) AS closed"),
        total_cents("pnl_dollars").alias("cents"),
    )
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_totals.withColumn(
        "equity_cents", F.sum("cents").over(cumulative_window)
    ).select(
        "trade_date",
        "opened",
        "closed",
        F.expr("sum(opened - closed)").over(cumulative_window).alias("positions"),
        F.expr("cents / 100 AS pnl"),
        F.expr("equity_cents / 100 AS equity"),
        (
            (F.col("equity_cents") - F.max("equity_cents").over(cumulative_window))
            / 100
        ).alias("drawdown"),
    )


def marked_equity(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compute mark-to-market equity at every bar's close, exposing drawdowns that the per-trade curve hides."""
    return mark_to_market(_load_signals_with_point_value(spark, data_dir, rule), rule)


def portfolio_returns(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compare the yearly return and risk of trading an equal-weight portfolio of all symbols with buy-and-hold.

    Each position takes an equal share of its symbol's capital, which is rebalanced across symbols daily.
    Returns are fractions, volatility and Sharpe ratio are annualized, and drawdown resets each year.
    """
    bars = read_bars(spark, data_dir, "dividends", "stock_splits")
    return compute_yearly_returns(
        compute_equal_weight_returns(compute_bar_returns(bars, rule))
    )


def portfolio_value_at_risk(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: Rule = DEFAULT_RULE,
    window_days: int = 250,
    confidence: float = 0.99,
) -> DataFrame:
    """Compute the portfolio's daily value at risk (VaR) and expected shortfall, along with the next day's PnL.

    Uses historical simulation: each day's positions are revalued with the returns of each of the last
    `window_days` market days. Losses are positive dollar amounts, so a `next_pnl` below -VaR is a breach.
    """
    bars = read_bars(spark, data_dir, "dividends", "stock_splits")
    tail_size = math.ceil(round(window_days * (1 - confidence), 9))
    return value_at_risk(
        compute_daily_exposures(bars, read_instruments(spark, data_dir), rule),
        window_days,
        tail_size,
    )


def timing_luck_test(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run a per-symbol permutation test of the rule's timing against every time shift of the same holdings.

    Shifting preserves position sizes and spacing, so a rising market benefits all shifts equally.
    `p_value` is the fraction of shifts, including the zero shift, that perform at least as well as the rule.
    """
    return run_shift_test(
        compute_bar_returns(
            read_bars(spark, data_dir, "dividends", "stock_splits"), rule
        )
    )


def buy_and_hold_comparison(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compare each symbol's backtest with buying and holding one unit. `exposure` is the fraction of bars invested."""
    holdings = with_holdings(
        _load_signals_with_point_value(spark, data_dir, rule), rule
    )
    symbol_stats = holdings.rows.groupBy("symbol", "point_value").agg(
        F.expr("sum(sale_cents) AS rule_cents"),
        F.expr(
            "max_by(close, if(close IS NULL, NULL, ts)) - min_by(open, if(open IS NULL, NULL, ts)) AS held_points"
        ),
        F.expr("count_if(positions > 0) / count(*) AS exposure"),
    )
    return symbol_stats.withColumn(
        "hold_pnl", round_to_cent("held_points * point_value")
    ).select(
        "symbol",
        F.expr("rule_cents / 100 AS rule_pnl"),
        "hold_pnl",
        ((F.col("rule_cents") - cents("hold_pnl")) / 100).alias("excess_pnl"),
        "exposure",
    )


def holding_period_stats(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Summarize PnL by holding period and position slot (the first, second or third position opened)."""
    rule_positions = positions(
        build_tradable_series(read_bars(spark, data_dir), rule), rule
    )
    trade_pnl = closed_trades(rule_positions, read_instruments(spark, data_dir)).select(
        "slot",
        F.expr("exit_index - entry_index AS bars_held"),
        cents("pnl_dollars").alias("cents"),
    )
    pnl_stats = compute_profit_distribution(trade_pnl, ["slot", "bars_held"])
    return pnl_stats.selectExpr(
        "slot", "bars_held", "size AS trades", "winners", "total_pnl", "median_pnl"
    )


def stop_loss_comparison(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: Rule = DEFAULT_RULE,
    stop_percents: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Estimate the effect of fixed-percentage stop losses on trades with non-null PnL, per asset class.

    A trade is stopped out if a bar's low reaches its stop price while it is open. It fills at exactly that
    price and frees no capacity under the position limit. Use `stop_loss_backtest` to model price gaps and
    replacement trades.
    """
    trades = backtest_stored_bars(spark, data_dir, rule, "asset_class", "point_value")
    valid_trades = trades.filter("entry_price > 0 AND pnl_dollars IS NOT NULL")
    outcomes = (
        with_holding_period_extremes(
            valid_trades, ["symbol", "entry_date"], read_bars(spark, data_dir)
        )
        .withColumn("stop_percent", F.explode(F.lit(list(stop_percents))))
        .withColumn("stop_points", F.expr("entry_price * stop_percent / 100"))
        .withColumn("is_stopped", F.expr("lowest <= entry_price - stop_points"))
        .withColumn("loss_at_stop", round_to_cent("-stop_points * point_value"))
    )
    return outcomes.groupBy("asset_class", "stop_percent").agg(
        F.expr("count(*) AS trades"),
        F.expr("count_if(is_stopped) AS stopped"),
        F.expr("count_if(is_stopped AND pnl_dollars > 0) AS stopped_winners"),
        exact_sum("pnl_dollars").alias("rule_pnl"),
        exact_sum("if(is_stopped, loss_at_stop, pnl_dollars)").alias("pnl_with_stop"),
    )


def pnl_rollup(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Roll up backtest PnL by asset class, entry year and entry month, with subtotals."""
    entry_date_str = format_utc_date("entry_date")
    trades = backtest_stored_bars(spark, data_dir, rule, "asset_class").withColumns(
        {
            "year": F.substring_index(entry_date_str, "-", 1),
            "month": F.substring_index(entry_date_str, "-", 2),
        }
    )
    totals = trades.rollup("asset_class", "year", "month").agg(
        F.expr("count(*) AS trades"),
        F.expr("count(DISTINCT symbol) AS symbols"),
        F.expr("count_if(pnl_dollars > 0) AS winners"),
        exact_sum("pnl_dollars").alias("total_pnl"),
    )
    return totals.selectExpr(
        """CASE WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year'
                WHEN asset_class IS NOT NULL THEN 'class' ELSE 'total' END AS level""",
        "coalesce(asset_class, 'all') AS asset_class",
        "coalesce(month, year, 'all') AS span",
        "trades",
        "symbols",
        "winners",
        "total_pnl",
    )


def symbol_leaderboard(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: Rule = DEFAULT_RULE,
    places: int = 10,
    min_trades: int = 20,
) -> DataFrame:
    """Return the top symbols in each asset class, ranked by the rule's per-trade Sharpe ratio."""
    trades = backtest_stored_bars(spark, data_dir, rule, "asset_class").filter(
        "pnl_dollars IS NOT NULL"
    )
    rank_window = Window.partitionBy("asset_class").orderBy(
        F.round("sharpe", 6).desc(), "symbol"
    )
    return (
        compute_trade_statistics(trades, ["asset_class", "symbol"])
        .filter(f"trades >= {min_trades}")
        .select(
            "asset_class",
            F.row_number().over(rank_window).alias("place"),
            "symbol",
            "trades",
            "total_pnl",
            "sharpe",
        )
        .filter(f"place <= {places}")
    )
