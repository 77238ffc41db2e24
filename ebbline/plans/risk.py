"""Risk analytics on saved trade records: drawdowns, streaks, tail risk, transaction costs and confidence intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bootstrap import bootstrap_mean_intervals
from ebbline.operators.instruments import with_instrument
from ebbline.operators.performance import (
    deduplicate_trades,
    profit_factor,
    compute_streak_statistics,
    build_trade_series,
    compute_rolling_statistics,
    find_drawdown_periods,
)
from ebbline.operators.quantiles import approx_percentile_map
from ebbline.operators.ranges import with_holding_period_extremes
from ebbline.sources.folders import PathLike
from ebbline.sources.tables import read_bars, read_instruments, read_trade_records


def _read_trades_with_pnl(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    return read_trade_records(spark, data_dir).filter("pnl_dollars IS NOT NULL")


def drawdown_episodes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """List each run's drawdown periods with their depth, duration and recovery."""
    return find_drawdown_periods(
        build_trade_series(_read_trades_with_pnl(spark, data_dir))
    )


def win_loss_streaks(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute each run's longest winning and losing streaks, largest streak loss and current streak."""
    return compute_streak_statistics(
        build_trade_series(_read_trades_with_pnl(spark, data_dir))
    )


def rolling_performance(
    spark: SparkSession, data_dir: PathLike, *, days: int = 365
) -> DataFrame:
    """Compute each run's rolling win rate, PnL and Sharpe ratio at every exit, to detect performance decay."""
    return compute_rolling_statistics(read_trade_records(spark, data_dir), days)


def net_of_costs(
    spark: SparkSession, data_dir: PathLike, *, cost_ticks: Sequence[int] = (0, 1, 2, 4)
) -> DataFrame:
    """Compute each run's net PnL for each transaction cost in `cost_ticks`, charged on both entry and exit."""
    trades = deduplicate_trades(_read_trades_with_pnl(spark, data_dir))
    trades_with_costs = (
        with_instrument(
            trades, read_instruments(spark, data_dir), "tick_size", "point_value"
        )
        .selectExpr(
            "run_id",
            "coalesce(try_cast(pnl_dollars AS decimal(20, 2)), 0) AS pnl",
            "if(try_cast(pnl_dollars AS decimal(20, 2)) IS NULL, pnl_dollars, 0) AS absurd",
            "cast(tick_size * point_value AS decimal(18, 6)) AS tick_value",
        )
        .withColumn("cost_ticks", F.explode(F.lit(list(cost_ticks))))
        .selectExpr(
            "run_id",
            "cost_ticks",
            "2 * cost_ticks * tick_value AS cost",
            "pnl",
            "absurd",
        )
        .withColumn("net", F.expr("pnl - cost"))
    )
    profits_sql, losses_sql = (
        f"sum({clamp_func}(net, 0)) + sum({clamp_func}(absurd, 0))"
        for clamp_func in ("greatest", "least")
    )
    return trades_with_costs.groupBy("run_id", "cost_ticks").agg(
        F.expr("count(*) AS trades"),
        F.expr("count_if(net + absurd > 0) AS winners"),
        F.expr("double(sum(cost)) AS total_cost"),
        F.expr("sum(net) + sum(absurd) AS net_pnl"),
        profit_factor(profits_sql, losses_sql).alias("profit_factor"),
    )


def trade_excursions(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute the maximum adverse and favorable excursion (MAE and MFE) of each recorded trade."""
    trade_key = ("run_id", "entry_index")
    records = read_trade_records(spark, data_dir).select(
        *trade_key, "symbol", "entry_date", "exit_date", "entry_price"
    )
    return with_holding_period_extremes(
        deduplicate_trades(records), trade_key, read_bars(spark, data_dir)
    ).selectExpr(
        *trade_key,
        "bars",
        "lowest",
        "lowest_ts",
        "highest",
        "lowest - entry_price AS adverse_points",
        "highest - entry_price AS favorable_points",
    )


def pnl_tail_quantiles(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Estimate per-trade PnL percentiles for each asset class and overall, with a rank error of at most 0.1 percent."""
    trades = deduplicate_trades(_read_trades_with_pnl(spark, data_dir))
    grouped_trades = with_instrument(
        trades, read_instruments(spark, data_dir), "asset_class"
    ).rollup("asset_class")
    return (
        grouped_trades.agg(
            F.count("*").alias("trades"),
            approx_percentile_map("pnl_dollars", percentiles, 0.0002).alias(
                "estimates"
            ),
        )
        .selectExpr("*", "explode(estimates) AS (percentile, pnl_dollars)")
        .selectExpr(
            "if(asset_class IS NULL, 'total', 'class') AS level",
            "coalesce(asset_class, 'all') AS asset_class",
            "percentile",
            "trades",
            "pnl_dollars",
        )
    )


def bootstrap_mean_pnl(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    confidence: float = 0.95,
    resamples: int = 1000,
    min_trades: int = 30,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each run's mean PnL per trade, to assess statistical significance."""
    return bootstrap_mean_intervals(
        _read_trades_with_pnl(spark, data_dir), confidence, resamples, min_trades
    )
