"""Format trades and their statistics for display in reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.display import (
    format_money,
    format_percent,
    format_decimal,
    pnl_class,
    rounded_quotient,
    round_ratio,
)
from ebbline.functions.utc import format_utc_date

HEADLINE_METRICS = (
    "total_trades",
    "win_rate",
    "winners_losers",
    "total_pnl",
    "avg_pnl",
    "gross_profit",
    "gross_loss",
    "profit_factor",
    "avg_winner",
    "avg_loser",
    "largest_winner",
    "largest_loser",
    "max_drawdown",
    "sharpe",
    "sortino",
)


def _format_metrics(names: Sequence[str]) -> list[Column]:
    """Format `compute_trade_statistics` metrics as strings. Quotients are rounded from their integer operands."""
    derived = {
        "total_trades": F.col("trades").cast("string"),
        "win_rate": format_percent(rounded_quotient("100 * winners", "trades", 1)),
        "winners_losers": F.concat_ws(" / ", "winners", "losers"),
        "avg_pnl": format_money(
            rounded_quotient("total_cents", "100 * (winners + losers)", 2)
        ),
        "avg_winner": format_money(
            rounded_quotient("profit_cents", "100 * greatest(winners, 1)", 2)
        ),
        "avg_loser": format_money(
            rounded_quotient("loss_cents", "100 * greatest(losers, 1)", 2)
        ),
        "profit_factor": format_decimal(
            F.coalesce(
                rounded_quotient("profit_cents", "-loss_cents", 2), "profit_factor"
            )
        ),
        "sharpe": format_decimal(round_ratio("sharpe")),
        "sortino": format_decimal(round_ratio("sortino")),
    }
    return [
        (derived[name] if name in derived else format_money(F.col(name))).alias(name)
        for name in names
    ]


def format_headline_metrics(summary: DataFrame, key: str) -> DataFrame:
    """Format the headline, breakdown and risk metrics for each row from `summarize_performance`."""
    return summary.select(key, *_format_metrics(HEADLINE_METRICS))


def format_yearly_statistics(yearly_stats: DataFrame, key: str) -> DataFrame:
    """Format the output of `compute_yearly_statistics` for the yearly table."""
    metrics = _format_metrics(
        ("win_rate", "total_pnl", "avg_pnl", "profit_factor", "sharpe", "sortino")
    )
    return yearly_stats.select(
        key, "year", "trades", *metrics, pnl_class("total_cents").alias("pnl_class")
    )


def format_trades(trades: DataFrame, *keys: str) -> DataFrame:
    """Format each trade as a display row."""
    return trades.select(
        *keys,
        "entry_index",
        format_utc_date("entry_date").alias("entry_day"),
        format_decimal(F.col("entry_price")).alias("entry_price"),
        format_utc_date("exit_date").alias("exit_day"),
        format_decimal(F.col("exit_price")).alias("exit_price"),
        format_decimal(F.col("pnl_points")).alias("pnl_points"),
        format_money(F.col("pnl_dollars")).alias("pnl_dollars"),
        F.upper("result").alias("result"),
        pnl_class("pnl_dollars").alias("pnl_class"),
    )
