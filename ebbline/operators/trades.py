"""Backtesting with window functions instead of a loop over bars.

An exit signal closes every open position. An entry is therefore closed by the first exit signal
after it, and is filled only if the number of earlier entries sharing that exit is below the
position cap. Both are computed with window functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.money import exact_sum, round_to_cent
from ebbline.operators.instruments import with_instrument
from ebbline.operators.series import Series
from ebbline.operators.signals import build_tradable_series
from ebbline.settings import Rule
from ebbline.sources.tables import TRADE_AMOUNT_COLUMNS, TRADE_COLUMNS

# An entry signal is filled at the next bar's open.
ENTRY_FILL_COLUMNS = (
    "next_ts AS entry_date",
    "next_open AS entry_price",
    "bar_index + 1 AS entry_index",
)


@dataclass(frozen=True)
class Backtest:
    """A backtest's closed trades and their source bars."""

    bars: Series
    trades: DataFrame
    keys: tuple[str, ...]

    def in_entry_order(self) -> Series:
        """Return trade PnL as one series per key, ordered by entry date, for running totals."""
        return self.bars.derive(
            self.trades.select(*self.keys, "entry_date", "pnl_dollars"),
            self.keys,
            "entry_date",
        )


def exit_fill_columns(is_exit: Column, suffix: str = "") -> dict[str, Column]:
    """Return columns for an exit signal's fill at the next bar (`sale`) and that bar's `exit_index`.

    The fill is a struct so that it is not skipped as null when the open price is missing. The index
    is a separate column so that Spark can prune the row numbering in jobs that do not use it.
    """
    is_filled = is_exit & F.col("next_ts").isNotNull()
    return {
        f"sale{suffix}": F.when(
            is_filled, F.expr("struct(next_ts AS exit_date, next_open AS exit_price)")
        ),
        f"exit_index{suffix}": F.when(is_filled, F.expr("bar_index + 1")),
    }


def with_exit_fills(signals: Series) -> Series:
    """Add the next exit fill (`sale`) to each bar from `build_tradable_series`, unless the column already exists."""
    return (
        signals
        if "sale" in signals.rows.columns
        else signals.upcoming(**exit_fill_columns(F.col("signal_exit")))
    )


def apply_position_cap(entries: DataFrame, keys: Sequence[str], cap: int) -> DataFrame:
    """Keep the first `cap` entries per key and exit, numbered by `slot`.

    Spark pushes a constant limit below the shuffle, so many entries sharing an exit do not cause skew.
    """
    slot = F.row_number().over(
        Window.partitionBy(*keys, "exit_date").orderBy("entry_date")
    )
    return entries.withColumn("slot", slot).filter(f"slot <= {cap}")


def positions(signals: Series, rule: Rule, *extra_columns: str) -> DataFrame:
    """Return all positions opened on `build_tradable_series` output, with unrounded prices and null exits if still open.

    Args:
        extra_columns: Columns to pass through from the entry signal's bar.
    """
    entries = (
        with_exit_fills(signals)
        .rows.filter("signal_entry AND next_ts IS NOT NULL")
        .selectExpr(
            *signals.keys, *ENTRY_FILL_COLUMNS, "sale.*", "exit_index", *extra_columns
        )
    )
    return apply_position_cap(entries, signals.keys, rule.max_open_positions)


def settle_positions(positions_df: DataFrame) -> DataFrame:
    """Add PnL and `result` to positions that have a `point_value`, then round amounts to match the trade record."""
    unrounded = positions_df.selectExpr(
        "*",
        "exit_price - entry_price AS pnl_points",
        "(exit_price - entry_price) * point_value AS pnl_dollars",
        "CASE WHEN exit_price > entry_price THEN 'win' WHEN exit_date IS NOT NULL THEN 'loss' END AS result",
    )
    return unrounded.withColumns(
        {name: round_to_cent(name) for name in TRADE_AMOUNT_COLUMNS}
    )


def closed_trades(
    positions_df: DataFrame, instruments: DataFrame, *attributes: str
) -> DataFrame:
    """Return closed positions, settled at their point values, with the requested instrument attributes."""
    return settle_positions(
        with_instrument(
            positions_df.filter("exit_date IS NOT NULL"),
            instruments,
            "point_value",
            *attributes,
        )
    )


def backtest(
    bars: DataFrame,
    instruments: DataFrame,
    rule: Rule,
    *attributes: str,
    keys: Sequence[str] = ("symbol",),
    sized_by: DataFrame | None = None,
) -> Backtest:
    """Backtest one rule on every series. The trades contain `keys`, `TRADE_COLUMNS` and `attributes`."""
    signals = build_tradable_series(bars, rule, keys=keys, sized_by=sized_by)
    trades = closed_trades(positions(signals, rule), instruments, *attributes)
    return Backtest(
        signals, trades.select(*keys, *TRADE_COLUMNS, *attributes), tuple(keys)
    )


def totals(trades: DataFrame, *keys: str) -> DataFrame:
    """Aggregate trade counts, wins and losses from `result`, and exact point and dollar totals by `keys`."""
    return trades.groupBy(*keys).agg(
        F.expr("count(*) AS trades"),
        F.expr("count_if(result = 'win') AS wins"),
        F.expr("count_if(result = 'loss') AS losses"),
        exact_sum("pnl_points").alias("total_points"),
        exact_sum("pnl_dollars").alias("total_dollars"),
    )


def compute_next_orders(signals: Series, rule: Rule) -> DataFrame:
    """Return each symbol's bar count (`bars`), latest bar and order for the next open.

    Expects `build_signal_series` output with `next_ts`. A series from `with_exit_fills` is not
    sorted again, and only needs to contain its entry signals and its last bar.
    """
    cap = rule.max_open_positions
    if "sale" in signals.rows.columns:
        with_exits = signals.with_columns(sold_at=F.col("sale.exit_date"))
        bar_count = F.max("bar_index") + 1
    else:
        with_exits = signals.upcoming(sold_at=F.expr("if(signal_exit, next_ts, NULL)"))
        bar_count = F.count("*")
    last_bars = with_exits.rows.groupBy("symbol").agg(
        bar_count.alias("bars"),
        *(
            F.max_by(name, "ts").alias(name)
            for name in ("ts", "ibs", "signal_entry", "signal_exit")
        ),
        F.expr(
            f"int(least(count_if(signal_entry AND next_ts IS NOT NULL AND sold_at IS NULL), {cap})) AS positions"
        ),
    )
    action = f"""CASE WHEN signal_exit AND positions > 0 THEN 'sell'
                      WHEN signal_entry AND positions < {cap} THEN 'buy'
                      WHEN positions > 0 THEN 'hold' ELSE 'none' END"""
    orders = last_bars.selectExpr(
        "symbol", "bars", "ts", "ibs", "positions", f"{action} AS action"
    )
    return orders.selectExpr(
        "*",
        "CASE action WHEN 'sell' THEN positions WHEN 'buy' THEN 1 ELSE 0 END AS quantity",
    )
