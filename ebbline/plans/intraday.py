"""Jobs that process market ticks. Ticks without a finite, positive price are skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.money import round_to_cent
from ebbline.functions.utc import add_seconds
from ebbline.operators.bars import BAR_KEY
from ebbline.operators.joins import asof_join_forward
from ebbline.operators.signals import build_tradable_series
from ebbline.operators.ticks import (
    get_first_prices_after_delays,
    minute_bars,
    build_session_bars,
)
from ebbline.operators.trades import backtest, closed_trades, positions
from ebbline.plans.backtests import save_trade_record
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.exports import trade_record_csv
from ebbline.sources.folders import PathLike, checkpoint, get_output_folder
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.sources.tables import read_instruments, read_table


def daily_bars_from_ticks(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Aggregate ticks into daily bars by exchange-local date, and save them sorted by symbol as `daily_bars`."""
    bars = build_session_bars(
        read_table(spark, data_dir, "ticks"), read_instruments(spark, data_dir)
    )
    table = SavedTable(get_output_folder(spark, out_dir) / "daily_bars")
    table.replace(bars.orderBy(*BAR_KEY))
    return table.read()


def tick_backtest(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Backtest the rule on minute bars built from ticks, saving `minute_bars` and `intraday_trade_record`.

    Each symbol's minute bars form one continuous series across sessions and gaps.
    """
    output_folder = get_output_folder(spark, out_dir)
    bars_table = SavedTable(output_folder / "minute_bars")
    bars_table.replace(minute_bars(read_table(spark, data_dir, "ticks")))
    trades = backtest(bars_table.read(), read_instruments(spark, data_dir), rule).trades
    return save_trade_record(
        trades, trade_record_csv(output_folder, "intraday_trade_record")
    )


def fill_delay_slippage(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: Rule = DEFAULT_RULE,
    delays: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Reprice intraday trades at the first tick after an order delay, to measure slippage against instant fills.

    Args:
        delays: Seconds from a bar's start until the order reaches the market.
    """
    ticks = read_table(spark, data_dir, "ticks")

    def compute_trades() -> DataFrame:
        positions_df = positions(
            build_tradable_series(checkpoint(minute_bars(ticks)), rule), rule
        )
        return checkpoint(
            closed_trades(positions_df, read_instruments(spark, data_dir))
        )

    trades, prices = run_concurrently(
        spark,
        compute_trades,
        lambda: checkpoint(get_first_prices_after_delays(ticks, delays)),
    )
    group_keys = ("symbol", "entry_index", "delay_seconds", "point_value")
    legs = (
        trades.withColumn("delay_seconds", F.explode(F.lit(list(delays))))
        .selectExpr(
            *group_keys,
            "pnl_dollars",
            "stack(2, true, entry_date, false, exit_date) AS (is_entry, sent)"
        )
        .withColumn("ts", add_seconds("sent", F.col("delay_seconds")))
    )
    fills = (
        asof_join_forward(legs, prices, "price")
        .groupBy(*group_keys)
        .agg(
            F.expr("max(if(is_entry, price, NULL)) AS entry_fill"),
            F.expr("max(if(is_entry, NULL, price)) AS exit_fill"),
            F.expr("any_value(pnl_dollars) AS pnl_dollars"),
        )
    )
    return fills.withColumn(
        "delayed_pnl", round_to_cent("(exit_fill - entry_fill) * point_value")
    ).drop("point_value")
