"""Backtest jobs on stored bars: trade records, entry decisions and positions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.money import cents, round_to_cent
from ebbline.functions.utc import in_date_range
from ebbline.operators.admission import apply_position_caps
from ebbline.operators.bars import (
    BAR_KEY,
    latest_bars_by_symbol,
    drop_late_bars,
    resample,
)
from ebbline.operators.instruments import with_instrument
from ebbline.operators.joins import look_up
from ebbline.operators.performance import summarize_performance, with_drawdown
from ebbline.operators.ranges import with_bar_index_ranges
from ebbline.operators.requests import resolve_requests
from ebbline.operators.series import count, lead, latest
from ebbline.operators.signals import (
    next_bar_columns,
    build_signal_series,
    build_tradable_series,
    with_cycles,
)
from ebbline.operators.stops import simulate_stop_loss_positions
from ebbline.operators.sweeps import (
    rules_to_parameter_sets,
    compute_positions_in_ranges,
)
from ebbline.operators.trades import (
    backtest,
    closed_trades,
    compute_next_orders,
    positions,
    totals,
)
from ebbline.settings import ALL_DATES, DEFAULT_RULE, DateRange, Rule
from ebbline.sources.exports import stopped_record_csv, trade_record_csv
from ebbline.sources.folders import PathLike, checkpoint, get_output_folder
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.saved import CsvTable, run_concurrently
from ebbline.sources.tables import (
    TRADE_COLUMNS,
    read_bars,
    read_instruments,
    read_parameter_sets,
    read_table,
)

log = logging.getLogger(__name__)


def backtest_stored_bars(
    spark: SparkSession, data_dir: PathLike, rule: Rule, *attributes: str
) -> DataFrame:
    """Backtest a rule on all stored bars and return the closed trades with the requested instrument attributes."""
    return backtest(
        read_bars(spark, data_dir), read_instruments(spark, data_dir), rule, *attributes
    ).trades


def save_trade_record(trades: DataFrame, table: CsvTable) -> DataFrame:
    """Overwrite a trade record, even if there are no trades, log its totals and return the checkpointed trades."""
    trades = checkpoint(trades)
    summary, _ = run_concurrently(
        trades.sparkSession,
        totals(trades).first,
        lambda: table.replace(trades.orderBy("symbol", "entry_index")),
    )
    log.info(
        "%d trades, %d wins, %d losses, %.2f points, $%.2f; saved to %s",
        *summary,
        table.folder,
    )
    return trades


def backtest_trades(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Backtest the rule and save the closed trades in entry order as the CSV table `trade_record`.

    Signals are filled at the next bar's open, exits first. Entries beyond the cap are dropped, not
    queued. Positions still open at the end are excluded; see `open_positions`.
    """
    bars = read_bars(spark, data_dir).filter(in_date_range("ts", dates))
    trades = backtest(bars, read_instruments(spark, data_dir), rule).trades
    return save_trade_record(
        trades, trade_record_csv(get_output_folder(spark, out_dir))
    )


def stop_loss_backtest(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    stop_distance: float = 0.02,
) -> DataFrame:
    """Backtest the rule with a stop loss per position, and save the trades as the CSV table `stopped_trade_record`.

    If the open gaps through a stop, the stop fills at that open. A stopped-out position no longer
    counts towards the cap. `exit_reason` is 'signal', 'gap' or 'stop'.

    Args:
        stop_distance: Distance of the stop below the entry price, as a fraction of that price.
    """
    positions_df = simulate_stop_loss_positions(
        build_tradable_series(read_bars(spark, data_dir), rule), rule, stop_distance
    )
    table = stopped_record_csv(get_output_folder(spark, out_dir))
    return save_trade_record(
        closed_trades(positions_df, read_instruments(spark, data_dir)).select(
            *table.columns
        ),
        table,
    )


def run_totals(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate backtest trades, wins, losses, points and dollars per symbol. Symbols without trades get zeros."""
    bars = read_bars(spark, data_dir)
    trades = backtest(bars, read_instruments(spark, data_dir), rule).trades
    return (
        bars.select("symbol")
        .distinct()
        .join(totals(trades, "symbol"), "symbol", "left")
        .fillna(0)
    )


def live_backtest_drift(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compare each symbol's backtest on the latest corrected bars with one on the bars as first received.

    `drift` is the PnL due to corrections and late-arriving bars, which were unavailable to live trading.
    """
    versions = read_bars(spark, data_dir)
    instruments = read_instruments(spark, data_dir)
    symbols = versions.select("symbol").distinct()
    for scenario, bars in (("live", drop_late_bars(versions)), ("final", versions)):
        metrics = totals(
            backtest(bars, instruments, rule, sized_by=versions).trades, "symbol"
        )
        prefixed_metrics = metrics.selectExpr(
            "symbol", f"trades AS {scenario}_trades", f"total_dollars AS {scenario}_pnl"
        )
        symbols = symbols.join(prefixed_metrics, "symbol", "left")
    return symbols.fillna(0).withColumn(
        "drift", (cents("final_pnl") - cents("live_pnl")) / 100
    )


def entry_decisions(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Classify each entry signal as filled, rejected by the position cap, or pending the next bar."""
    signals = with_cycles(
        build_signal_series(read_bars(spark, data_dir), rule, **next_bar_columns())
    )
    decision = f"""CASE WHEN slot > {rule.max_open_positions} THEN 'over_cap'
                        WHEN next_ts IS NULL THEN 'pending' ELSE 'filled' END"""
    return signals.rows.filter("signal_entry").selectExpr(
        "symbol",
        "ts",
        "cycle",
        "slot",
        f"{decision} AS decision",
        "next_ts",
        "next_open",
    )


def exit_cycles(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Split each series into cycles at its exit signals and count the positions opened in each cycle.

    A cycle is `closed` once the exit signal that ends it has been filled.
    """
    signals = build_signal_series(read_bars(spark, data_dir), rule, next_ts=lead("ts"))
    cycles = signals.running(cycle=count("signal_exit")).upcoming(
        sold_at=F.expr("if(signal_exit, next_ts, NULL)")
    )
    return cycles.rows.groupBy("symbol", "cycle").agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("count(*) AS bars"),
        F.expr("count_if(signal_entry) AS entry_signals"),
        F.expr(
            f"least(count_if(signal_entry AND next_ts IS NOT NULL), {rule.max_open_positions}) AS positions"
        ),
        F.expr("count(sold_at) > 0 AS closed"),
    )


def open_positions(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """List the positions still open at the end of the data, marked to the last known close."""
    signals = build_tradable_series(read_bars(spark, data_dir), rule)
    with_series_stats = signals.overall(bars=count(), last_close=latest("close"))
    still_open = positions(with_series_stats, rule, "bars", "last_close").filter(
        "exit_date IS NULL"
    )
    return with_instrument(
        still_open, read_instruments(spark, data_dir), "point_value"
    ).select(
        "symbol",
        "entry_index",
        "entry_date",
        round_to_cent("entry_price").alias("entry_price"),
        F.expr("bars - 1 - entry_index AS bars_held"),
        "last_close",
        round_to_cent("(last_close - entry_price) * point_value").alias(
            "unrealized_dollars"
        ),
    )


def next_open_orders(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Screen each symbol's latest bar and return its order for the next open."""
    signals = build_signal_series(read_bars(spark, data_dir), rule, next_ts=lead("ts"))
    return compute_next_orders(signals, rule).drop("bars")


def configured_backtests(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Run a batch of backtests, each with its own symbol, range and parameter set. Return one row per request.

    If a request cannot be run, `status` gives the reason. Trades are upserted into
    `configured_trades`, replacing earlier results for the same `config_id`.
    """
    stored_bars = read_bars(spark, data_dir)
    parameter_sets = read_parameter_sets(spark, data_dir)
    requests = checkpoint(
        resolve_requests(read_table(spark, data_dir, "run_configs"), stored_bars)
    )
    bars = look_up(stored_bars, requests.select("symbol"), ["symbol"], "left_semi")
    ranges, _ = with_bar_index_ranges(
        requests.filter("start < end"), "start", "end", bars.select(*BAR_KEY)
    )
    ranges = ranges.filter("bars > 0")
    positions_df = compute_positions_in_ranges(
        bars,
        ranges,
        parameter_sets.union(rules_to_parameter_sets(spark, {None: DEFAULT_RULE})),
    )
    trades = closed_trades(positions_df, read_instruments(spark, data_dir))
    table = KeyedTable(
        get_output_folder(spark, out_dir) / "configured_trades", "config_id"
    )
    table.upsert(trades.select("config_id", "symbol", *TRADE_COLUMNS), cleared=requests)

    results = totals(table.read(), "config_id")
    status = (
        F.when(F.col("set_id").isNotNull() & F.col("known_set").isNull(), "unknown_set")
        .when(F.col("bad_lookback"), "bad_lookback")
        .when(F.col("first_index").isNull(), "no_data")
        .when(F.col("trades").isNull(), "no_trades")
        .otherwise("ok")
    )
    return (
        look_up(
            requests,
            parameter_sets.selectExpr("set_id", "true AS known_set"),
            ["set_id"],
        )
        .join(ranges.select("config_id", "first_index"), "config_id", "left")
        .join(results, "config_id", "left")
        .select("config_id", "symbol", status.alias("status"), *results.columns[1:])
        .fillna(0)
    )


def interval_comparison(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compare the rule on daily, weekly and monthly bars of the same symbols."""
    keys = ["symbol", "bar_size"]
    bars = checkpoint(
        resample(latest_bars_by_symbol(read_bars(spark, data_dir, "volume"))).drop(
            "volume", "bars"
        )
    )
    trades = backtest(
        bars, read_instruments(spark, data_dir), rule, keys=keys
    ).in_entry_order()
    summary = summarize_performance(with_drawdown(trades))
    return (
        bars.groupBy(*keys)
        .agg(F.count("*").alias("bars"))
        .join(
            summary.select(
                *keys, "trades", "winners", "total_pnl", "max_drawdown", "sharpe"
            ),
            keys,
            "left",
        )
        .fillna(0, ["trades", "winners", "total_pnl"])
    )


def shared_cap_backtest(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: Rule = DEFAULT_RULE,
    exchange_cap: int = 5,
) -> DataFrame:
    """Apply a position cap shared by all symbols on an exchange. Return one row per entry signal.

    At the same timestamp, exits are processed first, then entries in ascending IBS order. Rejected
    entries are not queued. A position that never closes releases its slot after its symbol's last bar.
    """
    signals = build_signal_series(
        read_bars(spark, data_dir), rule, next_ts=lead("ts")
    ).upcoming(
        exit_ts=F.expr("if(signal_exit, next_ts, NULL)"),
        last_ts=F.expr("if(next_ts IS NULL, ts, NULL)"),
    )
    release_micros = "coalesce(unix_micros(exit_ts), unix_micros(last_ts) + 1)"
    entries = signals.rows.filter("signal_entry AND next_ts IS NOT NULL").selectExpr(
        "symbol", "next_ts AS fill_ts", "ibs", "exit_ts", f"{release_micros} AS release"
    )
    entries_with_exchange = with_instrument(
        entries, read_instruments(spark, data_dir), "exchange"
    )
    return apply_position_caps(
        entries_with_exchange, rule.max_open_positions, exchange_cap
    ).selectExpr(
        "symbol",
        "fill_ts",
        "exchange",
        "decision",
        "if(decision = 'filled', exit_ts, NULL) AS exit_ts",
    )
