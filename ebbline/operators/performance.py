"""Trade statistics: equity, drawdown, profit factor and per-trade risk ratios.

A trade is a winner if its `pnl_dollars` is above 0 and a loser if it is 0 or below. Trades with null
P&L are included in the trade count and otherwise ignored. Amounts are summed in whole cents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.money import cents, cents_to_dollars
from ebbline.functions.utc import add_utc_days, utc_year
from ebbline.operators.series import Series, count, highest, build_series, total

SUMMARY_METRICS = (
    "trades",
    "winners",
    "losers",
    "win_rate",
    "gross_profit",
    "gross_loss",
    "total_pnl",
    "long_pnl",
    "short_pnl",
    "avg_pnl",
    "profit_factor",
    "avg_winner",
    "avg_loser",
    "largest_winner",
    "largest_loser",
    "max_drawdown",
    "sharpe",
    "sortino",
)
YEARLY_METRICS = (
    "trades",
    "win_rate",
    "total_pnl",
    "avg_pnl",
    "profit_factor",
    "sharpe",
    "sortino",
)

_LARGEST_EXACT_CENTS = 10**14


def deduplicate_trades(records: DataFrame, key: str = "run_id") -> DataFrame:
    """Keep one trade record per key and `entry_index`."""
    return records.dropDuplicates([key, "entry_index"])


def build_trade_series(
    records: DataFrame, key: str = "run_id", index: str | None = None
) -> Series:
    """Build a deduplicated series of each run's trades in entry order."""
    return build_series(
        records, [key], "entry_index", version="entry_index", index=index
    )


def with_drawdown(trades: Series) -> Series:
    """Add `equity_cents`, `peak_cents` and `drawdown_cents`. The peak starts at the first equity value, not at 0."""
    return (
        trades.running(equity_cents=total(cents("pnl_dollars")))
        .running(peak_cents=highest("equity_cents"))
        .with_columns(drawdown_cents=F.expr("equity_cents - peak_cents"))
    )


def profit_factor(profit: str, loss: str) -> Column:
    """Return the absolute ratio of gross profit to gross loss, or infinity if there is no loss."""
    return F.expr(
        f"coalesce(abs(try_divide(double({profit}), double({loss}))), double('Infinity'))"
    )


def _stddev_sql(value: str) -> str:
    """Build SQL for a sample standard deviation that is exactly 0 for equal values, despite partial-merge rounding."""
    return f"if(min({value}) = max({value}) AND count({value}) > 1, 0, stddev_samp({value}))"


def compute_trade_statistics(
    trades: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute order-independent metrics per key, along with their underlying sums in cents and any `extra_aggs`."""
    base_aggs = (
        "count(*) AS trades",
        "count_if(pnl_cents > 0) AS winners",
        "count_if(pnl_cents <= 0) AS losers",
        "sum(greatest(pnl_cents, 0)) AS profit_cents",
        "sum(least(pnl_cents, 0)) AS loss_cents",
        "sum(coalesce(pnl_cents, 0)) AS total_cents",
        "max(greatest(pnl_cents, 0)) AS best_cents",
        "min(least(pnl_cents, 0)) AS worst_cents",
        "try_divide(sum(pnl_cents), count(pnl_cents)) AS mean_cents",
        f"{_stddev_sql('pnl_cents')} AS spread",
        f"{_stddev_sql('if(pnl_cents <= 0, pnl_cents, NULL)')} AS loser_spread",
    )
    derived_metrics = (
        "100 * winners / trades AS win_rate",
        "profit_cents / 100 AS gross_profit",
        "loss_cents / 100 AS gross_loss",
        "total_cents / 100 AS total_pnl",
        "total_cents / 100 AS long_pnl",
        "0D AS short_pnl",
        "mean_cents / 100 AS avg_pnl",
        "profit_cents / greatest(winners, 1) / 100 AS avg_winner",
        "loss_cents / greatest(losers, 1) / 100 AS avg_loser",
        "best_cents / 100 AS largest_winner",
        "worst_cents / 100 AS largest_loser",
        "if(spread = 0, 0, mean_cents / spread) AS sharpe",
        "if(loser_spread = 0, 0, mean_cents / loser_spread) AS sortino",
    )
    return (
        trades.withColumn("pnl_cents", cents("pnl_dollars"))
        .groupBy(*keys)
        .agg(*map(F.expr, base_aggs), *extra_aggs)
        .selectExpr("*", *derived_metrics)
        .withColumn("profit_factor", profit_factor("profit_cents", "loss_cents"))
    )


def summarize_performance(curve: Series) -> DataFrame:
    """Return the `compute_trade_statistics` metrics and `max_drawdown` for each `with_drawdown` series."""
    return compute_trade_statistics(
        curve.rows,
        curve.keys,
        cents_to_dollars("min(drawdown_cents)").alias("max_drawdown"),
    )


def compute_yearly_statistics(trades: DataFrame, key: str) -> DataFrame:
    """Return the `compute_trade_statistics` metrics per key and UTC entry `year`."""
    return compute_trade_statistics(
        trades.withColumn("year", utc_year("entry_date")), [key, "year"]
    )


def select_equity_curve(curve: Series, *extra_columns: str) -> DataFrame:
    """Select equity, peak and drawdown after each `trade_no` of a `with_drawdown` series; null where P&L is null."""
    amounts = (
        cents_to_dollars(f"if(pnl_dollars IS NULL, NULL, {name}_cents)").alias(name)
        for name in ("equity", "peak", "drawdown")
    )
    return curve.rows.select(
        *curve.keys, "entry_index", "trade_no", "pnl_dollars", *amounts, *extra_columns
    )


def find_drawdown_periods(trades: Series) -> DataFrame:
    """Return one row per period of consecutive trades below the equity peak, identified by its recovery trade."""
    with_recovery = with_drawdown(trades).upcoming(
        recovery_index=F.expr("if(drawdown_cents = 0, entry_index, NULL)")
    )
    by_period = with_recovery.rows.filter("drawdown_cents < 0").groupBy(
        *trades.keys, "recovery_index"
    )
    return by_period.agg(
        F.expr("min(entry_index) AS start_index"),
        F.expr("min(struct(drawdown_cents, entry_index)).entry_index AS trough_index"),
        F.expr("count(*) AS trades"),
        cents_to_dollars("min(drawdown_cents)").alias("depth"),
    ).select(
        *trades.keys, "start_index", "trough_index", "recovery_index", "trades", "depth"
    )


def compute_streak_statistics(trades: Series) -> DataFrame:
    """Summarize win and loss streaks per series. The opposite outcome's running count is constant within a streak."""
    with_counts = trades.running(
        wins=count("pnl_dollars > 0"), losses=count("pnl_dollars <= 0")
    ).rows
    streaks = with_counts.groupBy(
        *trades.keys,
        F.expr("pnl_dollars > 0 AS won"),
        F.expr("if(pnl_dollars > 0, losses, wins) AS opposite"),
    ).agg(
        F.expr("count(*) AS length"),
        F.expr("max(entry_index) AS last_index"),
        F.sum(cents("pnl_dollars")).alias("sum"),
    )
    return streaks.groupBy(*trades.keys).agg(
        F.expr("count(*) AS streaks"),
        F.expr("max(if(won, length, 0)) AS longest_wins"),
        F.expr("max(if(won, 0, length)) AS longest_losses"),
        cents_to_dollars("min(least(sum, 0))").alias("worst_streak_pnl"),
        F.expr("max_by(if(won, length, -length), last_index) AS current_streak"),
    )


def compute_rolling_statistics(
    records: DataFrame, window_days: int, key: str = "run_id"
) -> DataFrame:
    """Compute win rate, P&L and Sharpe ratio over the trailing `window_days` at each of a run's exit times.

    A trade enters the window at its exit and leaves it `window_days` later, so the window sums are
    running totals of these two events, regardless of how many trades it holds. The sums are integers,
    which keeps the subtraction exact. P&L outliers too large for exact arithmetic are summed
    separately, so they leave no rounding error in later windows.
    """
    trades_with_pnl = records.filter("pnl_dollars IS NOT NULL")
    events = deduplicate_trades(trades_with_pnl, key).select(
        key,
        "exit_date",
        cents("pnl_dollars").alias("pnl_cents"),
        F.expr("explode(array(1L, -1L)) AS sign"),
    )
    events = events.withColumn(
        "absurd", F.expr(f"if(abs(pnl_cents) > {_LARGEST_EXACT_CENTS}, pnl_cents, 0)")
    )
    deltas = {
        "trades": "sign",
        "winners": "sign * int(pnl_cents > 0)",
        "sum_cents": "sign * bigint(pnl_cents - absurd)",
        "squares": "cast(sign * bigint(pnl_cents - absurd) AS decimal(19, 0)) * bigint(pnl_cents - absurd)",
        "absurd_trades": "sign * int(absurd != 0)",
        "absurd_cents": "sign * absurd",
        "absurd_squares": "sign * absurd * absurd",
    }
    event_time = F.when(F.col("sign") > 0, F.col("exit_date")).otherwise(
        add_utc_days("exit_date", window_days)
    )
    net_deltas = events.groupBy(key, event_time.alias("moment")).agg(
        F.expr("max(sign) > 0 AS is_exit"),
        *(F.expr(f"sum({delta}) AS {name}") for name, delta in deltas.items()),
    )
    windows = build_series(
        net_deltas, [key], "moment", sized_by=trades_with_pnl
    ).running(**{name: total(name) for name in deltas})
    exact_variance_numerator = (
        "double(trades * squares - cast(sum_cents AS decimal(19, 0)) * sum_cents)"
    )
    approx_variance_numerator = (
        "trades * (squares + absurd_squares) - all_cents * all_cents"
    )
    return (
        windows.rows.filter("is_exit")
        .selectExpr(
            "*", "sum_cents + if(absurd_trades = 0, 0, absurd_cents) AS all_cents"
        )
        .selectExpr(
            "*",
            f"if(absurd_trades = 0, {exact_variance_numerator}, {approx_variance_numerator}) AS scatter",
        )
        .selectExpr(
            key,
            "moment AS exit_date",
            "trades",
            "100 * winners / trades AS win_rate",
            "all_cents / 100 AS total_pnl",
            """CASE WHEN trades = 1 THEN NULL WHEN scatter <= 0 THEN 0
                    ELSE all_cents / trades / sqrt(scatter / trades / (trades - 1)) END AS sharpe""",
        )
    )
