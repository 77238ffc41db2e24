"""Returns and exposures of the rule's holdings, based on prices adjusted for splits and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.utc import utc_date
from ebbline.operators.bars import ADJUSTMENT_FACTOR_SQL
from ebbline.operators.holdings import with_holdings
from ebbline.operators.instruments import with_instrument
from ebbline.operators.series import lead, latest, lag, product
from ebbline.operators.signals import (
    next_bar_columns,
    build_signal_series,
    build_tradable_series,
)
from ebbline.settings import Rule

TRADING_DAYS_PER_YEAR = 252


def compute_bar_returns(bars: DataFrame, rule: Rule) -> DataFrame:
    """Compute `market_return` and `weight` for each bar after a symbol's first, indexed by a zero-based `position`.

    The return runs from the previous adjusted open to the current one, and is 0 unless both are positive.
    The weight is the fraction of the position limit held over that interval. Later splits and dividends
    scale both opens equally, so only the current bar's corporate actions are needed.
    """
    next_actions = {
        f"next_{name}": lead(name) for name in ("dividends", "stock_splits")
    }
    holdings = with_holdings(
        build_tradable_series(bars, rule, **next_actions).with_columns(
            point_value=F.lit(1.0)
        ),
        rule,
    )
    intervals = holdings.rows.filter("next_ts IS NOT NULL").withColumns(
        {
            "previous_close": F.col("close"),
            **{name.removeprefix("next_"): F.col(name) for name in next_actions},
        }
    )
    return intervals.selectExpr(
        "symbol",
        "next_ts AS ts",
        "bar_index AS position",
        f"if(open > 0 AND next_open > 0, next_open / (open * {ADJUSTMENT_FACTOR_SQL}) - 1, 0) AS market_return",
        f"positions / {rule.max_open_positions} AS weight",
    )


def compute_equal_weight_returns(bar_returns: DataFrame) -> DataFrame:
    """Compute `rule_return` and `market_return` per UTC `day`, weighting the symbols in `compute_bar_returns` equally."""
    by_symbol = bar_returns.groupBy("symbol", utc_date("ts").alias("day")).agg(
        (F.product(F.expr("1 + market_return * weight")) - 1).alias("rule_return"),
        (F.product(F.expr("1 + market_return")) - 1).alias("market_return"),
    )
    return by_symbol.groupBy("day").agg(
        *(F.avg(name).alias(name) for name in ("rule_return", "market_return"))
    )


def compute_yearly_returns(daily_returns: DataFrame) -> DataFrame:
    """Compound `compute_equal_weight_returns` by `year` and add annualized risk metrics. Undefined ratios are null."""
    ytd_window = (
        Window.partitionBy("year")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    volatility = f"stddev_samp(rule_return) * sqrt({TRADING_DAYS_PER_YEAR})"
    return (
        daily_returns.withColumn("year", F.year("day"))
        .withColumn("value", F.product(1 + F.col("rule_return")).over(ytd_window))
        .withColumn("peak", F.greatest(F.max("value").over(ytd_window), F.lit(1.0)))
        .groupBy("year")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("max_by(value, day) - 1 AS rule_return"),
            (F.product(1 + F.col("market_return")) - 1).alias("market_return"),
            F.expr(f"{volatility} AS volatility"),
            F.expr(
                f"try_divide({TRADING_DAYS_PER_YEAR} * avg(rule_return), {volatility}) AS sharpe"
            ),
            F.expr(
                "try_divide(covar_samp(rule_return, market_return), var_samp(market_return)) AS beta"
            ),
            F.expr("min(value / peak - 1) AS max_drawdown"),
        )
    )


def compute_daily_exposures(
    bars: DataFrame, instruments: DataFrame, rule: Rule
) -> DataFrame:
    """Compute the end-of-day dollar `exposure` and daily `change` per symbol and UTC `date` with a bar.

    The change is the return between the day's last positive adjusted close and the previous one, of any age,
    or 0 if either is missing. Bars are aggregated by day first, so each symbol's window has one row per date.
    """
    signals = build_signal_series(
        bars, rule, **next_bar_columns(), previous_close=lag("close")
    )
    enriched = signals.after(factor=product(ADJUSTMENT_FACTOR_SQL)).transform(
        with_instrument, instruments, "point_value"
    )
    daily_holdings = with_holdings(enriched, rule).per_period(
        "date",
        utc_date("ts"),
        exposure=latest("zeroifnull(positions * mark * point_value)"),
        close=latest(
            "if(close * coalesce(factor, 1) > 0, close * coalesce(factor, 1), NULL)"
        ),
    )
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change = F.zeroifnull(
        F.col("close") / F.last("close", True).over(prior_days_window) - 1
    )
    return daily_holdings.select("symbol", "date", "exposure", change.alias("change"))
