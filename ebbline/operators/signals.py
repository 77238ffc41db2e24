"""Entry and exit signals, and the trade cycles delimited by exit signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.strength import (
    export_ibs,
    indicator_ibs,
    classify_ibs,
    trading_ibs,
)
from ebbline.operators.bars import BAR_KEY, build_bar_series, rolling_low
from ebbline.operators.series import BoundedWindowExpr, Series, count, lead, highest
from ebbline.settings import Rule
from ebbline.sources.tables import PRICE_COLUMNS

INDICATORS = ("ibs", "min_last_days", "signal_entry", "signal_exit")


def build_signal_columns(
    ibs: Column,
    rule: Rule,
    low_col: str = "low",
    rolling_low_col: str = "min_last_days",
) -> dict[str, Column]:
    """Return `ibs` and the entry and exit signals derived from it. Neither signal is ever null."""
    no_signal = F.lit(False)
    return {
        "ibs": ibs,
        "signal_entry": F.coalesce(
            (ibs < rule.entry_threshold) & F.expr(f"{low_col} <= {rolling_low_col}"),
            no_signal,
        ),
        "signal_exit": F.coalesce(ibs > rule.exit_threshold, no_signal),
    }


def build_signal_series(
    bars: DataFrame,
    rule: Rule,
    *,
    keys: Sequence[str] = ("symbol",),
    gap: str | None = None,
    index: str | None = None,
    sized_by: DataFrame | None = None,
    **nearby: BoundedWindowExpr,
) -> Series:
    """Build an ordered bar series with `min_last_days`, `ibs`, `signal_entry` and `signal_exit`."""
    rolling_low_expr = rolling_low(rule.min_last_days)
    series = build_bar_series(
        bars,
        keys=keys,
        gap=gap,
        index=index,
        sized_by=sized_by,
        min_last_days=rolling_low_expr,
        **nearby,
    )
    return series.with_columns(**build_signal_columns(trading_ibs(), rule))


def next_bar_columns() -> dict[str, BoundedWindowExpr]:
    """Return a signal's fill time and price, `next_ts` and `next_open`. Only the last bar has a null `next_ts`."""
    return {"next_ts": lead("ts"), "next_open": lead("open")}


def build_tradable_series(
    bars: DataFrame,
    rule: Rule,
    *,
    keys: Sequence[str] = ("symbol",),
    gap: str | None = None,
    sized_by: DataFrame | None = None,
    **nearby: BoundedWindowExpr,
) -> Series:
    """Extend `build_signal_series` with the `bar_index` and next-bar columns that a backtest needs."""
    return build_signal_series(
        bars,
        rule,
        keys=keys,
        gap=gap,
        index="bar_index",
        sized_by=sized_by,
        **next_bar_columns(),
        **nearby,
    )


def with_cycles(signals: Series) -> Series:
    """Add `cycle`, the running count of exit signals, and `slot`, the running count of entry signals in that cycle.

    An exit closes all positions, so these two counts are the rule's only state.
    """
    return (
        signals.running(
            cycle=count("signal_exit"), entries_so_far=count("signal_entry")
        )
        .running(
            entries_sold=highest(
                "if(signal_exit, entries_so_far - int(signal_entry), 0)"
            )
        )
        .with_columns(slot=F.expr("entries_so_far - entries_sold"))
    )


def explode_signals(signals: DataFrame) -> DataFrame:
    """Return one row per signal with a `tag` of 'entry' or 'exit'. A bar with both signals produces two rows."""
    tagged = signals.filter("signal_entry OR signal_exit").withColumn(
        "tag", F.expr("explode(array('entry', 'exit'))")
    )
    return tagged.filter("if(tag = 'entry', signal_entry, signal_exit)")


def compute_export_signals(bars: DataFrame, rule: Rule) -> DataFrame:
    """Add the export signal columns to every bar. A bar with a missing price triggers no signal."""
    series = build_bar_series(bars, min_last_days=rolling_low(rule.min_last_days))
    return series.rows.withColumns(build_signal_columns(export_ibs(), rule))


def list_export_signals(bars: DataFrame, rule: Rule) -> DataFrame:
    """Return one row per exported signal, with its bar's key, prices and IBS."""
    return explode_signals(compute_export_signals(bars, rule)).select(
        *BAR_KEY, *PRICE_COLUMNS, "ibs", "tag"
    )


def compute_rolling_lows(bars: DataFrame, rule: Rule) -> DataFrame:
    """Return each bar's low and rolling low."""
    lows = bars.drop("open", "high", "close")
    series = build_bar_series(lows, min_last_days=rolling_low(rule.min_last_days))
    return series.rows.select(*BAR_KEY, "low", "min_last_days")


def compute_bar_strength(bars: DataFrame, rule: Rule) -> DataFrame:
    """Compute each bar's internal bar strength (IBS) and tag. `bars` must already be deduplicated."""
    bars_with_ibs = bars.select(
        *BAR_KEY, "open", "close", "high", "low", indicator_ibs().alias("ibs_value")
    )
    return bars_with_ibs.withColumn("tag", classify_ibs(F.col("ibs_value"), rule))
