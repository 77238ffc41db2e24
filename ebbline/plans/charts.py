"""Chart rendering and chart data jobs. The x-axis uses the bar index to avoid weekend gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.markup import escape_html, concat_markup
from ebbline.functions.strength import export_ibs
from ebbline.functions.utc import format_utc_date, in_date_range
from ebbline.operators.bars import BAR_KEY, build_bar_series, rolling_low
from ebbline.operators.documents import render_html_page
from ebbline.operators.pages import (
    AXIS_LABELS,
    BARS_PER_PAGE,
    MARKER_OFFSETS,
    render_chart_bodies,
    has_axis_label,
)
from ebbline.operators.performance import deduplicate_trades
from ebbline.operators.series import count, build_series
from ebbline.operators.signals import build_signal_series, explode_signals
from ebbline.operators.trades import backtest
from ebbline.plans.backtests import backtest_stored_bars
from ebbline.settings import ALL_DATES, DEFAULT_DATES, DEFAULT_RULE, DateRange, Rule
from ebbline.sources.folders import PathLike, get_output_folder
from ebbline.sources.saved import PageTable
from ebbline.sources.tables import (
    PRICE_COLUMNS,
    read_bars,
    read_instruments,
    read_table,
    read_trade_records,
)


def candle_series(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: Rule = DEFAULT_RULE,
    dates: DateRange = DEFAULT_DATES,
) -> DataFrame:
    """Return the candlesticks and rolling low for a date range. Earlier bars are not used for window warm-up."""
    bars = read_bars(spark, data_dir).filter(in_date_range("ts", dates))
    series = build_bar_series(
        bars, index="bar_index", min_last_days=rolling_low(rule.min_last_days)
    )
    return series.rows.select(
        "symbol", "bar_index", "ts", *PRICE_COLUMNS, "min_last_days"
    )


def axis_ticks(
    spark: SparkSession, data_dir: PathLike, *, labels: int = AXIS_LABELS
) -> DataFrame:
    """Return evenly spaced date labels for each symbol's axis: at least `labels` if it has that many bars."""
    bar_keys = read_table(spark, data_dir, "price_bars", *BAR_KEY)
    series = build_series(
        bar_keys, ["symbol"], "ts", version="ts", index="bar_index"
    ).overall(bars=count())
    labelled_bars = series.rows.filter(has_axis_label(labels))
    return labelled_bars.select(
        "symbol", "bar_index", format_utc_date("ts").alias("label")
    )


def signal_markers(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return signal markers for both charts, with entries just below the low and exits just above the high.

    The 'trades' chart shows the signals used for trading. The 'signals' chart shows the exported
    signals, which are the same except that bars with a missing price are excluded.
    """
    signals = explode_signals(
        build_signal_series(read_bars(spark, data_dir), rule, index="bar_index").rows
    )
    offsets = ", ".join(
        f"'{chart}', {below}D, {above}D"
        for chart, (below, above) in MARKER_OFFSETS.items()
    )
    return (
        signals.selectExpr(
            "*", f"stack({len(MARKER_OFFSETS)}, {offsets}) AS (chart, below, above)"
        )
        .filter((F.col("chart") == "trades") | export_ibs().isNotNull())
        .select(
            "chart",
            "symbol",
            "bar_index",
            "tag",
            F.expr("if(tag = 'entry', low * below, high * above) AS marker_price"),
            "ibs",
            format_utc_date("ts").alias("label"),
        )
    )


def trade_markers(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return chart markers for each recorded trade's entry and its winning or losing exit."""
    markers_expr = """stack(2,
        'entry', entry_index, entry_price, double(NULL),
        CASE result WHEN 'win' THEN 'exit_win' WHEN 'loss' THEN 'exit_loss' END, exit_index, exit_price, pnl_dollars
    ) AS (marker, bar_index, price, pnl_dollars)"""
    trades = deduplicate_trades(read_trade_records(spark, data_dir))
    return trades.selectExpr("run_id", "entry_index", markers_expr).filter(
        "marker IS NOT NULL"
    )


def trade_segments(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the endpoints of the line from each backtest trade's entry (point 0) to its exit (point 1)."""
    endpoints_expr = """stack(2,
        0, entry_index, entry_date, entry_price,
        1, exit_index, exit_date, exit_price
    ) AS (point, bar_index, ts, price)"""
    return backtest_stored_bars(spark, data_dir, rule).selectExpr(
        "symbol", "entry_index", endpoints_expr
    )


def price_chart_pages(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    dates: DateRange = ALL_DATES,
    bars_per_page: int = BARS_PER_PAGE,
) -> DataFrame:
    """Render each symbol's candles, rolling low, signals and trades as HTML pages, saved as `price_chart_pages`."""
    result = backtest(
        read_bars(spark, data_dir).filter(in_date_range("ts", dates)),
        read_instruments(spark, data_dir),
        rule,
    )
    html = render_html_page(
        concat_markup(escape_html("symbol"), " chart, page ", F.col("page") + 1),
        F.col("body"),
    )
    table = PageTable(get_output_folder(spark, out_dir) / "price_chart_pages")
    table.replace(
        render_chart_bodies(result.bars, result.trades, bars_per_page).select(
            "symbol", "page", html
        )
    )
    return table.read()
