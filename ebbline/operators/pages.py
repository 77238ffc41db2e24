"""Render dashboard and chart page bodies as rows of a key, a zero-based `page` number and a `body`.

Long content is paginated to a bounded size. Nothing is downsampled, and no task holds an entire
long run or series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.display import format_money, format_decimal
from ebbline.functions.markup import escape_html, concat_ordered, concat_markup, whole
from ebbline.functions.utc import format_utc_date
from ebbline.operators.performance import (
    compute_yearly_statistics,
    summarize_performance,
)
from ebbline.operators.reports import (
    HEADLINE_METRICS,
    format_headline_metrics,
    format_trades,
    format_yearly_statistics,
)
from ebbline.operators.series import Series, count, highest
from ebbline.operators.signals import INDICATORS
from ebbline.sources.tables import PRICE_COLUMNS

# Per chart type, the multipliers that place an entry marker below the low and an exit marker above the high.
MARKER_OFFSETS = {"trades": (0.995, 1.005), "signals": (0.999, 1.001)}
AXIS_LABELS = 30
BARS_PER_PAGE = 250
TRADES_PER_PAGE = 500

# Spacing between stacked markers, as a fraction of the chart height.
_MARKER_STACK_OFFSET = 0.03
_CHART_BAR_COLUMNS = ("bar_index", "ts", *PRICE_COLUMNS, *INDICATORS, "has_label")
_YEAR_COLUMNS = (
    "year",
    "trades",
    "win_rate",
    "avg_pnl",
    "profit_factor",
    "sharpe",
    "sortino",
    "total_pnl",
)
_TRADE_COLUMNS = (
    "entry_day",
    "entry_price",
    "exit_day",
    "exit_price",
    "result",
    "pnl_points",
    "pnl_dollars",
)


def has_axis_label(min_labels: int = AXIS_LABELS) -> Column:
    """Flag evenly spaced rows by `bar_index`: at least `min_labels` if the series has that many `bars`."""
    return F.expr(f"bar_index % greatest(bars DIV {min_labels}, 1) = 0")


def render_dashboard_bodies(
    curve: Series, trades_per_page: int = TRADES_PER_PAGE
) -> DataFrame:
    """Render the paginated equity curve and trade list for each `with_drawdown` series that has a `trade_no`.

    All pages share one equity scale. The first also shows the headline metrics and yearly table for the full series.
    """
    (key,) = curve.keys
    metric_rows = (
        concat_markup(
            f'<tr>{_render_header_cell(name)}<td id="{name}">',
            F.col(name),
            "</td></tr>",
        )
        for name in HEADLINE_METRICS
    )
    yearly_tables = (
        format_yearly_statistics(compute_yearly_statistics(curve.rows, key), key)
        .groupBy(key)
        .agg(_render_table(_YEAR_COLUMNS, "year").alias("years"))
    )
    overview = concat_markup(
        "<table>", *metric_rows, "</table><h2>By year of entry</h2>", F.col("years")
    )
    summaries = format_headline_metrics(summarize_performance(curve), key).join(
        yearly_tables, key
    )

    with_equity = curve.with_columns(
        equity=F.expr("if(pnl_dollars IS NULL, NULL, equity_cents / 100)")
    )
    with_bounds = with_equity.overall(
        above_zero=highest("greatest(equity, 1)"),
        below_zero=highest("greatest(0 - equity, 0)"),
    )
    return (
        format_trades(
            with_bounds.rows, key, "trade_no", "equity", "above_zero", "below_zero"
        )
        .groupBy(key, F.expr(f"trade_no DIV {trades_per_page} AS page"))
        .agg(
            concat_markup(
                _render_equity_chart(),
                "<h2>Trades</h2>",
                _render_table(_TRADE_COLUMNS, "trade_no"),
            ).alias("trades")
        )
        .join(
            summaries.select(key, F.lit(0).alias("page"), overview.alias("overview")),
            [key, "page"],
            "left",
        )
        .select(
            key, "page", concat_markup(F.col("overview"), F.col("trades")).alias("body")
        )
    )


def render_chart_bodies(
    signals: Series, trades: DataFrame, bars_per_page: int = BARS_PER_PAGE
) -> DataFrame:
    """Render candles, rolling low, signals and trades on a date axis per symbol of an indexed `build_signal_series`."""
    entry_factor, exit_factor = MARKER_OFFSETS["trades"]

    def render_bar(bar: Column) -> Column:
        x = bar.bar_index
        direction = F.when(bar.close < bar.open, "down").otherwise("up")
        wick = _path(direction, "M", x, " ", -bar.high, "V", -bar.low)
        body = _path(
            direction,
            "M",
            x - F.expr("0.3"),
            " ",
            -bar.open,
            "h.6V",
            -bar.close,
            "h-.6Z",
        )
        return concat_markup(
            whole('<g class="candle">', wick, body, "</g>"),
            _path("floor", "M", x - F.expr("0.5"), " ", -bar.min_last_days, "h1"),
            _render_signal_marker(bar, "entry", bar.low * entry_factor),
            _render_signal_marker(bar, "exit", bar.high * exit_factor),
        )

    def to_x_percent(index: Column) -> Column:
        return F.round(100 * (index % bars_per_page + 1) / (bars_per_page + 1), 2)

    def render_axis_label(bar: Column) -> Column:
        text = whole(
            '<text class="axis" x="',
            to_x_percent(bar.bar_index),
            '%" y="101%">',
            format_utc_date(bar.ts),
            "</text>",
        )
        return F.when(bar.has_label, text)

    # Markup is many times larger than the underlying data, so render it only after the last shuffle and sort.
    layout_columns = {
        "page": F.expr(f"bar_index DIV {bars_per_page}"),
        "has_label": has_axis_label(),
    }
    paged = (
        signals.overall(bars=count())
        .rows.withColumns(layout_columns)
        .select("symbol", "page", *_CHART_BAR_COLUMNS)
    )
    candles = (
        signals.spread(paged, "symbol", "page")
        .groupBy("symbol", "page")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_CHART_BAR_COLUMNS))).alias("bars"),
            F.expr(
                f"nvl(min(least(open, low, min_last_days, if(signal_entry, low * {entry_factor}D, NULL))), 0) AS bottom"
            ),
            F.expr(
                f"nvl(max(greatest(open, high, if(signal_exit, high * {exit_factor}D, NULL))), 0) AS top"
            ),
            concat_markup(
                format_utc_date(F.min("ts")), " to ", format_utc_date(F.max("ts"))
            ).alias("dates"),
        )
    )

    spanned_pages_sql = f"explode(sequence(entry_index DIV {bars_per_page}, exit_index DIV {bars_per_page})) AS page"
    trade_struct = F.struct(
        "entry_index",
        "entry_price",
        "exit_index",
        "exit_price",
        "result",
        "pnl_dollars",
    )
    trades_by_page = trades.selectExpr("*", spanned_pages_sql).groupBy("symbol", "page")
    height = F.expr("greatest(top - bottom, 1e-6)")

    def get_exit_marker_y(trade: Column) -> Column:
        """Stack the markers of trades that share an exit towards the chart center, so each can be hovered over."""
        preceding_trades = F.filter(
            "trades",
            lambda other: (other.exit_index == trade.exit_index) & (other < trade),
        )
        direction = F.when(2 * trade.exit_price > F.expr("top + bottom"), -1).otherwise(
            1
        )
        return (
            trade.exit_price
            + direction * F.size(preceding_trades) * height * _MARKER_STACK_OFFSET
        )

    def render_trade(trade: Column) -> Column:
        start = (trade.entry_index, " ", -trade.entry_price)
        end = (trade.exit_index, " ", -trade.exit_price)
        entry_point = _render_marker_point(
            trade.entry_index,
            trade.entry_price,
            "Entry at ",
            format_decimal(trade.entry_price),
        )
        exit_point = _render_marker_point(
            trade.exit_index,
            get_exit_marker_y(trade),
            "Exit, ",
            trade.result,
            " of ",
            format_money(trade.pnl_dollars),
        )
        return concat_markup(
            _path(trade.result, "M", *start, "L", *end),
            _render_marker("bought", "entry", trade.entry_index, entry_point),
            _render_marker(
                whole("sold ", trade.result),
                whole("exit_", trade.result),
                trade.entry_index,
                exit_point,
            ),
        )

    def render_pnl_label(trade: Column) -> Column:
        y_percent = F.round(100 * (F.col("top") - get_exit_marker_y(trade)) / height, 2)
        opening_tag = (
            '<text class="',
            trade.result,
            '" x="',
            to_x_percent(trade.exit_index),
            '%" y="',
            y_percent,
            '%" dy="-8">',
        )
        exits_on_page = trade.exit_index < (F.col("page") + 1) * bars_per_page
        return F.when(
            exits_on_page,
            whole(*opening_tag, format_money(trade.pnl_dollars), "</text>"),
        )

    bar_shapes, axis_labels = (
        F.array_join(F.transform("bars", render), "")
        for render in (render_bar, render_axis_label)
    )
    trade_shapes, pnl_labels = (
        F.array_join(F.transform("trades", render), "")
        for render in (render_trade, render_pnl_label)
    )
    view_box = F.concat_ws(
        " ",
        F.col("page") * bars_per_page - 1,
        -F.col("top"),
        F.lit(bars_per_page + 1),
        height,
    )
    chart = concat_markup(
        *(
            "<h2>",
            F.col("dates"),
            ", prices from ",
            F.format_number("bottom", 2),
            " to ",
            F.format_number("top", 2),
        ),
        *(
            '</h2><svg class="chart"><svg preserveAspectRatio="none" viewBox="',
            view_box,
            '">',
            bar_shapes,
            trade_shapes,
        ),
        *("</svg>", axis_labels, pnl_labels, "</svg>"),
    )
    page_trades = trades_by_page.agg(
        F.sort_array(F.collect_list(trade_struct)).alias("trades")
    )
    return candles.join(page_trades, ["symbol", "page"], "left").select(
        "symbol", "page", chart.alias("body")
    )


def _render_header_cell(name: str) -> str:
    return f"<th>{name.replace('_', ' ').capitalize().replace('pnl', 'P&amp;L').replace('Pnl', 'P&amp;L')}</th>"


def _render_table(columns: Sequence[str], order_col: str) -> Column:
    """Aggregate a group of display rows into an HTML table. Each row carries its sort key in a data attribute."""
    cells = (part for name in columns for part in ("<td>", escape_html(name), "</td>"))
    row = concat_markup(
        f'<tr data-{order_col}="',
        F.col(order_col),
        '" class="',
        F.col("pnl_class"),
        '">',
        *cells,
        "</tr>",
    )
    return concat_markup(
        "<table><tr>",
        *map(_render_header_cell, columns),
        "</tr>",
        concat_ordered(order_col, row),
        "</table>",
    )


def _render_equity_chart() -> Column:
    """Aggregate a page's non-null `equity` values into a line chart scaled to the full series; null if there are none."""
    low = 0 - F.max("below_zero")
    high = F.max("above_zero")
    first = F.min("trade_no")
    last = F.max("trade_no")
    x, y = F.col("trade_no"), F.col("equity")
    view_box = F.concat_ws(" ", first - 0.5, -high, last - first + 1, high - low)
    marker = _render_marker(
        "equity",
        "equity",
        F.col("entry_index"),
        _render_marker_point(x, y, "Equity after trade ", x, ": ", format_money(y)),
    )
    return whole(
        *(
            "<h2>Equity after trades ",
            F.when(F.count(y) > 0, first),
            " to ",
            last,
            "</h2>",
        ),
        *(
            '<svg class="chart"><svg overflow="visible" preserveAspectRatio="none" viewBox="',
            view_box,
            '">',
        ),
        _path("zero", "M", first - 0.5, " 0H", last + 0.5),
        *(
            '<polyline points="',
            concat_ordered("trade_no", whole(x, ",", -y, " ")),
            '"/>',
            concat_ordered("trade_no", marker),
        ),
        *('</svg><text data-scale="high" x="4" y="12">', format_money(high), "</text>"),
        *('<text data-scale="low" x="4" y="99%">', format_money(low), "</text>"),
        *(
            '<text y="105%">Trade ',
            first,
            '</text><text x="100%" y="105%" text-anchor="end">Trade ',
            last,
            "</text>",
        ),
        "</svg>",
    )


def _render_signal_marker(bar: Column, signal_type: str, y: Column) -> Column:
    tooltip = (
        f"{signal_type.capitalize()} signal on ",
        format_utc_date(bar.ts),
        ", IBS ",
        format_decimal(bar.ibs),
    )
    point = _render_marker_point(bar.bar_index, y, *tooltip)
    return F.when(
        bar[f"signal_{signal_type}"],
        _render_marker(signal_type, f"{signal_type}_signal", bar.bar_index, point),
    )


def _render_marker(
    css_class: Column | str, marker_type: Column | str, bar_index: Column, point: Column
) -> Column:
    return whole(
        '<path class="',
        css_class,
        '" data-mark="',
        marker_type,
        '" data-bar="',
        bar_index,
        '" ',
        point,
        "</path>",
    )


def _render_marker_point(x: Column, y: Column, *tooltip: Column | str) -> Column:
    """Render a marker's coordinates and its hover tooltip, which ends with the marker's value."""
    return whole('d="M', x, " ", -y, 'h0"><title>', *tooltip, "</title>")


def _path(css_class: Column | str, *path_data: Column | str) -> Column:
    """Render an SVG path, or null if a coordinate is missing. Prices are negated because the SVG y-axis points down."""
    return whole('<path class="', css_class, '" d="', *path_data, '"/>')
