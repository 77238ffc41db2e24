"""Render page bodies as complete HTML documents and link them into a static report site."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.markup import (
    escape_html,
    concat_ordered,
    concat_markup,
    html_link,
    whole,
)
from ebbline.operators.joins import look_up
from ebbline.settings import DateRange
from ebbline.sources.folders import checkpoint
from ebbline.sources.site import START_PAGE

_PAGE_CSS = (
    "body{font-family:sans-serif;margin:2em}a{margin-right:1em}table{border-collapse:collapse;margin:1em 0}"
    "td,th{padding:.3em .8em;border-bottom:1px solid #ddd;text-align:right}"
    ".profit td:last-child{color:#087443}.loss td:last-child{color:#b42318}"
    ".chart{width:100%;height:28em;margin-bottom:5em;border:1px solid #ddd;overflow:visible}"
    "polyline{fill:none;stroke:#175cd3;stroke-width:2;vector-effect:non-scaling-stroke}"
    "path{stroke:currentColor;fill:currentColor;stroke-linecap:round;vector-effect:non-scaling-stroke}"
    "text{fill:currentColor;font-size:11px}.axis{writing-mode:vertical-rl}"
    "svg .up,svg .entry,svg .win{color:#087443}svg .down,svg .exit,svg .loss{color:#b42318}"
    ".floor,.bought{color:#175cd3}.entry,.exit{stroke-width:6}.bought,.sold{stroke-width:8;stroke-linecap:square}"
    ".equity{color:#175cd3;stroke-width:6}.zero{color:#999}[data-mark]:hover{stroke-width:12}text{pointer-events:none}"
)
_SYMBOLS_PER_PAGE = 500

# Opening-tag patterns for the elements counted by `summarize_page_contents`.
_ITEM_PATTERNS = {
    "candles": '<g class="candle">',
    "low_points": '<path class="floor"',
    "signals": '<path class="(entry|exit)"',
    "axis_labels": '<text class="axis"',
    "trades": "<tr data-trade_no=",
}
_MARK_PATTERN = '<path [^>]*data-mark="([a-z_]+)" data-bar="([0-9-]+)"[^>]*><title>[^<]* ([^< ]+)</title>'
_KEY_METRICS = ("win_rate", "total_pnl", "max_drawdown")


def render_html_page(title: Column, *body: Column | str) -> Column:
    """Render a self-contained HTML page."""
    head = (
        '<!DOCTYPE html><meta charset="utf-8"><title>',
        title,
        f"</title><style>{_PAGE_CSS}</style>",
    )
    return concat_markup(*head, "<h1>", title, "</h1>", *body).alias("html")


def build_report_site(
    charts: DataFrame, dashboards: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the `path` and `html` of each symbol's cross-linked chart and dashboard pages, plus the symbol index."""
    pages_by_kind = {"chart": charts, "dashboard": dashboards}
    bodies = checkpoint(
        DataFrame.union(
            *(
                pages.withColumn("kind", F.lit(kind))
                for kind, pages in pages_by_kind.items()
            )
        )
    )
    last_pages = (
        F.max(F.when(F.col("kind") == kind, F.col("page"))).alias(kind)
        for kind in pages_by_kind
    )
    symbols = checkpoint(bodies.groupBy("symbol").agg(*last_pages))

    kind = F.col("kind")
    page = F.col("page")
    last_page = F.expr("if(kind = 'chart', chart, dashboard)")
    links = (
        html_link(f"../{START_PAGE}", "All symbols"),
        *(
            F.when(
                F.col(target).isNotNull(),
                html_link(_page_file_name(target, 0), target.capitalize()),
            )
            for target in pages_by_kind
        ),
        F.when(page > 0, html_link(_page_file_name(kind, page - 1), "Previous")),
        F.when(page < last_page, html_link(_page_file_name(kind, page + 1), "Next")),
    )
    period = f"{date_range.start} to {date_range.end}"
    title = concat_markup(
        escape_html("symbol"),
        " ",
        kind,
        f", {period}, page ",
        page + 1,
        " of ",
        last_page + 1,
    )
    navigation = ('<nav data-symbol="', F.url_encode("symbol"), '">', *links, "</nav>")
    pages = look_up(bodies, symbols, ["symbol"]).select(
        _location(kind, page).alias("path"),
        render_html_page(title, *navigation, F.col("body")),
    )
    return pages.union(_build_index_pages(symbols, period))


def summarize_page_contents(files: DataFrame) -> DataFrame:
    """Return each symbol's first-page paths, element counts and key metrics from `build_report_site` output."""

    def extract_first(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))

    def count_matches(name: str, pattern: str, text: Column | str = "html") -> Column:
        return F.zeroifnull(F.sum(F.regexp_count(text, F.lit(pattern)))).alias(name)

    return (
        _filter_symbol_pages(files)
        .groupBy("symbol")
        .agg(
            *(
                F.max(
                    F.when(F.col("path").endswith(f"-{kind}-1.html"), F.col("path"))
                ).alias(f"{kind}_path")
                for kind in ("chart", "dashboard")
            ),
            *(count_matches(name, pattern) for name, pattern in _ITEM_PATTERNS.items()),
            count_matches(
                "equity_points", ",", extract_first('<polyline points="([^"]*)"')
            ),
            count_matches("years", "<tr data-year="),
            *(
                F.max(extract_first(f'<td id="{name}">([^<]*)')).alias(name)
                for name in _KEY_METRICS
            ),
        )
    )


def extract_page_marks(files: DataFrame) -> DataFrame:
    """Extract each distinct chart `mark` and its tooltip `value` from `build_report_site` output.

    `axis_low` and `axis_high` are the labels at the ends of the equity axis, on pages that have one.
    """

    def parse_number(text: Column) -> Column:
        return F.nanvl(F.translate(text, "$,", "").try_cast("double"), F.lit(None))

    axis_bounds = {
        f"axis_{bound}": parse_number(
            F.regexp_extract("html", f'<text data-scale="{bound}"[^>]*>([^<]*)', 1)
        )
        for bound in ("low", "high")
    }
    pages = _filter_symbol_pages(files).withColumns(axis_bounds)
    marks = pages.select(
        "symbol",
        *axis_bounds,
        F.explode(F.regexp_extract_all("html", F.lit(_MARK_PATTERN), 0)).alias(
            "element"
        ),
    )
    kind, bar_index, value = (
        F.regexp_extract("element", _MARK_PATTERN, group) for group in (1, 2, 3)
    )
    fields = (
        kind.alias("mark"),
        bar_index.cast("long").alias("bar_index"),
        parse_number(value).alias("value"),
    )
    return marks.select("symbol", *fields, *axis_bounds).distinct()


def _filter_symbol_pages(files: DataFrame) -> DataFrame:
    symbol = F.url_decode(F.regexp_extract("html", '<nav data-symbol="([^"]*)"', 1))
    return files.filter(F.col("html").contains("<nav data-symbol=")).withColumn(
        "symbol", symbol
    )


def _page_file_name(kind: Column | str, page: Column | int) -> Column:
    """Build a page's file name. The hash avoids collisions between symbols that differ only in case or punctuation."""
    slug = F.regexp_replace(F.substring("symbol", 1, 24), "[^A-Za-z0-9]", "")
    return whole(
        F.substring(F.sha2("symbol", 256), 1, 20),
        "-",
        slug,
        "-",
        kind,
        "-",
        page + 1,
        ".html",
    )


def _location(kind: Column | str, page: Column | int) -> Column:
    return whole(
        F.substring(F.sha2("symbol", 256), 1, 1), "/", _page_file_name(kind, page)
    )


def _build_index_pages(symbols: DataFrame, period: str) -> DataFrame:
    """Build the sorted, paginated symbol index. The start page is generated even if there are no symbols."""
    n_pages = max(1, math.ceil(symbols.count() / _SYMBOLS_PER_PAGE))
    page = F.col("page")

    def get_index_path(page_index: Column) -> Column:
        numbered_path = F.when(
            page_index.between(1, n_pages - 1), whole("index-", page_index + 1, ".html")
        )
        return F.when(page_index == 0, START_PAGE).otherwise(numbered_path)

    dashboard_link = F.when(
        F.col("dashboard").isNotNull(),
        html_link(_location("dashboard", 0), "dashboard"),
    )
    list_item = concat_markup(
        "<li>",
        html_link(_location("chart", 0), escape_html("symbol")),
        dashboard_link,
        "</li>",
    )
    paginated = symbols.repartitionByRange(n_pages, "symbol").withColumn(
        "page", F.spark_partition_id()
    )
    items_by_page = paginated.groupBy("page").agg(
        concat_ordered("symbol", list_item).alias("items")
    )
    body = (
        html_link(get_index_path(page - 1), "Previous"),
        html_link(get_index_path(page + 1), "Next"),
        "<ul>",
        F.col("items"),
        "</ul>",
    )
    pages = (
        symbols.sparkSession.range(n_pages)
        .toDF("page")
        .join(items_by_page, "page", "left")
    )
    return pages.select(
        get_index_path(page).alias("path"),
        render_html_page(F.lit(f"Reports, {period}"), *body),
    )
