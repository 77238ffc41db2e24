"""Performance reports on saved trade records, as numeric metrics and formatted text."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.markup import escape_html, concat_markup
from ebbline.functions.utc import format_utc_date
from ebbline.operators.documents import render_html_page
from ebbline.operators.joins import look_up
from ebbline.operators.pages import TRADES_PER_PAGE, render_dashboard_bodies
from ebbline.operators.performance import (
    SUMMARY_METRICS,
    YEARLY_METRICS,
    compute_yearly_statistics,
    deduplicate_trades,
    select_equity_curve,
    summarize_performance,
    build_trade_series,
    with_drawdown,
)
from ebbline.operators.reports import (
    format_headline_metrics,
    format_trades,
    format_yearly_statistics,
)
from ebbline.operators.series import Series
from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.sources.tables import read_trade_records

log = logging.getLogger(__name__)


def build_equity_series(records: DataFrame, key: str) -> Series:
    """Number the trades per `key`, add equity and drawdown, and checkpoint the result for reuse across reports."""
    return with_drawdown(build_trade_series(records, key, index="trade_no")).transform(
        checkpoint
    )


def save_reports(equity: Series, out_dir: Folder) -> DataFrame:
    """Write the `summary`, `equity_curve`, `yearly_stats` and `trade_list` tables and return the summary.

    `equity` is the output of `build_equity_series`.
    """
    (key,) = equity.keys
    summary_table = SavedTable(out_dir / "summary")
    run_concurrently(
        out_dir.spark,
        lambda: summary_table.replace(
            summarize_performance(equity).select(key, *SUMMARY_METRICS)
        ),
        lambda: SavedTable(out_dir / "equity_curve").replace(
            select_equity_curve(equity)
        ),
        lambda: SavedTable(out_dir / "yearly_stats").replace(
            compute_yearly_statistics(equity.rows, key).select(
                key, "year", *YEARLY_METRICS
            )
        ),
        lambda: SavedTable(out_dir / "trade_list").replace(
            format_trades(equity.rows, key)
        ),
    )
    return summary_table.read()


def performance_summary(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Summarize each run: win rate, profit factor, drawdown and per-trade Sharpe and Sortino ratios.

    The summary is saved along with each run's equity curve, yearly statistics and trade list. If there
    are no trade records, a warning is logged and nothing is written.
    """
    records = read_trade_records(spark, data_dir)
    if records.isEmpty():
        log.warning(
            "the trade record in %s holds no trades; no report is written", data_dir
        )
        return summarize_performance(with_drawdown(build_trade_series(records))).select(
            "run_id", *SUMMARY_METRICS
        )
    return save_reports(
        build_equity_series(records, "run_id"), get_output_folder(spark, out_dir)
    )


def equity_curve(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute each run's cumulative PnL, running peak and drawdown after every trade."""
    return select_equity_curve(
        with_drawdown(
            build_trade_series(read_trade_records(spark, data_dir), index="trade_no")
        )
    )


def yearly_stats(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Aggregate each run's performance by UTC year of entry."""
    stats = compute_yearly_statistics(
        deduplicate_trades(read_trade_records(spark, data_dir)), "run_id"
    )
    return stats.select("run_id", "year", *YEARLY_METRICS)


def trade_list(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Format each trade for display in the report's trade list."""
    return format_trades(
        deduplicate_trades(read_trade_records(spark, data_dir)), "run_id"
    )


def yearly_report(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Format each run's yearly performance table for display."""
    return format_yearly_statistics(
        compute_yearly_statistics(
            deduplicate_trades(read_trade_records(spark, data_dir)), "run_id"
        ),
        "run_id",
    )


def headline_report(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Format the headline, breakdown and risk metrics for each run's dashboard."""
    return format_headline_metrics(
        summarize_performance(
            with_drawdown(build_trade_series(read_trade_records(spark, data_dir)))
        ),
        "run_id",
    )


def dashboard_pages(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    trades_per_page: int = TRADES_PER_PAGE
) -> DataFrame:
    """Render each run's report as paginated HTML and write it to the `dashboard_pages` table.

    Every page shows the run's symbol and date range, plus that page's slice of the equity curve and
    trade list. Page 0 also shows the summary metrics and the yearly table.
    """
    equity = build_equity_series(read_trade_records(spark, data_dir), "run_id")
    date_range = concat_markup(
        format_utc_date(F.min("entry_date")),
        " to ",
        format_utc_date(F.max("exit_date")),
    )
    run_labels = equity.rows.groupBy("run_id").agg(
        concat_markup(F.min(escape_html("symbol")), ", ", date_range).alias("about")
    )
    html = render_html_page(
        concat_markup(
            "Run ", F.col("run_id"), ": ", F.col("about"), ", page ", F.col("page") + 1
        ),
        F.col("body"),
    )
    table = SavedTable(get_output_folder(spark, out_dir) / "dashboard_pages")
    table.replace(
        look_up(
            render_dashboard_bodies(equity, trades_per_page), run_labels, ["run_id"]
        ).select("run_id", "page", html)
    )
    return table.read()
