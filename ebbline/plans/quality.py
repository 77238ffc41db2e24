"""Data quality checks for bars, signals and trade records."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.strength import (
    export_ibs,
    indicator_ibs,
    classify_ibs,
    trading_ibs,
)
from ebbline.functions.utc import add_utc_days, utc_date, utc_midnight
from ebbline.operators.bars import (
    BAR_KEY,
    SPLIT_RATIO_SQL,
    build_bar_series,
    latest_bars,
    ohlc_aggregates,
    rolling_low,
)
from ebbline.operators.joins import look_up
from ebbline.operators.series import count, highest, latest, total
from ebbline.operators.signals import (
    build_signal_columns,
    build_signal_series,
    explode_signals,
)
from ebbline.operators.ticks import build_session_bars, with_session_date
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.folders import PathLike, checkpoint
from ebbline.sources.tables import (
    PRICE_COLUMNS,
    TRADE_AMOUNT_COLUMNS,
    read_bars,
    read_instruments,
    read_table,
    read_trade_records,
)

# Prevents floating-point error from flagging a move of exactly the allowed factor as a jump.
_LOG_TOLERANCE = 1e-9

BAR_QUALITY_CHECKS = {
    "missing_price": " OR ".join(f"{column} IS NULL" for column in PRICE_COLUMNS),
    "flat": "high = low",
    "inverted": "high < low",
    "outside_range": "high >= low AND (greatest(open, close) > high OR least(open, close) < low)",
    "non_positive": "least(open, high, low, close) <= 0",
}

# The tolerances allow for prices and PnL being rounded to the cent independently.
TRADE_QUALITY_CHECKS = {
    "repeated": "copies > 1",
    "missing_amount": " OR ".join(
        f"{column} IS NULL" for column in TRADE_AMOUNT_COLUMNS
    ),
    "bad_order": "exit_date <= entry_date OR exit_index <= entry_index",
    "points_mismatch": "abs(pnl_points - (exit_price - entry_price)) > 0.015D",
    "dollars_mismatch": "abs(pnl_dollars - pnl_points * point_value) > 0.006D * (point_value + 1)",
    "bad_result": "CASE result WHEN 'win' THEN pnl_points < 0 WHEN 'loss' THEN pnl_points > 0 ELSE true END",
}


def _matching_names_sql(conditions: Mapping[str, str]) -> str:
    """Build comma-separated SQL expressions that return each condition's name if it is true, and null otherwise."""
    return ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )


def series_preview(
    spark: SparkSession, data_dir: PathLike, *, rows: int = 5
) -> DataFrame:
    """Return each symbol's first and last bars with its bar count, to spot-check a load."""
    series = build_bar_series(read_bars(spark, data_dir), index="bar_index").overall(
        bars=count()
    )
    conditions = {"head": f"bar_index < {rows}", "tail": f"bar_index >= bars - {rows}"}
    return (
        series.rows.filter(" OR ".join(conditions.values()))
        .selectExpr(
            "symbol",
            f"explode(array({_matching_names_sql(conditions)})) AS side",
            "bar_index",
            "ts",
            *PRICE_COLUMNS,
            "bars",
        )
        .filter("side IS NOT NULL")
    )


def bar_quality_audit(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count each symbol's raw rows, exact duplicates, superseded versions, distinct bars and failures per check."""
    versions = (
        read_bars(spark, data_dir)
        .groupBy(*BAR_KEY, "fetched_at", *PRICE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    bars = versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("fetches"),
        *(F.max_by(column, "fetched_at").alias(column) for column in PRICE_COLUMNS),
    )
    return bars.groupBy("symbol").agg(
        F.expr("sum(copies) AS raw_rows"),
        F.expr("sum(copies - fetches) AS repeats"),
        F.expr("sum(fetches - 1) AS superseded"),
        F.expr("count(*) AS bars"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        *(
            F.expr(f"count_if({condition}) AS {check_name}")
            for check_name, condition in BAR_QUALITY_CHECKS.items()
        ),
    )


def price_jumps(
    spark: SparkSession, data_dir: PathLike, *, factor: float = 1.25
) -> DataFrame:
    """Find closes that moved by more than `factor` after adjusting for recorded splits.

    Each close is compared with the nearest positive close on either side. A 'spike' reverts at the
    next close and is probably a bad print; the reversal itself is not reported. A 'step' persists
    and indicates a crash or a split that the provider missed. A jump with no subsequent close is
    'unconfirmed'. Any of these can produce a false low or a false profit.
    """

    def exceeds_threshold(left: str, right: str) -> Column:
        return F.expr(
            f"abs({left}.level - {right}.level) > {math.log(factor) + _LOG_TOLERANCE}D"
        )

    closes = (
        build_bar_series(
            read_bars(spark, data_dir, "stock_splits").drop("open", "high", "low")
        )
        .running(splits=total(f"ln({SPLIT_RATIO_SQL})"))
        .with_columns(
            own=F.expr(
                "if(close > 0, struct(close, ln(close) + splits AS level), NULL)"
            )
        )
        .before(earlier=latest("own"))
        .upcoming(later=F.col("own"))
        .with_columns(
            jumps=exceeds_threshold("own", "earlier"),
            returns=~exceeds_threshold("later", "earlier"),
        )
    )
    # In a run of consecutive reverting jumps, every second jump is the reversal of a spike.
    with_swing_counts = closes.before(swings=count("jumps AND returns")).before(
        settled_swings=highest(
            "if(own IS NOT NULL AND (jumps AND returns) IS NOT TRUE, swings, NULL)"
        )
    )
    return with_swing_counts.rows.filter(
        "jumps AND (swings - zeroifnull(settled_swings)) % 2 = 0"
    ).selectExpr(
        *BAR_KEY,
        "CASE WHEN returns THEN 'spike' WHEN NOT returns THEN 'step' ELSE 'unconfirmed' END AS kind",
        "earlier.close AS previous_close",
        "close",
        "later.close AS next_close",
    )


def _weekdays_before_sql(date_expr: str) -> str:
    """Build SQL that counts the weekdays from a fixed Monday up to but excluding `date_expr`."""
    elapsed_days = f"datediff({date_expr}, DATE'0001-01-01')"
    return f"({elapsed_days} DIV 7 * 5 + least({elapsed_days} % 7, 5))"


def missing_sessions(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find trading days without bars, which silently extend the rolling window and delay fills.

    Returns one row per gap between dates with bars, counting the weekdays on which the symbol's exchange
    was open. Window partitions and arrays hold distinct dates, so their size is bounded by the date range.
    """
    dates = read_table(spark, data_dir, "price_bars", *BAR_KEY).select(
        "symbol", utc_date("ts").alias("next_date")
    )
    gaps = (
        dates.distinct()
        .withColumn(
            "previous_date",
            F.lag("next_date").over(Window.partitionBy("symbol").orderBy("next_date")),
        )
        .selectExpr(
            "*",
            f"{_weekdays_before_sql('next_date')} - {_weekdays_before_sql('previous_date + 1')} AS weekdays",
        )
        .filter("weekdays > 0")
    )
    exchange_holidays = (
        read_table(spark, data_dir, "market_holidays")
        .filter("weekday(holiday_date) < 5")
        .groupBy("exchange")
        .agg(F.collect_set(F.unix_date("holiday_date")).alias("holidays"))
    )
    gaps_with_exchange = look_up(
        gaps,
        read_table(spark, data_dir, "instruments", "symbol", "exchange"),
        ["symbol"],
    )
    holiday_count_sql = "array_size(array_intersect(holidays, sequence(unix_date(previous_date) + 1, unix_date(next_date) - 1)))"
    return (
        look_up(gaps_with_exchange, exchange_holidays, ["exchange"])
        .selectExpr(
            "symbol",
            "previous_date",
            "next_date",
            f"weekdays - coalesce({holiday_count_sql}, 0) AS missing",
        )
        .filter("missing > 0")
    )


def tick_bar_reconciliation(
    spark: SparkSession, data_dir: PathLike, *, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile provider bars with bars rebuilt from ticks, for each local date in the ticks' date range.

    Args:
        tolerance: Maximum allowed price difference, relative to the tick-derived price.
    """
    instruments = read_instruments(spark, data_dir)
    tick_bars = checkpoint(
        build_session_bars(read_table(spark, data_dir, "ticks"), instruments)
    )
    date_ranges = tick_bars.groupBy("symbol").agg(
        F.min("session_date").alias("first"), F.max("session_date").alias("last")
    )
    # Local and UTC dates differ by at most one day, so most bars can be filtered out before the shuffle.
    in_padded_range = F.col("ts").between(
        add_utc_days(utc_midnight("first"), -1), add_utc_days(utc_midnight("last"), 2)
    )
    candidate_bars = look_up(
        read_bars(spark, data_dir), date_ranges, ["symbol"], "inner"
    ).filter(in_padded_range)
    provider_bars = (
        with_session_date(latest_bars(candidate_bars), instruments)
        .filter("session_date BETWEEN first AND last")
        .groupBy("symbol", "session_date")
        .agg(*ohlc_aggregates())
    )
    join_keys = ["symbol", "session_date"]
    prices = F.struct(*PRICE_COLUMNS)
    mismatch_checks = {
        name: f"coalesce(abs(bar.{name} - tick.{name}) > {tolerance}D * tick.{name}, true)"
        for name in PRICE_COLUMNS
    }
    return (
        tick_bars.select(*join_keys, prices.alias("tick"))
        .join(provider_bars.select(*join_keys, prices.alias("bar")), join_keys, "full")
        .selectExpr(
            "*",
            f"if(bar IS NULL OR tick IS NULL, '', concat_ws(',', {_matching_names_sql(mismatch_checks)})) AS differing",
        )
        .selectExpr(
            *join_keys,
            """CASE WHEN bar IS NULL THEN 'no_bars' WHEN tick IS NULL THEN 'no_ticks'
                    WHEN differing != '' THEN 'mismatch' ELSE 'match' END AS status""",
            "differing",
            "tick.close AS tick_close",
            "bar.close AS bar_close",
        )
    )


def suspect_signals(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """List trading signals derived from invalid bars, and how the indicator table and the export treat them."""
    cause = F.expr(
        """CASE WHEN high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
                WHEN high = low THEN 'flat_bar'
                WHEN high < low THEN 'inverted_range'
                WHEN close NOT BETWEEN low AND high THEN 'close_outside' END"""
    )
    signals = explode_signals(
        build_signal_series(read_bars(spark, data_dir), rule).rows
    )
    return signals.select(
        *BAR_KEY,
        "tag",
        cause.alias("cause"),
        "ibs",
        classify_ibs(indicator_ibs(), rule).alias("indicator_tag"),
        export_ibs().isNotNull().alias("exported"),
    ).filter("cause IS NOT NULL")


def signal_revisions(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find signals that differ between the first and the latest fetched versions of the bars.

    `own_change` is false when the signal changed only because earlier lows were corrected.
    """
    versions = read_bars(spark, data_dir).withColumn("ibs", trading_ibs())
    version_aggs = {"first": "min_by", "final": "max_by"}
    first_and_final = versions.groupBy(*BAR_KEY).agg(
        *(
            F.expr(f"{agg_func}({column}, fetched_at) AS {version}_{column}")
            for version, agg_func in version_aggs.items()
            for column in ("high", "low", "close", "ibs")
        )
    )
    rolling_lows = {
        f"{version}_floor": rolling_low(rule.min_last_days, f"{version}_low")
        for version in version_aggs
    }

    def classify_signal(version: str) -> Column:
        flags = build_signal_columns(
            F.col(f"{version}_ibs"), rule, f"{version}_low", f"{version}_floor"
        )
        label = (
            F.when(flags["signal_entry"], "entry")
            .when(flags["signal_exit"], "exit")
            .otherwise("none")
        )
        return label.alias(f"{version}_signal")

    bar_changed = F.expr(
        "NOT (first_high <=> final_high AND first_low <=> final_low AND first_close <=> final_close)"
    )
    return (
        build_bar_series(first_and_final, sized_by=versions, **rolling_lows)
        .rows.select(
            *BAR_KEY,
            *map(classify_signal, version_aggs),
            "first_ibs",
            "final_ibs",
            bar_changed.alias("own_change"),
        )
        .filter("first_signal != final_signal")
    )


def trade_record_audit(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find duplicate, incomplete and inconsistent trades in saved records, with one row per failed check."""
    records = read_trade_records(spark, data_dir)
    trades = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    return (
        look_up(
            trades,
            read_table(spark, data_dir, "instruments", "symbol", "point_value"),
            ["symbol"],
        )
        .selectExpr(
            "run_id",
            "entry_index",
            f"explode(array({_matching_names_sql(TRADE_QUALITY_CHECKS)})) AS problem",
            "symbol",
        )
        .filter("problem IS NOT NULL")
    )
