"""Per-bar indicators and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.utc import in_date_range
from ebbline.operators.bars import BAR_KEY, latest_bars_by_symbol
from ebbline.operators.signals import (
    compute_export_signals,
    compute_rolling_lows,
    list_export_signals,
    build_signal_series,
    compute_bar_strength,
)
from ebbline.settings import ALL_DATES, DEFAULT_RULE, DateRange, Rule
from ebbline.sources.exports import rolling_low_csv, signals_csv, strength_csv
from ebbline.sources.folders import PathLike, checkpoint, get_output_folder
from ebbline.sources.tables import read_bars


def rolling_low_table(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
) -> DataFrame:
    """Compute the rolling low for each bar, and save it as the CSV table `rolling_low`."""
    table = rolling_low_csv(get_output_folder(spark, out_dir))
    table.replace(compute_rolling_lows(read_bars(spark, data_dir), rule))
    return table.read()


def ibs_indicator_table(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
) -> DataFrame:
    """Compute internal bar strength (IBS) with an entry or exit tag, and save it as the CSV table `bar_strength`."""
    table = strength_csv(get_output_folder(spark, out_dir))
    table.replace(
        compute_bar_strength(latest_bars_by_symbol(read_bars(spark, data_dir)), rule)
    )
    return table.read()


def signal_export(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """List all entry and exit signals with their bars, and save them in time order as the CSV table `signals`."""
    signals = checkpoint(
        list_export_signals(
            read_bars(spark, data_dir).filter(in_date_range("ts", dates)), rule
        )
    )
    signals_csv(get_output_folder(spark, out_dir)).replace(
        signals.orderBy(*BAR_KEY, "tag")
    )
    return signals


def signal_flags(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return each bar's index, indicators and signal flags. This is the base table for trading and research."""
    signals = build_signal_series(read_bars(spark, data_dir), rule, index="bar_index")
    return signals.rows.select(
        *BAR_KEY, "bar_index", "ibs", "min_last_days", "signal_entry", "signal_exit"
    )


def signal_counts(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count each symbol's bars and exported entry and exit signals."""
    flags = compute_export_signals(read_bars(spark, data_dir), rule)
    return flags.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count_if("signal_entry").alias("entry_signals"),
        F.count_if("signal_exit").alias("exit_signals"),
    )
