"""Resampled, adjusted and point-in-time views of the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.bars import (
    adjust_for_corporate_actions,
    latest_bars_by_symbol,
    resample,
    build_revision_history,
)
from ebbline.sources.folders import PathLike, get_output_folder
from ebbline.sources.saved import SavedTable
from ebbline.sources.tables import read_bars


def coarser_bars(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Resample bars to UTC days, weeks and months. Invalid prices are not corrected."""
    return resample(latest_bars_by_symbol(read_bars(spark, data_dir, "volume")))


def adjusted_bars(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Back-adjust prices for splits and dividends to avoid spurious lows and losses.

    The result is saved as `adjusted_bars`.
    """
    table = SavedTable(get_output_folder(spark, out_dir) / "adjusted_bars")
    table.replace(
        adjust_for_corporate_actions(
            read_bars(spark, data_dir, "dividends", "stock_splits")
        )
    )
    return table.read()


def bar_revision_history(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Build a point-in-time history (SCD Type 2) of every bar, so a backtest can use prices as of any date.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the
    current version. The result is saved as `bar_history`.
    """
    table = SavedTable(get_output_folder(spark, out_dir) / "bar_history")
    table.replace(build_revision_history(read_bars(spark, data_dir)))
    return table.read()
