"""Incremental refresh of persisted tables after bars are inserted, updated or deleted.

Each job does an initial load from the stored bars if its table does not exist in `out_dir`, then
rewrites only the partitions affected by the updates. The jobs are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.bars import BAR_KEY, apply_updates
from ebbline.operators.changes import differences
from ebbline.operators.joins import look_up
from ebbline.operators.signals import INDICATORS, build_signal_series
from ebbline.operators.trades import backtest
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.folders import PathLike, checkpoint, get_output_folder
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.saved import run_concurrently
from ebbline.sources.stores import BarStore
from ebbline.sources.tables import (
    EXTRA_BAR_COLUMNS,
    PRICE_COLUMNS,
    read_bar_updates,
    read_bars,
    read_instruments,
)

_TRADE_VALUE_COLUMNS = (
    "entry_price",
    "exit_date",
    "exit_price",
    "pnl_points",
    "pnl_dollars",
    "result",
)


class _BarUpdate:
    """The stored bars, plus the updated bar history of the affected symbols only."""

    def __init__(self, spark: SparkSession, data_dir: PathLike) -> None:
        updates = read_bar_updates(spark, data_dir)
        self.stored = read_bars(spark, data_dir)
        self.symbols = checkpoint(updates.select("symbol").distinct())
        self.bars = apply_updates(self.touched(self.stored), updates)
        self.sized_by = self.stored.select("symbol").union(updates.select("symbol"))

    def touched(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the symbols that have updates."""
        return look_up(df, self.symbols, ["symbol"], "left_semi")


def merge_bar_updates(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Merge bar inserts, updates and deletes into the `stored_bars` table and return its bars.

    The most recently fetched version replaces the entire row. On a tie, the update takes precedence.
    """
    store = BarStore(get_output_folder(spark, out_dir))
    store.start_from(read_bars(spark, data_dir, *EXTRA_BAR_COLUMNS))
    store.merge(read_bar_updates(spark, data_dir))
    return store.bars().select(
        *BAR_KEY, *PRICE_COLUMNS, "volume", "fetched_at", "origin"
    )


def refresh_indicators(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Refresh the `indicators` table after bar updates and return the changed rows.

    A changed bar can also affect the rolling low, and therefore the signals, of subsequent bars.
    """

    def compute_indicators(
        bars: DataFrame, sized_by: DataFrame | None = None
    ) -> DataFrame:
        return build_signal_series(bars, rule, sized_by=sized_by).rows.select(
            *BAR_KEY, *INDICATORS
        )

    update = _BarUpdate(spark, data_dir)
    table = KeyedTable(
        get_output_folder(spark, out_dir) / "indicators", *BAR_KEY, time="ts"
    )
    if not table.exists():
        table.replace(compute_indicators(update.stored))
    diff = differences(
        update.touched(table.read()),
        compute_indicators(update.bars, update.sized_by),
        BAR_KEY,
        INDICATORS,
    )
    changes = checkpoint(diff.select(*BAR_KEY, "change", "new.*"))
    table.upsert(
        changes.filter("change != 'delete'").drop("change"),
        cleared=changes.filter("change = 'delete'"),
    )
    return changes


def refresh_trades(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Refresh the `trades` table after bar updates and return the inserted, deleted and updated trades.

    Trades are keyed by symbol and entry time, so a shifted bar index alone does not count as a change.
    """
    update = _BarUpdate(spark, data_dir)
    instruments = read_instruments(spark, data_dir)
    table = KeyedTable(get_output_folder(spark, out_dir) / "trades", "symbol")

    def load_or_initialize_trades() -> DataFrame:
        if not table.exists():
            table.replace(backtest(update.stored, instruments, rule).trades)
        return update.touched(table.read())

    old_trades, new_trades = run_concurrently(
        spark,
        load_or_initialize_trades,
        lambda: checkpoint(
            backtest(update.bars, instruments, rule, sized_by=update.sized_by).trades
        ),
    )
    table.upsert(new_trades, cleared=update.symbols)
    return differences(
        old_trades, new_trades, ["symbol", "entry_date"], _TRADE_VALUE_COLUMNS
    ).selectExpr(
        "symbol",
        "entry_date",
        "change",
        "old.exit_date AS old_exit_date",
        "new.exit_date AS new_exit_date",
        "old.pnl_dollars AS old_pnl",
        "new.pnl_dollars AS new_pnl",
    )
