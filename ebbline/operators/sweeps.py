"""Backtesting many parameter sets or date ranges with a single shuffle of the bars."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.strength import trading_ibs
from ebbline.operators.bars import build_bar_series, rolling_low
from ebbline.operators.joins import look_up
from ebbline.operators.ranges import join_rows_in_ranges
from ebbline.operators.signals import next_bar_columns
from ebbline.operators.trades import (
    ENTRY_FILL_COLUMNS,
    Backtest,
    closed_trades,
    exit_fill_columns,
    apply_position_cap,
)
from ebbline.settings import Rule
from ebbline.sources.tables import TRADE_COLUMNS, get_schema_ddl


def rules_to_parameter_sets(
    spark: SparkSession, rules: Mapping[int | None, Rule]
) -> DataFrame:
    """Convert one or more rules, keyed by `set_id`, to a DataFrame with the parameter_sets schema."""
    rows = [{"set_id": set_id, **asdict(rule)} for set_id, rule in rules.items()]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), get_schema_ddl("parameter_sets")
    )


class _SweepEntries:
    """The bar `series` and, in `rows`, each parameter set's entries with their exits, before the position cap.

    Each distinct window length and exit threshold is computed once, however many sets share it.
    Only bars at a rolling low are joined to the sets, with the window length as the join key. A set
    whose window length or cap is below 1 never trades.
    """

    def __init__(self, bars: DataFrame, parameter_sets: DataFrame) -> None:
        parameter_sets = parameter_sets.filter(
            "min_last_days > 0 AND max_open_positions > 0"
        )
        window_lengths, exit_thresholds, max_entry_threshold, self._widest_cap = (
            parameter_sets.selectExpr(
                "sort_array(collect_set(min_last_days))",
                "sort_array(collect_set(exit_threshold))",
                "max(entry_threshold)",
                "coalesce(max(max_open_positions), 1)",
            ).first()
        )
        window_lengths, exit_thresholds = window_lengths or [1], exit_thresholds or [
            1.0
        ]
        rolling_lows = {
            f"floor_{length}": rolling_low(length) for length in window_lengths
        }
        self.series = build_bar_series(
            bars, index="bar_index", **next_bar_columns(), **rolling_lows
        ).with_columns(ibs=trading_ibs())
        exit_columns = {}
        for i, threshold in enumerate(exit_thresholds):
            exit_columns |= exit_fill_columns(F.col("ibs") > threshold, f"_{i}")

        def select_by_exit_threshold(column: str) -> Column:
            cases = (
                f"WHEN double('{threshold}') THEN {column}_{i}"
                for i, threshold in enumerate(exit_thresholds)
            )
            return F.expr(f"CASE exit_threshold {' '.join(cases)} END")

        stack_args = ", ".join(f"{length}, floor_{length}" for length in window_lengths)
        candidate_bars = (
            self.series.upcoming(**exit_columns)
            .rows.filter(
                F.expr(f"low <= floor_{window_lengths[0]} AND next_ts IS NOT NULL")
                & (F.col("ibs") < max_entry_threshold)
            )
            .selectExpr(
                "*",
                f"stack({len(window_lengths)}, {stack_args}) AS (min_last_days, floor)",
            )
            .filter("low <= floor")
        )
        self.rows = (
            look_up(candidate_bars, parameter_sets, ["min_last_days"], "inner")
            .filter("ibs < entry_threshold")
            .withColumns(
                {
                    name: select_by_exit_threshold(name)
                    for name in ("sale", "exit_index")
                }
            )
            .selectExpr(
                "symbol",
                "set_id",
                *ENTRY_FILL_COLUMNS,
                "sale.*",
                "exit_index",
                "min_last_days",
                "max_open_positions",
            )
        )

    def within_own_cap(self, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run `apply_position_cap` on a subset of `rows`, using the cap of each entry's parameter set."""
        return apply_position_cap(entries, keys, self._widest_cap).filter(
            "slot <= max_open_positions"
        )


def run_parameter_sweep(
    bars: DataFrame, instruments: DataFrame, parameter_sets: DataFrame
) -> Backtest:
    """Backtest every parameter set on every symbol. The trades are keyed by symbol and `set_id`."""
    keys = ("symbol", "set_id")
    entries = _SweepEntries(bars, parameter_sets)
    trades = closed_trades(entries.within_own_cap(entries.rows, keys), instruments)
    return Backtest(entries.series, trades.select(*keys, *TRADE_COLUMNS), keys)


def compute_positions_in_ranges(
    bars: DataFrame, ranges: DataFrame, parameter_sets: DataFrame
) -> DataFrame:
    """Compute closed positions for each `config_id` from `with_bar_index_ranges`, as if only its bars existed.

    Bars are not duplicated per range. Each range reuses the signals of the full history, excluding those whose
    rolling-low window begins before its start and those that exit after its end. Only entry signals are
    joined to the ranges, and the position cap is applied afterwards.
    """
    join_keys = ["symbol", "set_id"]
    entries = _SweepEntries(bars, parameter_sets)
    matched_entries = look_up(
        entries.rows, ranges.select(*join_keys), join_keys, "left_semi"
    )
    entries_in_range = (
        join_rows_in_ranges(matched_entries, "entry_date", ranges, join_keys)
        .withColumns(
            {
                name: F.col(name) - F.col("first_index")
                for name in ("entry_index", "exit_index")
            }
        )
        .filter("entry_index >= min_last_days AND exit_date < end")
    )
    return entries.within_own_cap(entries_in_range, ["config_id"])
