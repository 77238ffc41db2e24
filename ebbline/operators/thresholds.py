"""Grid search over entry and exit thresholds in a single pass over the bars.

A point (e, x) with 1 <= e < x < GRID_STEPS represents the thresholds e / GRID_STEPS and
x / GRID_STEPS. For a given x, the exit and PnL of a bar at its rolling low are independent of e.
Its entry is filled from the first e whose threshold exceeds its IBS up to, but excluding, the first
e at which earlier entries in its cycle reach the position cap. Each bar therefore contributes its
PnL to one interval of e, which avoids running a backtest per point.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.money import total_cents
from ebbline.operators.instruments import with_instrument
from ebbline.operators.signals import build_tradable_series
from ebbline.operators.trades import (
    ENTRY_FILL_COLUMNS,
    exit_fill_columns,
    settle_positions,
    apply_position_cap,
)
from ebbline.settings import Rule

GRID_STEPS = 20

GridPoint = tuple[int, int]


def nearest_grid_point(rule: Rule) -> GridPoint:
    """Return the grid point nearest to a rule's thresholds."""
    exit_step = min(max(round(rule.exit_threshold * GRID_STEPS), 2), GRID_STEPS - 1)
    return (
        min(max(round(rule.entry_threshold * GRID_STEPS), 1), exit_step - 1),
        exit_step,
    )


def compute_grid_scores(
    bars: DataFrame, instruments: DataFrame, rule: Rule
) -> DataFrame:
    """Compute `trades` and `total_cents` per asset class and grid point (`entry_step`, `exit_step`) with trades."""
    series = build_tradable_series(bars, rule)
    exit_steps = range(2, GRID_STEPS)
    exit_fills = {}
    for step in exit_steps:
        exit_fills |= exit_fill_columns(F.col("ibs") > step / GRID_STEPS, f"_{step}")
    entry_cases = " ".join(
        f"WHEN ibs < {step / GRID_STEPS}D THEN {step}"
        for step in range(1, GRID_STEPS - 1)
    )
    stack_args = ", ".join(f"{step}, sale_{step}" for step in exit_steps)
    rolling_low_bars = series.upcoming(**exit_fills).rows.filter("low <= min_last_days")
    entries = (
        rolling_low_bars.selectExpr("*", f"CASE {entry_cases} END AS weak_from")
        .selectExpr(
            "symbol",
            *ENTRY_FILL_COLUMNS,
            "weak_from",
            f"stack({len(exit_steps)}, {stack_args}) AS (exit_step, sale)",
        )
        .filter("weak_from < exit_step AND sale IS NOT NULL")
        .select("*", "sale.*")
        .drop("sale")
    )
    filled_entries = _with_capped_from(entries, rule.max_open_positions).filter(
        "weak_from < capped_from"
    )
    return (
        settle_positions(
            with_instrument(filled_entries, instruments, "point_value", "asset_class")
        )
        .groupBy("asset_class", "exit_step", "weak_from", "capped_from")
        .agg(
            F.count("*").alias("trades"),
            total_cents("pnl_dollars").alias("total_cents"),
        )
        .withColumn(
            "entry_step", F.expr("explode(sequence(weak_from, capped_from - 1))")
        )
        .groupBy("asset_class", "entry_step", "exit_step")
        .agg(F.sum("trades").alias("trades"), F.sum("total_cents").alias("total_cents"))
    )


def _with_capped_from(entries: DataFrame, cap: int) -> DataFrame:
    """Add `capped_from`: the cap-th smallest `weak_from` among earlier entries in the cycle, at most `exit_step`.

    Only the first `cap` entries per `weak_from` can affect the result, which bounds the collected list's size.
    """
    cycle_window = Window.partitionBy("symbol", "exit_step", "exit_date").orderBy(
        "entry_date"
    )
    prior_steps = F.collect_list("weak_from").over(
        cycle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = apply_position_cap(entries, ["symbol", "exit_step", "weak_from"], cap)
    return candidates.withColumn(
        "capped_from", F.least(F.get(F.sort_array(prior_steps), cap - 1), "exit_step")
    )


def densify_grid(scores: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Expand `compute_grid_scores` output to every grid point for the given asset classes, filling gaps with zeros."""
    points = asset_classes.selectExpr(
        "*", f"explode(sequence(1, {GRID_STEPS - 2})) AS entry_step"
    )
    points = points.selectExpr(
        "*", f"explode(sequence(entry_step + 1, {GRID_STEPS - 1})) AS exit_step"
    )
    return points.join(scores, points.columns, "left").fillna(0)


def hill_climb(scores: DataFrame, start: GridPoint) -> DataFrame:
    """Run steepest-ascent hill climbing on `densify_grid` output and return the points visited per asset class."""

    def compute_path(grid: pd.DataFrame) -> pd.DataFrame:
        points = grid.set_index(["entry_step", "exit_step"])
        score_by_point = points["total_cents"].to_dict()
        path = [start]
        while True:
            e, x = path[-1]
            neighbours = [
                point
                for point in ((e - 1, x), (e, x - 1), (e, x + 1), (e + 1, x))
                if point in score_by_point
            ]
            best = max(neighbours, key=score_by_point.get)
            if not score_by_point[best] > score_by_point[path[-1]]:
                break
            path.append(best)
        visited = points.loc[path].reset_index()
        return visited.assign(
            step=visited.index, is_final=visited.index == len(path) - 1
        )

    return scores.groupBy("asset_class").applyInPandas(
        compute_path, f"{scores.schema.toDDL()}, step int, is_final boolean"
    )
