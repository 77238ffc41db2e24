"""Historical-simulation value at risk: each day's exposures are applied to the returns of recent days.

The scenario P&Ls form a band of the product of two day-by-symbol matrices, exposures and returns. A join
would duplicate every row once per day of the window. Instead, both matrices are partitioned into tiles
of a few hundred days by one hash bucket of symbols. A task multiplies one tile and returns its part of
the band, and Spark sums the partial results. A row is shuffled to the one or two tiles whose windows cover
it, a symbol is pruned from tiles in which it has no exposure, and no task loads more than its tile.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.chunks import spread
from ebbline.sources.folders import checkpoint

_TILE_SYMBOLS = 1_024
_WINDOWS_PER_TILE = 2


def value_at_risk(
    holdings: DataFrame,
    window_days: int,
    tail_days: int,
    tile_symbols: int = _TILE_SYMBOLS,
) -> DataFrame:
    """Compute portfolio risk for each market day with a full lookback window, including the day itself.

    A market day is a date on which any symbol has a row. A symbol's exposure is forward-filled to its next row,
    but not past its last. `value_at_risk` is the loss in the `tail_days`-th worst scenario, `expected_shortfall` is
    the mean loss over the worst `tail_days` scenarios, and `next_pnl` is the P&L under the next market day's returns.

    Args:
        holdings: One row per `symbol` and `date`, with its dollar `exposure` and its fractional `change`.
    """
    if not 1 <= tail_days <= window_days:
        raise ValueError(
            f"the tail must hold from 1 to {window_days} days, not {tail_days}"
        )
    holdings = checkpoint(holdings)
    # The calendar has one row per date, which keeps the unpartitioned window and the broadcast small.
    date_window = Window.orderBy("date")
    calendar_columns = {
        "day": F.row_number().over(date_window) - 1,
        "is_last": F.lead("date").over(date_window).isNull(),
    }
    calendar = checkpoint(
        holdings.select("date").distinct().withColumns(calendar_columns)
    )
    n_rows, n_symbols = holdings.agg(
        F.count("*"), F.approx_count_distinct("symbol")
    ).first()
    n_buckets = math.ceil(n_symbols / tile_symbols) or 1

    partial_results = _compute_scenario_tiles(
        holdings.join(F.broadcast(calendar), "date"), n_rows, window_days, n_buckets
    )
    daily_results = (
        partial_results.repartition("day")
        .select("day", F.posexplode("results").alias("scenario", "result"))
        .groupBy("day", "scenario")
        .agg(F.sum("result").alias("result"))
        .groupBy("day")
        .agg(
            F.expr(
                f"slice(sort_array(collect_list(if(scenario < {window_days}, result, NULL))), 1, {tail_days}) AS worst"
            ),
            F.expr(f"max(if(scenario = {window_days}, result, NULL)) AS next_pnl"),
            F.expr(f"max(if(scenario > {window_days}, result, NULL)) AS exposure"),
        )
    )
    return (
        calendar.filter(f"day >= {window_days - 1}")
        .join(daily_results, "day", "left")
        .selectExpr(
            "date AS risk_date",
            "zeroifnull(exposure) AS exposure",
            "0 - zeroifnull(array_max(worst)) AS value_at_risk",
            f"0 - zeroifnull(aggregate(worst, 0D, (others, result) -> others + result)) / {tail_days} AS expected_shortfall",
            "if(is_last, NULL, zeroifnull(next_pnl)) AS next_pnl",
        )
    )


def _compute_scenario_tiles(
    holdings: DataFrame, n_rows: int, window_days: int, n_buckets: int
) -> DataFrame:
    """Return `results` per bucket and `day` with holdings: the scenario P&Ls, the next day's P&L, then the exposure."""
    tile_days = _WINDOWS_PER_TILE * window_days

    def multiply_tile(tile: pa.Table) -> pa.Table:
        histories = tile.sort_by("symbol")["history"].combine_chunks()
        symbol_indices = histories.value_parent_indices().to_numpy()
        day, end_day, exposure, change = (
            field.to_numpy() for field in histories.flatten().flatten()
        )
        first_day = tile["block"][0].as_py() * tile_days

        start = np.clip(day - first_day, 0, tile_days)
        stop = np.clip(end_day - first_day, 0, tile_days)
        source_rows = np.repeat(np.arange(len(day)), stop - start)
        day_offsets = (
            np.arange(len(source_rows)) + (stop - np.cumsum(stop - start))[source_rows]
        )
        exposures = np.zeros((tile_days, len(histories)))
        exposures[day_offsets, symbol_indices[source_rows]] = exposure[source_rows]

        column_indices = day - first_day + window_days - 1
        in_bounds = (column_indices >= 0) & (column_indices < tile_days + window_days)
        returns = np.zeros((len(histories), tile_days + window_days))
        returns[symbol_indices[in_bounds], column_indices[in_bounds]] = change[
            in_bounds
        ]

        active_days = np.flatnonzero(exposures.any(axis=1))
        band = sliding_window_view(exposures @ returns, window_days + 1, axis=1)[
            active_days, active_days
        ]
        results = pa.FixedSizeListArray.from_arrays(
            np.c_[band, exposures[active_days].sum(axis=1)].ravel(), window_days + 2
        )
        return pa.table(
            {
                "day": active_days + first_day,
                "results": results.cast(pa.list_(pa.float64())),
            }
        )

    end_day = F.coalesce(
        F.lead("day").over(Window.partitionBy("symbol").orderBy("day")),
        F.col("day") + 1,
    )
    target_blocks_sql = f"sequence((day - 1) DIV {tile_days}, (greatest(day + {window_days}, until) - 1) DIV {tile_days})"
    has_exposure = f"exposure != 0 AND block BETWEEN day DIV {tile_days} AND (until - 1) DIV {tile_days}"
    histories = (
        spread(holdings, n_rows, "symbol")
        .withColumn("until", end_day)
        .withColumn("block", F.expr(f"explode({target_blocks_sql})"))
        .groupBy("symbol", "block")
        .agg(
            F.expr("collect_list(struct(day, until, exposure, change)) AS history"),
            F.expr(f"any({has_exposure}) AS holds"),
        )
        .filter("holds")
        .withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.lit(n_buckets)))
    )
    tiles = spread(histories, n_rows, "block", "bucket").groupBy("block", "bucket")
    return tiles.applyInArrow(multiply_tile, "day long, results array<double>")
