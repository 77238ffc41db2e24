"""Admit trade entries under a position cap shared by all symbols on an exchange.

Each decision depends on earlier ones, so this is the only part of backtesting that window functions
cannot express. Two techniques keep it distributed. First, only the top-ranked entries at a timestamp
can be filled, so the rest are filtered out before the sequential step. Second, long histories are split
into chunks and simulated in parallel, each starting from an empty book. A chunk is rerun whenever the
positions carried over from the previous chunk differ from those it assumed. The effect of the initial
positions fades quickly, so all chunks converge in a few iterations to exactly the sequential result.
"""

from collections.abc import Callable
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.chunks import CHUNK_COL
from ebbline.operators.joins import attach
from ebbline.operators.series import build_series
from ebbline.sources.folders import checkpoint

_BOOK_KEYS = ["exchange", CHUNK_COL]
_ENTRY_COLUMNS = ["symbol", "arrival", "release", "turn"]
# Sentinel `turn` value for open positions carried across a chunk boundary, as opposed to new entries.
_CARRIED_OVER = 0


def apply_position_caps(
    entries: DataFrame, symbol_cap: int, exchange_cap: int
) -> DataFrame:
    """Add a `decision` column to each entry: 'filled', 'symbol_cap' or 'exchange_cap'.

    Args:
        entries: Rows with `exchange`, `symbol`, `fill_ts`, `ibs` and `release`, the time in microseconds
            at which the position would stop counting toward the caps.
    """
    entries = checkpoint(entries.withColumn("arrival", F.unix_micros("fill_ts")))
    entry_rank = F.row_number().over(
        Window.partitionBy("exchange", "arrival").orderBy("ibs", "symbol")
    )
    candidates = entries.select(
        "exchange", "symbol", "arrival", "release", entry_rank.alias("turn")
    )
    fills = _resolve_fills(
        checkpoint(candidates.filter(f"turn <= {exchange_cap}")),
        symbol_cap,
        exchange_cap,
    )
    concurrent_fills = fills.groupBy("symbol", "release").agg(
        F.collect_list("arrival").alias("fills")
    )
    decision = F.expr(f"""CASE WHEN array_contains(fills, arrival) THEN 'filled'
                 WHEN size(fills) = {symbol_cap} AND array_max(fills) < arrival THEN 'symbol_cap'
                 ELSE 'exchange_cap' END""")
    decisions_df = attach(entries, concurrent_fills, ["symbol", "release"]).withColumn(
        "decision", decision
    )
    return decisions_df.drop("fills", "arrival")


def filter_fills_by_symbol_cap(entries: DataFrame, cap: int) -> DataFrame:
    """Return the entries filled under a separate cap per `symbol`, counting each position until its `release`.

    `arrival` must be unique within each symbol.
    """
    return _resolve_fills(
        checkpoint(
            entries.selectExpr("symbol AS exchange", *_ENTRY_COLUMNS[:-1], "1 AS turn")
        ),
        cap,
        cap,
    )


def _resolve_fills(
    candidates: DataFrame, symbol_cap: int, exchange_cap: int
) -> DataFrame:
    def simulate(df: DataFrame) -> DataFrame:
        return df.groupBy(*_BOOK_KEYS).applyInPandas(
            _make_book_simulator(symbol_cap, exchange_cap), df.schema
        )

    series = build_series(candidates, ["exchange"], "arrival")
    if not series.is_cut:
        return simulate(candidates.withColumn(CHUNK_COL, F.lit(0))).filter(
            F.col("turn") != _CARRIED_OVER
        )

    entries = checkpoint(series.rows.select(*_BOOK_KEYS, *_ENTRY_COLUMNS))
    chunks = F.broadcast(
        checkpoint(entries.filter(series.is_long).select(*_BOOK_KEYS).distinct())
    )
    is_carried_over = F.col("turn") == _CARRIED_OVER
    initial_results = checkpoint(simulate(entries))
    end_positions = checkpoint(initial_results.filter(is_carried_over & series.is_long))
    assumed_positions = entries.limit(0)
    results = initial_results.withColumn("attempt", F.lit(0))
    attempts = results.select(*_BOOK_KEYS, "attempt").limit(0)
    for attempt in count(1):
        start_positions = end_positions.withColumn(
            CHUNK_COL, F.col(CHUNK_COL) + 1
        ).join(chunks, _BOOK_KEYS, "left_semi")
        stale_chunks = checkpoint(
            start_positions.exceptAll(assumed_positions)
            .union(assumed_positions.exceptAll(start_positions))
            .select(*_BOOK_KEYS)
            .distinct()
        )
        if stale_chunks.isEmpty():
            break
        rerun_results = checkpoint(
            simulate(
                entries.union(start_positions).join(
                    F.broadcast(stale_chunks), _BOOK_KEYS, "left_semi"
                )
            )
        )
        unchanged_positions = end_positions.join(
            F.broadcast(stale_chunks), _BOOK_KEYS, "left_anti"
        )
        end_positions = checkpoint(
            unchanged_positions.union(rerun_results.filter(is_carried_over))
        )
        assumed_positions = start_positions
        results = results.union(rerun_results.withColumn("attempt", F.lit(attempt)))
        attempts = attempts.union(stale_chunks.withColumn("attempt", F.lit(attempt)))
    last_attempts = F.broadcast(
        attempts.groupBy(*_BOOK_KEYS).agg(F.max("attempt").alias("last_attempt"))
    )
    return (
        results.filter(~is_carried_over)
        .join(last_attempts, _BOOK_KEYS, "left")
        .filter("attempt = zeroifnull(last_attempt)")
    )


def _make_book_simulator(
    symbol_cap: int, exchange_cap: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def simulate_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        """Return the chunk's fills and the positions still open at its end. Carried-over input positions sort first.

        While the book is at the exchange cap, skip ahead to the next release without evaluating the entries in between.
        """
        chunk = chunk.sort_values(["arrival", "turn"], ignore_index=True)
        symbols, arrivals, releases, ranks = (
            chunk[name].to_numpy() for name in _ENTRY_COLUMNS
        )
        open_positions, filled_indices, row_index = [], [], 0
        while row_index < len(chunk):
            open_positions = [
                position
                for position in open_positions
                if releases[position] > arrivals[row_index]
            ]
            if ranks[row_index] == _CARRIED_OVER:
                open_positions.append(row_index)
            elif len(open_positions) >= exchange_cap:
                row_index = arrivals.searchsorted(releases[open_positions].min())
                continue
            elif (
                sum(
                    symbols[position] == symbols[row_index]
                    for position in open_positions
                )
                < symbol_cap
            ):
                open_positions.append(row_index)
                filled_indices.append(row_index)
            row_index += 1
        return pd.concat(
            [
                chunk.iloc[filled_indices],
                chunk.iloc[open_positions].assign(turn=_CARRIED_OVER),
            ]
        )

    return simulate_chunk
