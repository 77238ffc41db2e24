"""Backtesting with a stop-loss on every position.

Stop-losses close positions individually, so the window functions of a plain backtest can no longer determine
which entries are filled. However, each position's exit is independent of the others, so it is computed first for
every entry signal, using a first-passage search. Entries with known holding periods are then admitted under the
position cap. An exit signal closes all positions, so only cycles with more entries than the cap need that step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.admission import filter_fills_by_symbol_cap
from ebbline.operators.joins import attach
from ebbline.operators.passage import find_first_passage
from ebbline.operators.series import Series, highest
from ebbline.operators.trades import ENTRY_FILL_COLUMNS, exit_fill_columns
from ebbline.settings import Rule
from ebbline.sources.folders import checkpoint


def simulate_stop_loss_positions(
    signals: Series, rule: Rule, stop_distance: float
) -> DataFrame:
    """Return every position opened on a `build_tradable_series` result, with its `exit_reason`.

    Exit columns are null for open positions. On each bar, an exit signal is filled first ('signal'). Next, an open
    at or below the stop price sells at the open ('gap'). Then an entry is filled if the position cap allows it.
    Finally, a low at or below the stop price sells at the stop price ('stop'), even on the entry bar.

    Args:
        stop_distance: How far the stop price lies below the entry price, as a fraction. A position whose
            entry price is missing or not positive has no stop.
    """
    if not 0 < 1 - stop_distance < 1:
        raise ValueError(f"stop_distance must lie between 0 and 1, not {stop_distance}")
    candidates = checkpoint(_build_candidate_positions(signals, 1 - stop_distance))
    cycles = candidates.groupBy("symbol", "end").agg(
        (F.count("*") > rule.max_open_positions).alias("is_crowded")
    )
    flagged_candidates = attach(candidates, cycles, ["symbol", "end"])

    release_sql = "coalesce(exit_index + int(exit_reason = 'stop'), end) AS release"
    entry_requests = flagged_candidates.filter("is_crowded").selectExpr(
        "symbol", "entry_index AS arrival", release_sql
    )
    fills = filter_fills_by_symbol_cap(entry_requests, rule.max_open_positions)
    admitted = fills.selectExpr(
        "symbol", "arrival AS entry_index", "true AS is_admitted"
    )
    positions = attach(flagged_candidates, admitted, ["symbol", "entry_index"]).filter(
        "is_admitted OR NOT is_crowded"
    )
    return positions.drop("end", "is_crowded", "is_admitted")


def _build_candidate_positions(signals: Series, stop_factor: float) -> DataFrame:
    """Build the position each entry signal would open. It is held at most until `end`, which identifies its cycle."""
    cycle_end = F.expr("if(signal_exit OR next_ts IS NULL, bar_index + 1, NULL)")
    enriched = signals.upcoming(
        **exit_fill_columns(F.col("signal_exit")), end=cycle_end
    ).before(
        last_entry=highest("if(signal_entry, bar_index, NULL)"),
        last_exit=highest("if(signal_exit, bar_index, -1)"),
    )
    entry_sql = f"if(signal_entry AND next_ts IS NOT NULL, struct({', '.join(ENTRY_FILL_COLUMNS)}, sale, end), NULL) AS entry"
    candidate_bars = enriched.rows.filter("signal_entry OR last_entry >= last_exit")
    bars = checkpoint(
        candidate_bars.selectExpr(
            "symbol", "bar_index AS position", "ts", "open", "low", entry_sql
        )
    )

    entries = bars.filter("entry IS NOT NULL").selectExpr(
        "symbol", "entry.*", "entry.entry_index AS start"
    )
    entries = entries.withColumn(
        "barrier", F.when(F.col("entry_price") > 0, F.col("entry_price") * stop_factor)
    )
    exit_sql = """CASE WHEN hit.open <= barrier THEN struct(hit.ts, hit.open AS price, hit.position, 'gap')
                      WHEN hit IS NOT NULL THEN struct(hit.ts, barrier AS price, hit.position, 'stop')
                      WHEN sale IS NOT NULL
                          THEN struct(sale.exit_date AS ts, sale.exit_price AS price, end AS position, 'signal') END"""
    entry_columns = ("symbol", "entry_date", "entry_price", "entry_index", "end")
    return (
        find_first_passage(
            entries,
            bars.selectExpr(
                "symbol", "position", "least(open, low) AS value", "ts", "open"
            ),
        )
        .withColumn("outcome", F.expr(exit_sql))
        .select(*entry_columns, "outcome.*")
        .toDF(*entry_columns, "exit_date", "exit_price", "exit_index", "exit_reason")
    )
