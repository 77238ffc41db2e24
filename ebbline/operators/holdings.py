"""Compute a trading rule's open positions and their mark-to-market value at each bar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.money import cents_sql, round_to_cent_sql
from ebbline.operators.series import Series, count, highest, latest, total
from ebbline.settings import Rule


def _unrealized_pnl_cents(price_sql: str) -> Column:
    """Return the total PnL in cents of the `held` positions at the given price, rounding each one separately."""
    gains_sql = f"transform(held, paid -> ({price_sql} - paid) * point_value)"
    gain_cents_sql = cents_sql(round_to_cent_sql("gain"))
    return F.expr(
        f"aggregate({gains_sql}, 0D, (others, gain) -> others + coalesce({gain_cents_sql}, 0))"
    )


def with_holdings(signals: Series, rule: Rule) -> Series:
    """Add the open positions at each bar to a `build_tradable_series` result that has a `point_value` column.

    `held` lists the entry prices of the first entries since the last exit, up to the position limit.
    `positions` counts them, `mark` is the forward-filled close, and `sale_cents` is the PnL that
    the bar's exit signal realizes at the next open.
    """
    max_positions = rule.max_open_positions

    def propagate_open_positions(chunks: Series) -> Series:
        open_entry_prices = F.expr(
            f"slice(filter(entries, entry -> (entry.ts < last_exit) IS NOT TRUE).next_open, 1, {max_positions})"
        )
        cycles = chunks.with_columns(unsold=open_entry_prices).running(
            cycle=count("last_exit IS NOT NULL"), earlier_close=latest("last_close")
        )
        cycle_entry_prices = F.collect_list("unsold").over(cycles.window("cycle"))
        return cycles.with_columns(
            earlier_held=F.slice(F.flatten(cycle_entry_prices), 1, max_positions)
        )

    chunk_aggs = {
        "entries": F.expr(
            "sort_array(collect_list(if(signal_entry, struct(ts, next_open), NULL)))"
        ),
        "last_exit": F.expr("max(if(signal_exit, ts, NULL))"),
        "last_close": latest("close").of_chunk("ts"),
    }
    empty_array = F.array().cast("array<double>")
    running_window = signals.window()
    cycle_window = signals.window("cycle")
    chunk_entry_prices = (
        F.expr(f"collect_list(if(slot <= {max_positions}, bought, NULL))")
        .over(cycle_window)
        .next_open
    )
    return (
        signals.carry(
            chunk_aggs,
            propagate_open_positions,
            earlier_held=empty_array,
            earlier_close=F.expr("double(NULL)"),
        )
        .with_columns(
            cycle=F.count_if("signal_exit").over(running_window)
            - F.expr("int(signal_exit)"),
            bought=F.expr("first(if(signal_entry, struct(next_open), NULL))").over(
                running_window.rowsBetween(-1, -1)
            ),
            mark=F.coalesce(
                F.last("close", True).over(running_window), "earlier_close"
            ),
        )
        .with_columns(slot=F.count("bought").over(cycle_window))
        .with_columns(
            held=F.slice(
                F.concat(
                    F.expr("if(cycle = 0, earlier_held, array())"), chunk_entry_prices
                ),
                1,
                max_positions,
            )
        )
        .with_columns(
            positions=F.size("held"),
            sale_cents=_unrealized_pnl_cents("if(signal_exit, next_open, NULL)"),
        )
    )


def mark_to_market(signals: Series, rule: Rule) -> DataFrame:
    """Compute realized and unrealized PnL, equity and drawdown at each bar's forward-filled close."""

    def propagate_pnl_and_peak(chunks: Series) -> Series:
        return chunks.running(earlier_sold=total("sold")).running(
            earlier_peak=highest("earlier_sold - sold + best")
        )

    # Ordering by cycle preserves time order and reuses the existing sort.
    running_window = signals.window().orderBy("cycle", "ts")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_aggs = {"sold": F.sum("sale_cents"), "best": F.max("gained")}
    valuations = (
        with_holdings(signals, rule)
        .with_columns(
            unrealized_cents=_unrealized_pnl_cents("mark"),
            sold_cents=F.zeroifnull(F.sum("sale_cents").over(preceding_window)),
        )
        .with_columns(gained=F.expr("sold_cents + unrealized_cents"))
        .carry(
            chunk_aggs,
            propagate_pnl_and_peak,
            earlier_sold=F.lit(0.0),
            earlier_peak=F.expr("double(NULL)"),
        )
        .with_columns(
            equity_cents=F.expr("earlier_sold + gained"),
            peak_cents=F.greatest(
                "earlier_peak",
                F.col("earlier_sold") + F.max("gained").over(running_window),
            ),
        )
    )
    return valuations.rows.selectExpr(
        *signals.keys,
        "ts",
        "positions",
        "(earlier_sold + sold_cents) / 100 AS realized",
        "unrealized_cents / 100 AS unrealized",
        "equity_cents / 100 AS equity",
        "(equity_cents - peak_cents) / 100 AS drawdown",
    )
