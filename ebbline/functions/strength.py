"""Internal bar strength (IBS): the position of a bar's close between its low (0) and its high (1).

All variants agree on valid bars. They differ in how they handle flat bars (high = low) and
null prices, and each published table uses its own variant.
All of them read the `high`, `low` and `close` columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.settings import Rule


def trading_ibs() -> Column:
    """Compute IBS for trading decisions: 0 for a flat bar or a null price."""
    return F.expr("coalesce(try_divide(close - low, high - low), 0D)")


def export_ibs() -> Column:
    """Compute IBS for the signal export: 0 for a flat bar, otherwise null if any price is null."""
    return F.expr(
        "CASE WHEN high = low THEN 0D ELSE try_divide(close - low, high - low) END"
    )


def indicator_ibs() -> Column:
    """Compute IBS for the indicator table: +/-infinity for a close above/below a flat bar, 0 for a null price."""
    return (
        F.when(F.expr("high = low AND close > low"), float("inf"))
        .when(F.expr("high = low AND close < low"), float("-inf"))
        .otherwise(trading_ibs())
    )


def clamped_ibs() -> Column:
    """Clamp `trading_ibs` to [0, 1] so that an invalid bar cannot dominate a model or distance metric."""
    return F.least(F.greatest(trading_ibs(), F.lit(0.0)), F.lit(1.0))


def classify_ibs(ibs: Column, rule: Rule) -> Column:
    """Return 'entry' below the entry threshold, else 'exit' above the exit threshold, else null.

    The rolling low is not considered.
    """
    return F.when(ibs < rule.entry_threshold, "entry").when(
        ibs > rule.exit_threshold, "exit"
    )


def is_valid_bar() -> Column:
    """Check that the bar has a positive range and closes within it, so its IBS is meaningful."""
    return F.expr("high > low AND close BETWEEN low AND high")
