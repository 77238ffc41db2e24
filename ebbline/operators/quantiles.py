"""Medians and percentiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.series import build_series, total
from ebbline.sources.folders import checkpoint


def compute_exact_medians(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact `median` per key from a frequency table of distinct integers (`value_col`, `count_col`).

    Spark's built-in `median` collects all distinct values of a group in one task. This ranks them
    by cumulative count instead and keeps only the middle one or two.
    """
    position = F.expr(f"bigint(greatest(least({value_col}, 9e18), -9e18)) AS position")
    non_null = frequencies.filter(f"{value_col} IS NOT NULL").select(
        *keys, value_col, count_col, position
    )
    ranked = (
        build_series(non_null, keys, "position")
        .running(reached=total(count_col))
        .overall(size=total(count_col))
    )
    middle_rows = ranked.rows.filter(
        f"2 * reached >= size AND 2 * (reached - {count_col}) <= size"
    )
    return middle_rows.groupBy(*keys).agg(
        F.expr(f"(min({value_col}) + max({value_col})) / 2 AS median")
    )


def compute_profit_distribution(profits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize P&L in `cents` per key as `size`, `known`, `winners`, and the exact `total_pnl` and `median_pnl`."""
    frequencies = checkpoint(profits.groupBy(*keys, "cents").count())
    metrics = frequencies.groupBy(*keys).agg(
        F.expr("sum(count) AS size"),
        F.expr("sum(if(cents IS NULL, 0, count)) AS known"),
        F.expr("sum(if(cents > 0, count, 0)) AS winners"),
        F.expr("sum(coalesce(cents, 0) * count) / 100 AS total_pnl"),
    )
    medians = compute_exact_medians(frequencies, keys, "cents", "count").selectExpr(
        *keys, "median / 100 AS median_pnl"
    )
    return metrics.join(medians, list(keys), "left")


def approx_percentile_map(
    value_col: str, percentiles: Sequence[int], rank_error: float
) -> Column:
    """Aggregate into a map from percentile to approximate value, with a relative rank error of at most `rank_error`.

    The underlying sketch is merged before the shuffle and stays small for any number of values.
    """
    estimates = F.percentile_approx(
        value_col,
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return F.map_from_arrays(F.lit(list(percentiles)), estimates)
