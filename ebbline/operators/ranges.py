"""Time range joins that avoid pairing every range with an entire series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.utc import SECONDS_PER_DAY
from ebbline.operators.joins import attach, look_up
from ebbline.operators.series import count, build_series
from ebbline.sources.folders import checkpoint

_PERIOD_SECONDS = 32 * SECONDS_PER_DAY
# Comparing a row with up to this many ranges costs less than shuffling it.
_SMALL_RANGE_COUNT = 64
# Each level of summary blocks is 2 ** _LEVEL_BITS times as wide as the one below.
_LEVEL_BITS = 4


def join_rows_in_ranges(
    rows: DataFrame,
    timestamp_col: str,
    ranges: DataFrame,
    keys: Sequence[str],
    *,
    measure: bool = False,
) -> DataFrame:
    """Join each range [`start`, `end`) to the rows with the same keys whose `timestamp_col` falls within it.

    The join key includes a time bin, so a range is compared only with rows in the bins it overlaps.

    Args:
        measure: Whether the ranges are cheap to count. If so, keys with few ranges use a single bin,
            and if the binned ranges are small enough, `rows` is not shuffled at all.
    """
    row_bin, start_bin, end_bin = (
        f"floor(unix_seconds({column}) / {_PERIOD_SECONDS})"
        for column in (timestamp_col, "start", "end")
    )
    ranges, join = ranges.filter("start < end"), look_up if measure else attach
    if measure:
        hot_key_flags = checkpoint(
            ranges.groupBy(*keys).agg(
                F.expr(f"count(*) > {_SMALL_RANGE_COUNT} AS _is_crowded")
            )
        )
        rows, ranges = (
            look_up(side, hot_key_flags, keys, "inner") for side in (rows, ranges)
        )
        row_bin, start_bin, end_bin = (
            f"if(_is_crowded, {bin_sql}, 0)"
            for bin_sql in (row_bin, start_bin, end_bin)
        )
    binned_ranges = ranges.selectExpr(
        "*", f"explode(sequence({start_bin}, {end_bin})) AS _period"
    ).drop("_is_crowded")
    candidates = join(
        rows.selectExpr("*", f"{row_bin} AS _period").drop("_is_crowded"),
        binned_ranges,
        [*keys, "_period"],
        "inner",
    )
    return candidates.filter(
        f"{timestamp_col} >= start AND {timestamp_col} < end"
    ).drop("_period")


def with_bar_index_ranges(
    ranges: DataFrame, start_col: str, end_col: str, bar_versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add to each range the `first_index` and number of its symbol's `bars` in [`start_col`, `end_col`).

    Range bounds are unioned with the bars and sort before any bar with the same timestamp, so a running
    bar count gives their index. Also returns the bars with their `bar_index`.
    """
    ranges = ranges.selectExpr(
        "*",
        f"unix_micros({start_col}) * 2 AS _from",
        f"unix_micros({end_col}) * 2 AS _until",
    )
    merged = bar_versions.selectExpr(
        "*", "unix_micros(ts) * 2 + 1 AS position"
    ).unionByName(
        ranges.selectExpr("symbol", "explode(array(_from, _until)) AS position"),
        allowMissingColumns=True,
    )
    version_col = "fetched_at" if "fetched_at" in bar_versions.columns else "position"
    with_counts = build_series(
        merged, ["symbol"], "position", version=version_col
    ).running(seen=count("ts IS NOT NULL"))
    with_counts = checkpoint(with_counts.rows)
    boundary_rows = with_counts.filter("ts IS NULL")
    for bound_col, count_col in (("_from", "first_index"), ("_until", "_seen")):
        counts = boundary_rows.selectExpr(
            "symbol", f"position AS {bound_col}", f"seen AS {count_col}"
        )
        ranges = attach(ranges, counts, ["symbol", bound_col])
    indexed_ranges = ranges.selectExpr(
        "*", "greatest(_seen - first_index, 0) AS bars"
    ).drop("_from", "_until", "_seen")
    return checkpoint(indexed_ranges), with_counts.filter("ts IS NOT NULL").selectExpr(
        *bar_versions.columns, "seen - 1 AS bar_index"
    )


def with_holding_period_extremes(
    trades: DataFrame, keys: Sequence[str], bar_versions: DataFrame
) -> DataFrame:
    """Add the number of `bars` from each trade's entry up to its exit, and their `lowest`, `lowest_ts`, `highest`.

    Bars are pre-aggregated into aligned blocks of 1, 16, 256, ... bars, and a trade reads only the few
    blocks that cover its range. The work per trade is logarithmic in its length, regardless of how many
    trades overlap.

    Args:
        keys: The columns that identify a trade.
        bar_versions: Downloaded versions of the bars; the most recently fetched version is used.
    """
    spans, bars = with_bar_index_ranges(
        checkpoint(trades),
        "entry_date",
        "exit_date",
        bar_versions.drop("open", "close"),
    )
    max_span_bars = spans.agg(F.max("bars")).first()[0] or 1
    shifts = list(range(0, max_span_bars.bit_length(), _LEVEL_BITS))
    extremes = (
        attach(
            _split_spans_into_blocks(spans, shifts),
            _summarize_blocks(bars, shifts),
            ["symbol", "shift", "block"],
            "inner",
        )
        .groupBy(*keys)
        .agg(F.min("trough").alias("trough"), F.max("high").alias("highest"))
        .selectExpr(*keys, "trough.low AS lowest", "trough.ts AS lowest_ts", "highest")
    )
    return attach(spans, extremes, keys)


def _summarize_blocks(bars: DataFrame, shifts: Sequence[int]) -> DataFrame:
    leaf_blocks = bars.selectExpr(
        "symbol",
        "0 AS shift",
        "bar_index AS block",
        "if(low IS NULL, NULL, struct(low, ts)) AS trough",
        "high",
    )
    if len(shifts) == 1:
        return leaf_blocks
    parent_blocks = (
        leaf_blocks.withColumn("shift", F.explode(F.lit(shifts[1:])))
        .groupBy("symbol", "shift", F.expr("shiftright(block, shift) AS block"))
        .agg(F.min("trough").alias("trough"), F.max("high").alias("high"))
    )
    return leaf_blocks.unionByName(parent_blocks)


def _split_spans_into_blocks(spans: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Return, per level, the blocks that are fully contained in a span while their parent block is not."""
    fanout = 1 << _LEVEL_BITS
    return (
        spans.withColumn("shift", F.explode(F.lit(shifts)))
        .selectExpr("*", "-shiftright(-first_index, shift) AS inner_first")
        .selectExpr("*", "shiftright(first_index + bars, shift) AS inner_end")
        .selectExpr(
            "*",
            f"least(inner_first + pmod(-inner_first, {fanout}), inner_end) AS left_end",
        )
        .selectExpr(
            "*", f"greatest(inner_end - inner_end % {fanout}, left_end) AS right_first"
        )
        .selectExpr(
            "*",
            "stack(2, inner_first, left_end, right_first, inner_end) AS (run_first, run_end)",
        )
        .filter("run_first < run_end")
        .selectExpr("*", "explode(sequence(run_first, run_end - 1)) AS block")
    )
