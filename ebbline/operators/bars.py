"""Deduplicate, resample and adjust fetched bar versions for downstream use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.utc import utc_date, utc_midnight
from ebbline.operators.joins import look_up
from ebbline.operators.series import (
    BoundedWindowExpr,
    Series,
    count,
    highest,
    build_series,
    newest,
    lag,
    product,
    rolling_min,
)
from ebbline.sources.folders import checkpoint
from ebbline.sources.tables import PRICE_COLUMNS

BAR_KEY = ("symbol", "ts")

# Split ratio (new shares per old share) effective from this bar; 1 unless the bar has a valid split.
SPLIT_RATIO_SQL = (
    "if(stock_splits > 0 AND stock_splits < double('Infinity'), stock_splits, 1)"
)
# Multiplier that adjusts all earlier prices for this bar's split and dividend. Requires `previous_close`.
ADJUSTMENT_FACTOR_SQL = f"(1 / {SPLIT_RATIO_SQL} * if(dividends > 0 AND dividends < previous_close, 1 - dividends / previous_close, 1))"


def latest_bars(versions: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each bar, in no particular order."""
    return newest(versions, BAR_KEY, "fetched_at")


def build_bar_series(
    bars: DataFrame,
    *,
    keys: Sequence[str] = ("symbol",),
    gap: str | None = None,
    index: str | None = None,
    sized_by: DataFrame | None = None,
    **nearby: BoundedWindowExpr,
) -> Series:
    """Build a time-ordered series of bars, deduplicated to the latest version if `fetched_at` is present."""
    version_col = "fetched_at" if "fetched_at" in bars.columns else None
    return build_series(
        bars,
        keys,
        "ts",
        version=version_col,
        gap=gap,
        index=index,
        nearby=nearby,
        sized_by=sized_by,
    )


def latest_bars_by_symbol(versions: DataFrame) -> DataFrame:
    """Like `latest_bars`, but partitioned so that grouping by symbol and period does not reshuffle the bars."""
    return build_bar_series(versions).rows


def drop_late_bars(
    versions: DataFrame, processed_condition: str = "false"
) -> DataFrame:
    """Drop late-arriving bars as a live system would.

    A bar is late if an earlier fetch returned a bar for its symbol with the same or a later timestamp.

    Args:
        processed_condition: SQL predicate matching already processed rows, which are treated as fetched first.
    """
    priority = F.expr(
        f"if({processed_condition}, {2**63 - 1}, -unix_micros(fetched_at))"
    )
    first_versions = build_series(
        versions.withColumn("seniority", priority),
        ["symbol"],
        "ts",
        version="seniority",
    )
    on_time = first_versions.after(rival=highest("seniority")).rows.filter(
        "rival IS NULL OR rival <= seniority"
    )
    accepted = on_time.select(*versions.columns)
    return checkpoint(accepted) if first_versions.is_cut else accepted


def rolling_low(length: int, low_col: str = "low") -> BoundedWindowExpr:
    """Return the minimum low over the last `length` bars, or null unless all of them have a low."""
    return rolling_min(low_col, length)


def ohlc_aggregates() -> list[Column]:
    """Return open, high, low and close aggregate expressions that ignore null prices."""
    return [
        F.expr("min_by(open, if(open IS NULL, NULL, ts)) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, if(close IS NULL, NULL, ts)) AS close"),
    ]


def resample(bars: DataFrame) -> DataFrame:
    """Resample to daily, weekly and monthly UTC bars, labeled by `bar_size`. `bars` counts the source bars."""
    period_starts_sql = "stack(3, '1d', day, '1wk', trunc(day, 'week'), '1mo', trunc(day, 'month')) AS (bar_size, start)"
    return (
        bars.withColumn("day", utc_date("ts"))
        .selectExpr("*", period_starts_sql)
        .groupBy("symbol", "bar_size", "start")
        .agg(
            *ohlc_aggregates(),
            F.expr("sum(coalesce(volume, 0)) AS volume"),
            F.count("*").alias("bars"),
        )
        .select(
            "symbol",
            "bar_size",
            utc_midnight("start").alias("ts"),
            *PRICE_COLUMNS,
            "volume",
            "bars",
        )
    )


def adjust_for_corporate_actions(bars: DataFrame) -> DataFrame:
    """Back-adjust each bar's prices by the cumulative `factor` of all later splits and dividends."""
    series = build_bar_series(bars, previous_close=lag("close")).after(
        factor=product(ADJUSTMENT_FACTOR_SQL)
    )
    return series.rows.fillna({"factor": 1.0}).selectExpr(
        *BAR_KEY,
        "factor",
        *(f"{price_col} * factor AS {price_col}" for price_col in PRICE_COLUMNS),
    )


def build_revision_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a bar's OHLC prices were unchanged."""
    prices = F.struct(*PRICE_COLUMNS)
    fetches = build_series(
        versions,
        BAR_KEY,
        "fetched_at",
        version="fetched_at",
        nearby={"known": lag(prices)},
    )
    changes = (
        fetches.with_columns(is_change=~prices.eqNullSafe(F.col("known")))
        .running(version=count("is_change"))
        .upcoming(valid_to=F.expr("if(is_change, fetched_at, NULL)"))
    )
    return changes.rows.filter("is_change").selectExpr(
        *BAR_KEY,
        "int(version) AS version",
        *PRICE_COLUMNS,
        "fetched_at AS valid_from",
        "valid_to",
    )


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes (`withdrawn` bars) to the stored bar versions.

    An update removes stored versions with the same or an earlier `fetched_at`. This is done with a
    filter, so the stored bars are not shuffled if the updates are small enough to broadcast.
    """
    latest_updates = checkpoint(latest_bars(updates))
    joined = look_up(
        stored, latest_updates.selectExpr(*BAR_KEY, "fetched_at AS updated_at"), BAR_KEY
    )
    retained = joined.filter("updated_at IS NULL OR fetched_at > updated_at").select(
        *stored.columns
    )
    return retained.union(
        latest_updates.filter("NOT withdrawn").select(*stored.columns)
    )
