"""Classify market days into calm and stressed regimes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.strength import is_valid_bar
from ebbline.functions.utc import utc_date
from ebbline.operators.clustering import with_cluster
from ebbline.operators.series import Series, highest, latest, lowest

STRESS_MEASURES = ("range_level", "move_level")

# A median keeps one count per distinct value, so rounding bounds its state for any number of symbols.
_LEVEL_DECIMALS = 3


def compute_market_stress(bars: Series, smoothing_days: int) -> DataFrame:
    """Compute normalized daily range and move levels for every `market_date` with a bar; 1 is the baseline.

    Each symbol is normalized by the median of its own non-zero ranges or moves, so a change in the
    mix of listed symbols does not look like a regime change. A day's level is the median of the
    non-null symbol levels, which is robust to splits and bad prints. If no recent day has a level,
    it defaults to 1. All windows run over dates, so their size is bounded by the number of days.
    """
    is_usable = is_valid_bar() & (F.col("low") > 0)
    high, low, close = (
        F.when(is_usable, F.col(price)) for price in ("high", "low", "close")
    )
    daily_bars = bars.per_period(
        "market_date",
        utc_date("ts"),
        high=highest(high),
        low=lowest(low),
        close=latest(close),
    )
    symbol_window = Window.partitionBy("symbol")
    previous_close = F.expr("lag(close) IGNORE NULLS").over(
        symbol_window.orderBy("market_date")
    )
    raw_levels = daily_bars.select(
        "symbol",
        "market_date",
        F.expr("ln(high / low) AS range_level"),
        F.abs(F.log(F.col("close") / previous_close)).alias("move_level"),
    )
    baselines = {
        name: F.median(F.nullifzero(name)).over(symbol_window)
        for name in STRESS_MEASURES
    }
    normalized = raw_levels.withColumns(
        {
            name: F.round(F.col(name) / baseline, _LEVEL_DECIMALS)
            for name, baseline in baselines.items()
        }
    )
    by_date = bars.spread(normalized.drop("symbol"), "market_date").groupBy(
        "market_date"
    )
    market_levels = by_date.agg(
        F.count("*").alias("symbols"),
        *(F.median(name).alias(name) for name in STRESS_MEASURES)
    )
    smoothing_window = Window.orderBy("market_date").rowsBetween(
        1 - smoothing_days, Window.currentRow
    )
    smoothed = market_levels.withColumns(
        {
            name: F.round(F.avg(name).over(smoothing_window), 9)
            for name in STRESS_MEASURES
        }
    )
    return smoothed.fillna(1.0, list(STRESS_MEASURES))


def with_regime(stress: DataFrame) -> DataFrame:
    """Add a `regime` by splitting `compute_market_stress` days into two k-means clusters; the higher is 'stressed'."""
    clustered = with_cluster(stress, "market_date", STRESS_MEASURES, 2)
    calmest = (
        clustered.groupBy("cluster")
        .agg(F.expr("avg(range_level + move_level) AS level"))
        .orderBy("level")
        .first()
    )
    is_calm = F.col("cluster") == (calmest.cluster if calmest else 0)
    return clustered.withColumn(
        "regime", F.when(is_calm, "calm").otherwise("stressed")
    ).drop("cluster")
