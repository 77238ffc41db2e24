"""Predict winning entries from features available at signal time."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.strength import clamped_ibs
from ebbline.operators.series import lag, total
from ebbline.operators.signals import build_tradable_series
from ebbline.operators.trades import closed_trades, positions
from ebbline.settings import Rule

BAR_FEATURES = (
    "strength",
    "previous_strength",
    "price_reversion",
    "strength_reversion",
)

# Averages over a short history are noisy, so shrink them towards 0 with a prior of this many neutral bars.
_SMOOTHING_PRIOR_BARS = 100


def build_trade_features(
    bars: DataFrame, instruments: DataFrame, rule: Rule
) -> DataFrame:
    """Return trades with non-null P&L, their `won` label, and features with no look-ahead past the signal bar.

    The two mean-reversion features measure how reliably, in the symbol's history, a weak close was
    followed by a rising bar and by a strong close, and a strong close by the opposite.
    """
    weakness = "(0.5D - previous_strength)"
    signals = (
        build_tradable_series(bars, rule, previous_strength=lag(clamped_ibs()))
        .with_columns(
            strength=clamped_ibs(),
            previous_strength=F.expr("coalesce(previous_strength, 0.5D)"),
        )
        .running(
            price_turns=total(f"{weakness} * coalesce(signum(close - open), 0)"),
            strength_turns=total(f"{weakness} * (strength - 0.5D)"),
        )
        .with_columns(
            price_reversion=F.expr(
                f"price_turns / (bar_index + {_SMOOTHING_PRIOR_BARS})"
            ),
            strength_reversion=F.expr(
                f"strength_turns / (bar_index + {_SMOOTHING_PRIOR_BARS})"
            ),
        )
    )
    trades = closed_trades(
        positions(signals, rule, *BAR_FEATURES), instruments, "asset_class"
    )
    return trades.filter("pnl_dollars IS NOT NULL").selectExpr(
        "symbol",
        "entry_date",
        "exit_date",
        "pnl_dollars > 0 AS won",
        "asset_class",
        *BAR_FEATURES,
    )


def build_win_classifier() -> Pipeline:
    """Build a lightly regularized logistic regression that predicts `label` from the bar features and asset class."""
    hasher = FeatureHasher(
        inputCols=["asset_class", *BAR_FEATURES], outputCol="features", numFeatures=512
    )
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.001)])
