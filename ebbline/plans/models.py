"""Spark ML classification and clustering jobs for analyzing the backtest."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.utc import utc_date
from ebbline.operators.bars import build_bar_series
from ebbline.operators.clustering import with_cluster
from ebbline.operators.joins import attach
from ebbline.operators.performance import YEARLY_METRICS, compute_trade_statistics
from ebbline.operators.prediction import build_trade_features, build_win_classifier
from ebbline.operators.regimes import (
    STRESS_MEASURES,
    compute_market_stress,
    with_regime,
)
from ebbline.operators.series import count
from ebbline.operators.signals import build_tradable_series
from ebbline.operators.trades import closed_trades, positions
from ebbline.plans.backtests import backtest_stored_bars
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.folders import PathLike, checkpoint, get_output_folder
from ebbline.sources.tables import read_bars, read_instruments

log = logging.getLogger(__name__)

# Digits beyond this precision depend on the order in which the optimizer sums its gradients.
_PROBABILITY_DECIMALS = 6


def entry_win_model(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Train a classifier on trades closed before `cutoff` and predict win probabilities for entries on or after it.

    The model is saved to a new version folder under `win_model` and reloaded for scoring. Unless the
    training set has both wins and losses, no model is trained and every probability is 0.5.
    """
    trades = checkpoint(
        build_trade_features(
            read_bars(spark, data_dir), read_instruments(spark, data_dir), rule
        )
    )
    cutoff_date = F.lit(cutoff.isoformat()).cast("date")
    train_df = trades.filter(utc_date("exit_date") < cutoff_date).withColumn(
        "label", F.col("won").cast("double")
    )
    test_df = trades.filter(utc_date("entry_date") >= cutoff_date)
    if train_df.select("won").distinct().count() < 2:
        log.warning(
            "the trades before %s do not include both a win and a loss; no model is trained",
            cutoff,
        )
        probability = F.lit(0.5)
    else:
        models_dir = get_output_folder(spark, out_dir) / "win_model"
        model_path = str(
            models_dir
            / f"{max(map(int, filter(str.isdigit, models_dir.names())), default=-1) + 1:010d}"
        )
        build_win_classifier().fit(train_df).save(model_path)
        test_df = PipelineModel.load(model_path).transform(test_df)
        epsilon = 10.0**-_PROBABILITY_DECIMALS
        clamped = F.least(
            F.greatest(vector_to_array(F.col("probability"))[1], F.lit(epsilon)),
            F.lit(1 - epsilon),
        )
        probability = F.round(clamped, _PROBABILITY_DECIMALS)
    return test_df.select(
        "symbol", "entry_date", "won", probability.alias("win_probability")
    )


def symbol_clusters(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    rule: Rule = DEFAULT_RULE,
    clusters: int = 4,
    min_trades: int = 10,
) -> DataFrame:
    """Cluster symbols by trade frequency, holding period and win rate, so that similar symbols can share settings."""
    signals = build_tradable_series(read_bars(spark, data_dir), rule).overall(
        bars=count()
    )
    trades = closed_trades(
        positions(signals, rule, "bars"), read_instruments(spark, data_dir)
    )
    features = {
        "win_share": "count_if(pnl_dollars > 0) / count(*)",
        "mean_bars_held": "sum(exit_index - entry_index) / count(*)",
        "trade_rate": "count(*) / max(bars)",
    }
    symbol_stats = trades.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        *(F.expr(expr).alias(name) for name, expr in features.items()),
    )
    return with_cluster(
        symbol_stats.filter(f"trades >= {min_trades}").drop("trades"),
        "symbol",
        list(features),
        clusters,
    )


def market_regimes(
    spark: SparkSession, data_dir: PathLike, *, smoothing_days: int = 5
) -> DataFrame:
    """Label each market day 'calm' or 'stressed' based on recent price ranges and moves across all symbols."""
    return with_regime(
        compute_market_stress(
            build_bar_series(read_bars(spark, data_dir)), smoothing_days
        )
    )


def market_regime_performance(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Report the rule's performance in calm and stressed markets, with one row per regime.

    Each trade is assigned the regime of the last market day before its entry, or 'unknown' if there
    is none. Regimes are fitted on the full history, so the results are in-sample and not a forecast.
    """
    daily_regimes = market_regimes(spark, data_dir)
    next_date = F.coalesce(
        F.lead("market_date").over(Window.orderBy("market_date")),
        F.date_add("market_date", 1),
    )
    regime_lookup = daily_regimes.withColumn("next_date", next_date).selectExpr(
        "explode(sequence(unix_date(market_date) + 1, unix_date(next_date))) AS entry_day",
        "regime",
    )
    trades = backtest_stored_bars(spark, data_dir, rule).withColumn(
        "entry_day", F.unix_date(utc_date("entry_date"))
    )
    trade_stats = compute_trade_statistics(
        attach(trades, regime_lookup, ["entry_day"]).fillna({"regime": "unknown"}),
        ["regime"],
    )
    return (
        daily_regimes.groupBy("regime")
        .agg(
            F.count("*").alias("days"),
            *(F.avg(name).alias(name) for name in STRESS_MEASURES),
        )
        .join(trade_stats.select("regime", *YEARLY_METRICS), "regime", "full")
        .fillna(0, ["days", "trades", "total_pnl"])
    )
