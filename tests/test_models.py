"""Tests for fitted models, using closed-form solutions, held-out trades and synthetic data with known structure."""

from collections import defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbline.operators.clustering import with_cluster
from ebbline.plans.models import (
    entry_win_model,
    market_regime_performance,
    market_regimes,
    symbol_clusters,
)
from ebbline.session import session_settings
from tests.builders import bar, day, make_scripted_bars, write_tables
from tests.compare import collect_rows, query_expected_rows, collect_values


def _get_observations_by_symbol(tables):
    observations = defaultdict(list)
    for row, next_row in pairwise(
        sorted(
            query_expected_rows(tables, "flagged_bars"),
            key=lambda row: (row["symbol"], row["ts"]),
        )
    ):
        if None in (
            row["next_ts"],
            row["min_last_days"],
            row["high"],
            row["close"],
            next_row["open"],
            next_row["close"],
        ):
            continue
        if (
            row["high"] > row["low"] <= row["close"] <= row["high"]
            and min(next_row["open"], next_row["close"]) > 0
        ):
            is_at_low = row["low"] <= row["min_last_days"]
            observations[row["symbol"]].append(
                (1, row["ibs"], is_at_low, next_row["close"] / next_row["open"] - 1)
            )
    return {
        symbol: np.array(rows)
        for symbol, rows in observations.items()
        if len(rows) >= 30
    }


def test_win_model_outperforms_base_rate_on_held_out_trades(spark, data_sets, out):
    tables = data_sets / "sf0.1"
    predictions = entry_win_model(spark, tables, out.path).toArrow().to_pandas()
    train_trades = query_expected_rows(
        tables,
        "closed_trades",
        "pnl > 0 AS won",
        "pnl IS NOT NULL AND exit_date < '2025-07-01'",
    )
    test_trades = query_expected_rows(
        tables, "closed_trades", "1", "pnl IS NOT NULL AND entry_date >= '2025-07-01'"
    )
    won = predictions["won"]
    probability = predictions["win_probability"]

    def log_loss(predicted):
        return -np.log(np.where(won, predicted, 1 - predicted)).mean()

    assert len(predictions) == len(test_trades)
    assert probability.between(0, 1, inclusive="neither").all()
    assert (probability.rank()[won].mean() - (won.sum() + 1) / 2) / (~won).sum() >= 0.55
    assert log_loss(probability) < log_loss(
        np.mean([row["won"] for row in train_trades])
    )
    assert (out / "win_model").names() == ["0000000000"]


def test_win_probabilities_have_no_lookahead_bias(spark, awkward, tmp_path):
    modified_from = day(500)
    bars = pq.read_table(awkward / "price_bars.parquet").to_pylist()
    modified_bars = [
        (
            {**row, "open": 70.0, "close": row["high"]}
            if row["ts"] >= modified_from
            else row
        )
        for row in bars
    ]
    results = []
    for i, rows in enumerate((bars, modified_bars)):
        predictions_df = entry_win_model(
            spark,
            write_tables(tmp_path / str(i), price_bars=rows),
            cutoff=date(2024, 6, 1),
        )
        probabilities = collect_values(
            predictions_df, "entry_date", "symbol", "win_probability"
        )
        results.append([row for row in probabilities if row[0] <= modified_from])
    assert len({row[2] for row in results[0]}) > 5
    assert set(results[0]) <= set(results[1])


def test_win_probability_defaults_to_half_without_both_training_classes(
    spark, tmp_path
):
    tables = write_tables(tmp_path, price_bars=make_scripted_bars("." * 9 + "bs..bs."))
    assert collect_values(
        entry_win_model(spark, tables, cutoff=day(13).date()), "won", "win_probability"
    ) == [(True, 0.5)]


def test_clusters_are_compact_converged_and_deterministic(spark, market):
    rows = collect_values(symbol_clusters(spark, market), "*")
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points /= points.std(axis=0)
    squared_distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=0) == labels).all()
    assert (
        squared_distances.min(axis=0).sum()
        <= 0.65 * len(points) * points.var(axis=0).sum()
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_values(symbol_clusters(spark, market), "*") == rows


def test_cluster_features_match_per_symbol_trade_statistics(spark, awkward):
    trades_by_symbol = defaultdict(list)
    for row in query_expected_rows(awkward, "closed_trades"):
        won = (row["pnl"] or 0) > 0
        trades_by_symbol[row["symbol"]].append(
            (won, row["exit_index"] - row["entry_index"], row["series_bars"])
        )
    rows = collect_values(symbol_clusters(spark, awkward), "*")
    assert [row[0] for row in rows] == sorted(
        symbol for symbol in trades_by_symbol if len(trades_by_symbol[symbol]) >= 10
    )
    for symbol, *features, _ in rows:
        win_rate, avg_bars_held, bar_count = np.mean(trades_by_symbol[symbol], axis=0)
        assert features == pytest.approx(
            [win_rate, avg_bars_held, len(trades_by_symbol[symbol]) / bar_count]
        )


@pytest.mark.parametrize(
    "values", [[1.0] * 9, [1.0] * 50 + [2.0, 9.0], [0.0] * 300 + [1e-3, 1.0, 1e3]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    points_df = spark.createDataFrame(
        [(i, value, 7.0) for i, value in enumerate(values)],
        "key int, x double, still double",
    )
    assignments = set(
        collect_values(
            with_cluster(points_df, "key", ["x", "still"], 4), "cluster", "x"
        )
    )
    assert sorted(cluster for cluster, _ in assignments) == list(
        range(len(set(values)))
    )


def test_detects_high_volatility_period_and_assigns_regime_to_every_trade(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    volatile_days = range(120, 170)
    bars = []
    for symbol_id in range(15):
        price = 100.0
        for i in range(260):
            prices = price * np.exp(
                rng.normal(
                    0, 0.001 * (1 + symbol_id) * (3 if i in volatile_days else 1), 8
                ).cumsum()
            )
            bars.append(
                bar(
                    i,
                    prices[0],
                    prices.max(),
                    prices.min(),
                    price := prices[-1],
                    symbol=f"S{symbol_id}",
                )
            )
    tables = write_tables(tmp_path, price_bars=bars)
    stressed_dates = {
        row["market_date"]
        for row in collect_rows(market_regimes(spark, tables))
        if row["regime"] == "stressed"
    }
    assert len(stressed_dates ^ {day(i).date() for i in volatile_days}) <= 6

    stats_by_regime = {
        row["regime"]: row
        for row in collect_rows(market_regime_performance(spark, tables))
    }
    signal_dates = [
        row["day"]
        for row in query_expected_rows(
            tables, "closed_trades", "entry_date::DATE - 1 AS day"
        )
    ]
    assert stats_by_regime["stressed"]["trades"] == sum(
        signal_date in stressed_dates for signal_date in signal_dates
    )
    assert stats_by_regime["calm"]["trades"] == sum(
        signal_date not in stressed_dates for signal_date in signal_dates
    )


def test_clustering_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("ebbline.operators.clustering._MAX_ITERATIONS", 1)
    monkeypatch.setattr("ebbline.operators.clustering._MAX_SEEDS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        with_cluster(spark.range(200).selectExpr("id", "sqrt(id) AS x"), "id", ["x"], 4)


def test_regimes_cover_every_market_day_and_are_robust_to_single_outlier(
    spark, tmp_path
):
    def make_bar(day_index, symbol, price_range):
        return bar(
            day_index,
            100.0,
            100.0 + price_range,
            100.0,
            100.0 + price_range * (day_index % 2),
            symbol=symbol,
        )

    bars = [
        make_bar(i, symbol, 4 if i > 40 else 1)
        for i in range(1, 50)
        for symbol in "ABCD"
    ]
    bars += [make_bar(i, "BAD", 9000 if i == 11 else 1) for i in range(1, 50)]
    bars += [bar(0), make_bar(60, "FLAT", 0)]
    regime_by_date = dict(
        collect_values(
            market_regimes(spark, write_tables(tmp_path, price_bars=bars)),
            "market_date",
            "regime",
        )
    )
    assert regime_by_date.keys() == {row["ts"].date() for row in bars}
    assert [regime_by_date[day(i).date()] for i in (0, 11, 12, 49)] == [
        "calm",
        "calm",
        "calm",
        "stressed",
    ]
