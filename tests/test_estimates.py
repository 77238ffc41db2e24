"""Tests that approximate percentiles and bootstrap estimates stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from ebbline.operators.bootstrap import (
    bootstrap_mean_intervals,
    sample_shard_draw_counts,
)
from ebbline.plans.risk import bootstrap_mean_pnl, pnl_tail_quantiles
from ebbline.sources.tables import read_trade_records
from tests.builders import make_run_trades, write_tables
from tests.compare import collect_rows, query_expected_rows, collect_values


def _assert_percentiles(rows, values_by_group, rank_error, percentiles):
    assert len(rows) == len(values_by_group) * percentiles
    for *group_key, percentile, count, estimate in rows:
        values = np.array(values_by_group[tuple(group_key)])
        assert count == len(values)
        assert estimate in values
        assert np.mean(values < estimate) <= percentile / 100 + rank_error
        assert np.mean(values <= estimate) >= percentile / 100 - rank_error


@pytest.fixture(params=["awkward", "large"])
def tables(request, awkward, data_sets):
    return awkward if request.param == "awkward" else data_sets / "sf0.1"


def test_pnl_percentiles_are_within_rank_error(spark, tables):
    asset_classes = dict(
        collect_values(
            spark.read.parquet(f"{tables}/instruments.parquet"), "symbol", "asset_class"
        )
    )
    pnl_by_group = defaultdict(list)
    for row in query_expected_rows(
        tables, "recorded_trades", "symbol, pnl_dollars", "pnl IS NOT NULL"
    ):
        for group_key in (
            ("total", "all"),
            ("class", asset_classes.get(row["symbol"]) or "unknown"),
        ):
            pnl_by_group[group_key].append(row["pnl_dollars"])
    _assert_percentiles(
        collect_values(pnl_tail_quantiles(spark, tables), "*"),
        pnl_by_group,
        0.001,
        percentiles=5,
    )


def _assert_confidence_interval(row, pnls):
    means = (
        np.random.default_rng(0)
        .choice(np.rint(np.array(pnls) * 100), (8_000, len(pnls)))
        .mean(axis=1)
        / 100
    )
    ci_low_min, ci_low_max, ci_high_min, ci_high_max = np.quantile(
        means, [0.005, 0.06, 0.94, 0.995]
    )
    assert (row["trades"], row["avg_pnl"]) == (len(pnls), pytest.approx(np.mean(pnls)))
    assert ci_low_min <= row["ci_low"] <= ci_low_max
    assert ci_high_min <= row["ci_high"] <= ci_high_max


@pytest.mark.parametrize("data_set", ["awkward", "market"])
def test_bootstrap_intervals_match_brute_force_resampling(spark, request, data_set):
    tables = request.getfixturevalue(data_set)
    pnl_by_run = defaultdict(list)
    for row in query_expected_rows(
        tables, "recorded_trades", "run_id, pnl_dollars", "pnl IS NOT NULL"
    ):
        pnl_by_run[row["run_id"]].append(row["pnl_dollars"])
    intervals = collect_rows(bootstrap_mean_pnl(spark, tables))
    assert {row["run_id"] for row in intervals} == {
        run_id for run_id, pnls in pnl_by_run.items() if len(pnls) >= 30
    }
    for row in intervals:
        _assert_confidence_interval(row, pnl_by_run[row["run_id"]])


def test_sharded_bootstrap_resamples_entire_run_regardless_of_row_order(
    spark, tmp_path
):
    normal_pnls = np.random.default_rng(1).normal(3, 50, 700).round(2).tolist()
    pnl_by_run = {1: [1.0] * 899 + [90_000.0], 2: normal_pnls, 3: [0.07] * 400}
    tables = write_tables(
        tmp_path,
        trade_records=[
            trade for run in pnl_by_run.items() for trade in make_run_trades(*run)
        ],
    )
    trades_df = read_trade_records(spark, tables)
    baseline_df, repartitioned_df = (
        bootstrap_mean_intervals(df, 0.95, 1000, 30, shard_size=100)
        for df in (trades_df, trades_df.repartition(7))
    )
    assert collect_values(baseline_df, "*") == collect_values(repartitioned_df, "*")
    assert baseline_df.count() == len(pnl_by_run)
    for row in collect_rows(baseline_df):
        _assert_confidence_interval(row, pnl_by_run[row["run_id"]])


@pytest.mark.parametrize("shard_size", [1, 7, 50, 51, 1000])
def test_shard_draw_counts_sum_to_trade_count(shard_size):
    shard_sizes = np.bincount(np.arange(101) // shard_size)
    draw_counts = np.array(
        [
            sample_shard_draw_counts(-3, 101, shard, shard_size, 4000)
            for shard in range(len(shard_sizes))
        ]
    )
    assert (draw_counts.sum(axis=0) == 101).all()
    assert draw_counts.mean(axis=1) == pytest.approx(shard_sizes, rel=0.07)
    assert draw_counts.var(axis=1) == pytest.approx(
        shard_sizes * (1 - shard_sizes / 101), rel=0.15
    )
