"""Tests for the trading rule, using scripted bars and a bar-by-bar reference simulation."""

import logging
from collections import Counter, defaultdict
from dataclasses import asdict
from random import Random

import pytest

from ebbline import Rule
from ebbline.operators.sweeps import rules_to_parameter_sets, run_parameter_sweep
from ebbline.plans.backtests import (
    backtest_trades,
    configured_backtests,
    next_open_orders,
    open_positions,
    shared_cap_backtest,
)
from ebbline.plans.portfolio import marked_equity
from ebbline.plans.tuning import parameter_sweep
from ebbline.sources.exports import trade_record_csv
from ebbline.sources.tables import TRADE_COLUMNS, read_bars, read_instruments
from tests.awkward import make_random_bars
from tests.builders import read_csv_rows, day, make_scripted_bars, write_tables
from tests.compare import (
    assert_same_rows,
    collect_rows,
    query_expected_rows,
    collect_values,
)

WARM_UP = "." * 9
BAR_SCENARIOS = {
    "too early": "b" * 9 + "s.",
    "plain": WARM_UP + "b.s.",
    "over cap": WARM_UP + "bbbbsbs.",
    "nothing to sell": WARM_UP + "ss.",
    "exit on last bar": WARM_UP + "bbs",
    "entry on last bar": WARM_UP + "b",
    "full": WARM_UP + "bbbb",
}


@pytest.fixture(scope="module")
def scripted(tmp_path_factory):
    bars = [
        row
        for symbol, script in BAR_SCENARIOS.items()
        for row in make_scripted_bars(script, symbol)
    ]
    return write_tables(tmp_path_factory.mktemp("scripted"), price_bars=bars)


def test_signals_fill_at_next_open_up_to_position_cap(spark, scripted):
    assert collect_values(
        backtest_trades(spark, scripted),
        "symbol",
        "entry_index",
        "exit_index",
        "pnl_dollars",
    ) == [
        ("over cap", 10, 14, 80.0),
        ("over cap", 11, 14, 60.0),
        ("over cap", 12, 14, 40.0),
        ("over cap", 15, 16, 20.0),
        ("plain", 10, 12, 40.0),
    ]


def test_last_bar_signals_create_pending_orders_without_fills(spark, scripted):
    position_counts = Counter(
        symbol
        for (symbol,) in collect_values(open_positions(spark, scripted), "symbol")
    )
    assert position_counts == {"exit on last bar": 2, "full": 3}
    orders_df = next_open_orders(spark, scripted).filter("action != 'none'")
    assert collect_values(orders_df, "symbol", "action", "quantity") == [
        ("entry on last bar", "buy", 1),
        ("exit on last bar", "sell", 2),
        ("full", "hold", 0),
    ]


def test_result_uses_unrounded_pnl_and_null_open_still_fills(spark, tmp_path):
    bars = make_scripted_bars(WARM_UP + "bsbsbs.")
    for bar_index, price in ((11, 110.0001), (13, None), (15, 114.0)):
        bars[bar_index]["open"] = price
    trades_df = backtest_trades(spark, write_tables(tmp_path, price_bars=bars))
    expected = [(11, 0.0, "win"), (13, None, "loss"), (15, 0.0, "loss")]
    assert collect_values(trades_df, "exit_index", "pnl_dollars", "result") == expected


def test_trade_record_is_written_in_entry_order_and_overwritten_by_empty_result(
    spark, scripted, out, caplog
):
    with caplog.at_level(logging.INFO, "ebbline"):
        backtest_trades(spark, scripted, out.path)
    assert "5 trades, 5 wins, 0 losses, 12.00 points, $240.00" in caplog.text
    saved_rows = read_csv_rows(trade_record_csv(out))
    assert list(saved_rows[0]) == ["symbol", *TRADE_COLUMNS]
    assert [row["entry_index"] for row in saved_rows] == ["10", "11", "12", "15", "10"]

    backtest_trades(spark, scripted, out.path, rule=Rule(entry_threshold=0))
    assert trade_record_csv(out).read().count() == 0


def test_runs_parameter_set_with_zero_position_cap(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        price_bars=make_scripted_bars(BAR_SCENARIOS["plain"]),
        parameter_sets=[
            {"set_id": cap, **asdict(Rule()), "max_open_positions": cap}
            for cap in (0, 1)
        ],
        run_configs=[
            {"config_id": set_id, "symbol": "A", "set_id": set_id} for set_id in (0, 1)
        ],
    )
    assert collect_values(
        configured_backtests(spark, tables_dir), "config_id", "status"
    ) == [(0, "no_trades"), (1, "ok")]


def test_sweep_handles_many_parameter_sets(spark, tmp_path):
    parameter_sets = [
        {"set_id": set_id, **asdict(Rule(entry_threshold=set_id / 20_000))}
        for set_id in range(12_000)
    ]
    tables_dir = write_tables(
        tmp_path,
        price_bars=make_scripted_bars("." * 9 + "bs."),
        parameter_sets=parameter_sets,
    )
    result_df = parameter_sweep(spark, tables_dir)
    assert collect_values(result_df, "set_id", "trades") == [
        (set_id, int(set_id > 200)) for set_id in range(12_000)
    ]


def _simulate_positions(bars, rule):
    """Return the (entry, exit) bar indices of each trade in one series, and the open position count per bar."""
    open_entries, trades, exposure = [], [], []
    for i, row in enumerate(bars):
        exposure.append(len(open_entries))
        lows = [bar["low"] for bar in bars[max(0, i + 1 - rule.min_last_days) : i + 1]]
        is_rolling_low = (
            len(lows) == rule.min_last_days
            and None not in lows
            and row["low"] == min(lows)
        )
        if row["ibs"] > rule.exit_threshold and row is not bars[-1]:
            trades += [(entry, i + 1) for entry in open_entries]
            open_entries = []
        if row["ibs"] < rule.entry_threshold and is_rolling_low:
            open_entries = [*open_entries, i + 1][: rule.max_open_positions]
    return trades, exposure


def _group_bars_by_series(tables_dir):
    bars_by_symbol = defaultdict(list)
    for row in sorted(
        query_expected_rows(tables_dir, "flagged_bars"), key=lambda row: row["ts"]
    ):
        bars_by_symbol[row["symbol"]].append(row)
    return bars_by_symbol


@pytest.mark.usefixtures("as_if_huge")
def test_random_rule_trades_match_reference_simulation(spark, awkward):
    rng = Random(5)
    rules = {
        set_id: Rule(
            rng.random(), rng.choice((0.1, 0.5, 0.9)), window, rng.randint(1, 6)
        )
        for set_id, window in enumerate((1, 2, 7, 30) * 7)
    }
    trades_df = run_parameter_sweep(
        read_bars(spark, awkward),
        read_instruments(spark, awkward),
        rules_to_parameter_sets(spark, rules),
    ).trades
    expected = [
        (symbol, set_id, *trade)
        for symbol, bars in _group_bars_by_series(awkward).items()
        for set_id, rule in rules.items()
        for trade in _simulate_positions(bars, rule)[0]
    ]
    assert len(expected) > 1_000
    assert collect_values(
        trades_df, "symbol", "set_id", "entry_index", "exit_index"
    ) == sorted(expected)


def test_positions_match_reference_when_thresholds_overlap(spark, awkward):
    rule = Rule(entry_threshold=0.7, min_last_days=2, max_open_positions=4)
    expected = [
        (symbol, row["ts"], position_count)
        for symbol, bars in _group_bars_by_series(awkward).items()
        for row, position_count in zip(
            bars, _simulate_positions(bars, rule)[1], strict=True
        )
    ]
    assert collect_values(
        marked_equity(spark, awkward, rule=rule), "symbol", "ts", "positions"
    ) == sorted(expected)


def _expected_admission_decisions(tables_dir, exchanges, exchange_cap):
    bars_by_symbol = _group_bars_by_series(tables_dir)
    signals = [
        row
        for bars in bars_by_symbol.values()
        for row in bars[:-1]
        if row["signal_entry"] or row["signal_exit"]
    ]
    open_entries, decisions = [], []
    for row in sorted(
        signals,
        key=lambda row: (
            row["next_ts"],
            row["signal_entry"],
            row["ibs"],
            row["symbol"],
        ),
    ):
        symbol, exchange = row["symbol"], exchanges.get(row["symbol"], "unknown")
        open_entries = [
            entry
            for entry in open_entries
            if not entry["exit_ts"]
            and bars_by_symbol[entry["symbol"]][-1]["ts"] >= row["next_ts"]
        ]
        symbol_entries = [entry for entry in open_entries if entry["symbol"] == symbol]
        if row["signal_exit"]:
            for entry in symbol_entries:
                entry["exit_ts"] = row["next_ts"]
            continue
        at_exchange_cap = (
            sum(entry["exchange"] == exchange for entry in open_entries) == exchange_cap
        )
        decision = (
            "symbol_cap"
            if len(symbol_entries) == 3
            else "exchange_cap" if at_exchange_cap else "filled"
        )
        decisions.append(
            {
                "symbol": symbol,
                "fill_ts": row["next_ts"],
                "exchange": exchange,
                "decision": decision,
                "exit_ts": None,
            }
        )
        open_entries += decisions[-1:] if decision == "filled" else []
    return decisions


@pytest.mark.parametrize("is_cut", [False, True])
def test_shared_cap_decisions_match_sequential_reference(
    spark, tmp_path, request, is_cut
):
    if is_cut:
        request.getfixturevalue("as_if_huge")
    rng = Random(2)
    bars = make_scripted_bars(WARM_UP + "bbbb" + "." * 40, "never sold")
    for i in range(60):
        bars += make_random_bars(
            rng, f"S{i}", [day(n) for n in range(rng.randint(15, 120))]
        )
    exchanges = {f"S{i}": "EAST" for i in range(8)} | dict.fromkeys(
        ("never sold", "S8", "S9"), "WEST"
    )
    instruments = [
        {"symbol": symbol, "exchange": exchange}
        for symbol, exchange in exchanges.items()
    ]
    tables_dir = write_tables(tmp_path, price_bars=bars, instruments=instruments)
    expected = _expected_admission_decisions(tables_dir, exchanges, exchange_cap=5)
    assert {row["decision"] for row in expected} == {
        "filled",
        "symbol_cap",
        "exchange_cap",
    }
    assert_same_rows(collect_rows(shared_cap_backtest(spark, tables_dir)), expected)
