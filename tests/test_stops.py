"""Test stop-loss backtests against a bar-by-bar simulation and first-passage search against a linear scan."""

from collections import defaultdict
from random import Random

import pytest

from ebbline import Rule
from ebbline.operators.passage import find_first_passage
from ebbline.plans.backtests import stop_loss_backtest
from ebbline.sources.exports import stopped_record_csv
from tests.builders import bar, read_csv_rows, write_tables
from tests.compare import query_expected_rows, collect_values


def _simulate_trades_with_stops(
    tables, rule: Rule, stop_distance: float
) -> list[tuple]:
    bars_by_symbol, trades = defaultdict(list), []
    for row in sorted(
        query_expected_rows(tables, "latest_bars"), key=lambda row: row["ts"]
    ):
        bars_by_symbol[row["symbol"]].append(
            (row["open"], row["high"], row["low"], row["close"])
        )
    for symbol, bars in bars_by_symbol.items():
        stop_prices, entry_signal, exit_signal = {}, False, False
        for index, (open_price, high, low, close) in enumerate(bars):

            def find_stopped_entries(price):
                return [
                    entry
                    for entry, stop in stop_prices.items()
                    if None not in (price, stop) and price <= stop
                ]

            def close_position(entry, price, reason):
                trades.append(
                    (
                        symbol,
                        entry,
                        index,
                        None if price is None else round(price, 2),
                        reason,
                    )
                )
                del stop_prices[entry]

            for entry in (
                list(stop_prices) if exit_signal else find_stopped_entries(open_price)
            ):
                close_position(entry, open_price, "signal" if exit_signal else "gap")
            if entry_signal and len(stop_prices) < rule.max_open_positions:
                stop_prices[index] = (
                    open_price * (1 - stop_distance)
                    if open_price and open_price > 0
                    else None
                )
            for entry in find_stopped_entries(low):
                close_position(entry, stop_prices[entry], "stop")
            ibs = (
                0
                if None in (high, low, close) or high == low
                else (close - low) / (high - low)
            )
            lows = [
                ohlc[2]
                for ohlc in bars[: index + 1][-rule.min_last_days :]
                if ohlc[2] is not None
            ]
            entry_signal = (
                ibs < rule.entry_threshold
                and len(lows) == rule.min_last_days
                and low == min(lows)
            )
            exit_signal = ibs > rule.exit_threshold
    return sorted(trades, key=lambda trade: trade[:2])


@pytest.mark.parametrize(
    ("rule", "stop_distance", "is_cut"),
    [
        (Rule(0.6, 0.5, 2, 2), 0.005, False),
        (Rule(0.7, 0.9, 1, 3), 0.01, True),
        (Rule(0.5, 1.0, 2, 2), 0.03, True),
    ],
)
def test_stop_loss_trades_match_sequential_simulation(
    spark, awkward, request, rule, stop_distance, is_cut
):
    if is_cut:
        request.getfixturevalue("as_if_huge")
    trades = stop_loss_backtest(spark, awkward, rule=rule, stop_distance=stop_distance)
    expected = _simulate_trades_with_stops(awkward, rule, stop_distance)
    assert (
        collect_values(
            trades, "symbol", "entry_index", "exit_index", "exit_price", "exit_reason"
        )
        == expected
    )
    assert {"gap", "stop"} <= {trade[-1] for trade in expected}


def test_gap_exit_frees_position_slot_before_entry_and_stop_exit_after(
    spark, tmp_path, out
):
    # Every bar but the last closes at its low, and so signals an entry.
    prices = [
        (100.0, 99.0),
        (100.0, 99.0),
        (90.0, 89.0),
        (89.0, 80.0),
        (50.0, 49.0),
        (50.0, 49.5),
    ]
    bars = [
        bar(index, open_price, open_price, low, low)
        for index, (open_price, low) in enumerate(prices)
    ]
    tables = write_tables(
        tmp_path,
        price_bars=[
            *bars,
            bar(6, 50.0, 51.0, 50.0, 51.0),
            bar(7, 10.0, 10.0, 9.0, 9.5),
        ],
    )
    stop_loss_backtest(spark, tables, out.path)
    stop_loss_backtest(
        spark, tables, out.path, rule=Rule(min_last_days=1, max_open_positions=1)
    )
    columns = ("entry_index", "exit_index", "exit_price", "pnl_dollars", "exit_reason")
    assert [
        " ".join(map(row.get, columns))
        for row in read_csv_rows(stopped_record_csv(out))
    ] == [
        "1 2 90.0 -200.0 gap",
        "2 3 88.2 -36.0 stop",
        "4 4 49.0 -20.0 stop",
        "5 7 10.0 -800.0 signal",
    ]
    with pytest.raises(ValueError, match="stop_distance"):
        stop_loss_backtest(spark, tables, stop_distance=0)


def test_multilevel_first_passage_matches_linear_scan(spark):
    rng = Random(3)
    values = {
        (symbol, position): rng.choice([None, *range(200)])
        for symbol in "AB"
        for position in range(400)
        if rng.random() < 0.8 and not 100 < position < 180
    }
    starts = [(rng.choice("AABC"), rng.randrange(400)) for _ in range(500)]
    barriers = [None, *range(-1, 9)]
    probes = [
        (symbol, start, start + rng.randrange(400), rng.choice(barriers))
        for symbol, start in starts
    ]

    def scan(symbol, start, end, barrier):
        candidates = (
            position
            for position in range(start, end)
            if None not in (values.get((symbol, position)), barrier)
        )
        return next(
            (
                position
                for position in candidates
                if values[symbol, position] <= barrier
            ),
            None,
        )

    series = spark.createDataFrame(
        [(*key, value) for key, value in values.items()],
        ["symbol", "position", "value"],
    )
    result = find_first_passage(
        spark.createDataFrame(probes, ["symbol", "start", "end", "barrier"]),
        series,
        block_rows=5,
    )
    rows = collect_values(result, "symbol", "start", "end", "barrier", "hit.position")
    assert len(rows) == len(probes) and all(hit == scan(*probe) for *probe, hit in rows)
