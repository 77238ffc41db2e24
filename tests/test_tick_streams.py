"""Test streaming jobs with time-based state: output, emission timing and consistency across restarts and batching."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ebbline import Rule
from ebbline.streaming.bursts import LiveTickBursts
from ebbline.streaming.fills import LiveSignalFills
from ebbline.streaming.silences import LiveSilenceAlerts
from tests.builders import START, write_table
from tests.compare import assert_matches_sql, collect_values
from tests.feeds import deliver, split_into_deliveries, run_with_injected_failure


def _at(offset_seconds: float):
    return START + timedelta(seconds=offset_seconds)


def _make_tick(
    offset_seconds: float,
    price: float = 1.0,
    symbol: str = "A",
    delay: float = 0,
    quantity: int = 1,
) -> dict:
    timestamps = {"ts": _at(offset_seconds), "received_at": _at(offset_seconds + delay)}
    return {
        "tick_id": int(offset_seconds * 1e6) + ord(symbol),
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        **timestamps,
    }


@pytest.mark.parametrize(
    ("new_job", "lost_table", "name"),
    [
        (LiveSignalFills, "recent_minutes", "stream_signal_fills"),
        (LiveTickBursts, "cells_ahead_of_the_clock", "stream_tick_bursts"),
    ],
)
def test_output_is_exactly_once_after_failure_in_either_query(
    awkward, out, monkeypatch, new_job, lost_table, name
):
    *deliveries, last_delivery = split_into_deliveries(awkward, "ticks", "received_at")
    job = run_with_injected_failure(
        lambda: new_job(out), deliveries, monkeypatch, lost_table
    )
    original_apply = job.follower.apply

    def apply_and_fail(batch, version):
        original_apply(batch, version)
        raise OSError("made-up failure")

    job.follower.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        deliver(job, last_delivery)
    assert job.follower.table.read().count() > 0
    new_job(out).close(out / "feed")
    assert_matches_sql(job.follower.table.read(), awkward, name)
    assert set(collect_values(job.set_aside.read(), "reason")) == {
        ("late",),
        ("invalid_price",),
    }


def test_late_tick_merges_bursts_and_future_dated_tick_does_not_close_them(out):
    job = LiveTickBursts(out)
    deliver(
        job,
        [
            _make_tick(0, 5.0),
            _make_tick(60, 7.0),
            _make_tick(90.000001),
            _make_tick(90_000, delay=-89_900),
        ],
    )
    assert job.bursts.read().count() == 0
    deliver(
        job,
        [_make_tick(30, 9.0, delay=600), _make_tick(75, delay=601), _make_tick(5000)],
    )
    expected_bursts = [
        (_at(0), _at(60), 5, 9, 7, 3),
        (_at(90.000001), _at(90.000001), 1, 1, 1, 1),
    ]
    assert (
        collect_values(
            job.bursts.read(),
            "start_ts",
            "end_ts",
            "open",
            "high",
            "close",
            "tick_count",
        )
        == expected_bursts
    )

    job.close(out / "feed")
    deliver(job, [_make_tick(6000)])
    assert collect_values(job.bursts.read(), "start_ts")[2:] == [
        (_at(5000),),
        (_at(90_000),),
    ]
    assert collect_values(job.set_aside.read(), "ts", "reason") == [
        (_at(75), "late"),
        (_at(6000), "feed_closed"),
    ]


def test_signals_are_emitted_and_evicted_from_state_when_windows_close(out):
    job = LiveSignalFills(out, Rule(entry_threshold=0))
    exit_signal_ticks = [
        _make_tick(0, 1.0),
        _make_tick(59, 2.0),
        _make_tick(0, 1.0, "B"),
        _make_tick(1, 2.0, "B"),
    ]
    fill_window_ticks = [
        _make_tick(60, 4.0, quantity=3),
        _make_tick(120, 99.0, quantity=-1),
        _make_tick(359.999999, 8.0),
        _make_tick(360, 99.0),
    ]
    deliver(job, exit_signal_ticks + fill_window_ticks)
    assert job.fills.read().count() == 0

    write_table(
        out.path / "feed",
        "ticks",
        [_make_tick(60 * minute, symbol="C") for minute in range(10, 500)],
    )
    for query in job.start_both(out / "feed"):
        query.processAllAvailable()
        query.stop()
    assert collect_values(job.fills.read(), "*") == [
        ("A", _at(0), "exit", 3, _at(60), 4, 5),
        ("B", _at(0), "exit", 0, None, None, None),
    ]
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        < 10
    )


def test_silence_alerts_recover_from_mid_batch_failure(awkward, out, monkeypatch):
    deliveries = split_into_deliveries(awkward, "ticks", "received_at", parts=4)
    job = run_with_injected_failure(
        lambda: LiveSilenceAlerts(out), deliveries, monkeypatch, "alerts"
    )
    assert_matches_sql(job.silences(), awkward, "stream_feed_silences")


def test_alert_fires_one_microsecond_after_timeout_and_resolves_on_next_tick(out):
    steps = [
        ([_make_tick(0), _make_tick(1800, symbol="B")], []),
        (
            [_make_tick(1800, symbol="C"), _make_tick(1800.000001, symbol="B")],
            [("A", "silent", 1800.000001)],
        ),
        ([_make_tick(3600)], [("A", "resumed", 3600)]),
        (
            [_make_tick(3600.000001, symbol="B")],
            [("A", "resumed", 3600), ("C", "silent", 1800.000001)],
        ),
    ]
    for ticks, expected in steps:
        deliver(LiveSilenceAlerts(out), ticks)
        assert (
            collect_values(
                LiveSilenceAlerts(out).silences(), "symbol", "status", "silent_seconds"
            )
            == expected
        )
