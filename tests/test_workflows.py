"""Tests for restarts, reruns and failure recovery in workflows and incremental jobs."""

import pytest

from ebbline import Rule
from ebbline.operators.bars import apply_updates
from ebbline.operators.signals import build_signal_series
from ebbline.operators.trades import backtest, totals
from ebbline.plans.maintenance import (
    merge_bar_updates,
    refresh_indicators,
    refresh_trades,
)
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.tables import read_bar_updates, read_bars, read_instruments
from tests.builders import write_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_values,
)


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward, out, monkeypatch
):
    def interrupt_upsert(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", interrupt_upsert)
        merge_bar_updates(spark, awkward, out.path)
    for _ in range(2):
        assert_matches_sql(
            merge_bar_updates(spark, awkward, out.path), awkward, "merge_bar_updates"
        )


def _read_updated_bars(spark, tables):
    return apply_updates(read_bars(spark, tables), read_bar_updates(spark, tables))


def test_incremental_indicator_refresh_matches_full_recompute(spark, awkward, out):
    changes = refresh_indicators(spark, awkward, out.path)
    assert set(collect_values(changes, "change")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert refresh_indicators(spark, awkward, out.path).count() == 0
    saved = KeyedTable(out / "indicators", "symbol", "ts").read()
    recomputed = build_signal_series(_read_updated_bars(spark, awkward), Rule()).rows
    assert_same_rows(
        collect_rows(saved), collect_rows(recomputed.select(*saved.columns))
    )


def test_incremental_trade_refresh_matches_full_recompute_when_symbol_has_no_trades_left(
    spark, awkward, out
):
    changes = refresh_trades(spark, awkward, out.path)
    assert ("UNDONE", "delete") in collect_values(changes, "symbol", "change")
    assert refresh_trades(spark, awkward, out.path).count() == 0
    recomputed = backtest(
        _read_updated_bars(spark, awkward), read_instruments(spark, awkward), Rule()
    ).trades
    assert_same_rows(
        collect_rows(KeyedTable(out / "trades", "symbol").read()),
        collect_rows(recomputed),
    )
