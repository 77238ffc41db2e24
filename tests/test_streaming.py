"""Test that streaming results are unaffected by micro-batch boundaries and mid-batch failures."""

from functools import partial
from pathlib import Path

from ebbline.plans.ingest import import_bar_files
from ebbline.session import session_settings
from ebbline.sources.keyed import BUCKETS_SETTING
from ebbline.sources.tables import (
    EXTRA_BAR_COLUMNS,
    PRICE_COLUMNS,
    read_bars,
    read_instruments,
)
from ebbline.streaming.minutes import LiveMinuteBars
from ebbline.streaming.stores import LiveBarStore, LiveImport
from ebbline.streaming.totals import LiveRunTotals, stream_run_totals
from ebbline.streaming.trading import LivePositions, LiveSignals, stream_positions
from tests.builders import (
    bar,
    day,
    list_files,
    make_scripted_bars,
    write_table,
    write_tables,
)
from tests.compare import assert_matches_sql, query_expected_rows, collect_values
from tests.feeds import deliver, split_into_deliveries, run_with_injected_failure


def test_live_import(awkward, out, monkeypatch):
    job = run_with_injected_failure(
        lambda: LiveImport(out),
        split_into_deliveries(awkward, "bar_files"),
        monkeypatch,
        "bars",
    )
    assert_matches_sql(
        job.store.bars.read().drop("other_columns"), awkward, "import_bar_files"
    )
    invalid_line_count = sum(
        row["data_lines"] - row["good_lines"]
        for row in query_expected_rows(awkward, "validate_bar_files")
    )
    assert (
        job.store.quarantine.read().filter("line_no IS NOT NULL").count()
        == invalid_line_count
    )


def test_live_bar_store(spark, awkward, out, monkeypatch):
    LiveBarStore(out).store.start_from(read_bars(spark, awkward, *EXTRA_BAR_COLUMNS))
    job = run_with_injected_failure(
        lambda: LiveBarStore(out),
        split_into_deliveries(awkward, "bar_updates"),
        monkeypatch,
    )
    bars = job.store.bars().select(
        "symbol", "ts", *PRICE_COLUMNS, "volume", "fetched_at", "origin"
    )
    assert_matches_sql(bars, awkward, "merge_bar_updates")


def test_small_batches_with_restart_leave_one_file_per_partition(spark, awkward, out):
    LiveBarStore(out).store.start_from(read_bars(spark, awkward, *EXTRA_BAR_COLUMNS))
    for batch_number, rows in enumerate(
        split_into_deliveries(awkward, "bar_updates", parts=18), 1
    ):
        write_table(out.path / "feed", "bar_updates", rows, f"part{batch_number}")
        if batch_number in (11, 18):
            LiveBarStore(out).catch_up(out / "feed", files_per_batch=1)
    store = LiveBarStore(out).store
    partitions = [Path(path).parts[-3:-1] for path in store.table.read().inputFiles()]
    assert len(partitions) == len(set(partitions))
    bars = store.bars().select(
        "symbol", "ts", *PRICE_COLUMNS, "volume", "fetched_at", "origin"
    )
    assert_matches_sql(bars, awkward, "merge_bar_updates")


def test_stream_resumes_from_batch_imported_store(spark, awkward, tmp_path, out):
    *imported, streamed = split_into_deliveries(awkward, "bar_files")
    for batch_number, files in enumerate(imported):
        import_bar_files(
            spark,
            write_table(tmp_path / str(batch_number), "bar_files", files),
            out.path,
        )
    deliver(LiveImport(out), streamed)
    assert LiveImport(out).store.files.read().count() == sum(
        map(len, [*imported, streamed])
    )
    assert_matches_sql(
        LiveImport(out).store.bars.read().drop("other_columns"),
        awkward,
        "import_bar_files",
    )


def test_live_minute_bars(awkward, out, monkeypatch):
    deliveries = split_into_deliveries(awkward, "ticks", "received_at")
    job = run_with_injected_failure(
        lambda: LiveMinuteBars(out), deliveries, monkeypatch, "ticks_set_aside"
    )
    assert_matches_sql(job.bars(), awkward, "stream_minute_bars")
    assert (
        job.finished.read(through=1).count()
        < job.finished.read().count()
        < job.bars().count()
    )
    quarantine_reasons = collect_values(job.set_aside.read(), "reason")
    assert set(quarantine_reasons) == {("late",), ("invalid_price",)}
    accepted_count = sum(
        tick_count for (tick_count,) in collect_values(job.bars(), "tick_count")
    )
    assert accepted_count + len(quarantine_reasons) == len(
        {row["tick_id"] for rows in deliveries for row in rows}
    )


def test_live_run_totals(awkward, out, monkeypatch):
    job = run_with_injected_failure(
        lambda: LiveRunTotals(out),
        split_into_deliveries(awkward, "trade_records"),
        monkeypatch,
    )
    assert_matches_sql(job.totals.read(), awkward, "stream_run_totals")
    assert any(
        path.suffix == ".changelog" for path in list_files(out / "stream_progress")
    )


def test_live_positions_when_fetch_spans_batches(spark, awkward, out, monkeypatch):
    instruments = read_instruments(spark, awkward)
    deliveries = split_into_deliveries(awkward, "price_bars", "fetched_at", parts=4)
    assert deliveries[1][-1]["fetched_at"] == deliveries[2][0]["fetched_at"]
    with session_settings(spark, {BUCKETS_SETTING: "5"}):
        job = run_with_injected_failure(
            partial(LivePositions, out, instruments), deliveries, monkeypatch, "ledger"
        )
        deliver(job, [], is_complete=True)
    assert_matches_sql(job.ledger.read(), awkward, "stream_positions")


def test_unfilled_signals_and_open_positions_survive_restarts(spark, awkward, out):
    bars = make_scripted_bars("." * 9 + "bs.")
    ledger_snapshots = []
    for rows in (bars[:10], bars[10:11], bars[11:]):
        job = LivePositions(out, read_instruments(spark, awkward))
        deliver(job, rows, is_complete=True)
        ledger_snapshots.append(
            collect_values(job.ledger.read(), "entry_index", "exit_index", "status")
        )
    assert ledger_snapshots == [[], [(10, None, "open")], [(10, 11, "closed")]]


def test_corrections_and_late_bars_are_quarantined_without_retracting_signals(out):
    job = LiveSignals(out)
    deliver(job, [bar(0, 1.0, 2.0, 1.0, 2.0), bar(2, 1.0, 2.0, 1.0, 1.5)])
    late_bars = [
        bar(0, 1.0, 2.0, 1.0, 1.0, fetched_at=day(9)),
        bar(1, 1.0, 2.0, 1.0, 2.0, fetched_at=day(9)),
    ]
    deliver(job, [*late_bars, bar(8, 1.0, 2.0, 1.0, 2.0)], is_complete=True)
    assert collect_values(job.signals.read(), "ts", "tag") == [
        (day(0), "exit"),
        (day(8), "exit"),
    ]
    assert collect_values(job.set_aside.read(), "ts") == [(day(0),), (day(1),)]


def test_out_of_order_fetch_emits_all_signals_and_rewrites_only_affected_bucket(
    spark, out
):
    job = LiveSignals(out)
    with session_settings(spark, {BUCKETS_SETTING: "64"}):
        deliver(job, make_scripted_bars("..", "IDLE"), is_complete=True)
    fetched_bars = [{**row, "fetched_at": day(9)} for row in make_scripted_bars("ssss")]
    deliver(job, fetched_bars[2:])
    deliver(job, fetched_bars[:2], is_complete=True)
    assert collect_values(job.signals.read(), "ts") == [
        (day(offset),) for offset in range(4)
    ]
    assert set(
        collect_values(
            spark.read.parquet(str(job.remembered.versions()[-1].folder)), "symbol"
        )
    ) == {("A",)}


def test_replay_into_same_folder_is_idempotent(spark, awkward, out):
    for _ in range(2):
        assert_matches_sql(
            stream_run_totals(spark, awkward, out.path, deliveries=3),
            awkward,
            "stream_run_totals",
        )


def test_ledger_update_uses_only_entry_signals_and_recent_bars(
    spark, tmp_path, out, monkeypatch
):
    indexes_by_batch = []
    original_act = LivePositions.act

    def spy_act(job, bars, version):
        indexes_by_batch.append(
            [index for (index,) in collect_values(bars, "bar_index")]
        )
        original_act(job, bars, version)

    monkeypatch.setattr(LivePositions, "act", spy_act)
    tables = write_tables(
        tmp_path, price_bars=make_scripted_bars("." * 20 + "b..s" + "." * 77)
    )
    assert_matches_sql(
        stream_positions(spark, tables, out.path), tables, "stream_positions"
    )
    last_index = indexes_by_batch[0][-1]
    assert last_index > 40 and indexes_by_batch[0] == [
        20,
        *range(last_index - 9, last_index + 1),
    ]
