"""Tests for importing and downloading bars. All CSV content, including the malformed cases, is synthetic."""

from datetime import UTC, date, datetime

import pandas as pd
import pytest

from ebbline.plans.history import (
    download_provider_history,
    extract_requested_history,
    read_history,
)
from ebbline.plans.ingest import import_bar_files, load_csv_folder, validate_bar_files
from ebbline.plans.onboarding import add_csv_bars
from ebbline.session import session_settings
from ebbline.sources.saved import SavedTable
from ebbline.sources.tables import InputError, read_bars
from tests.builders import day, make_scripted_bars, write_tables
from tests.compare import collect_values

CSV_HEADER = "Date,Open,High,Low,Close"


def _make_download(file_id, symbol, *lines):
    return {
        "file_id": file_id,
        "symbol": symbol,
        "fetched_at": day(file_id),
        "content": "\n".join(lines),
    }


def test_incremental_import_replaces_only_symbols_with_newer_valid_file(
    spark, tmp_path, out
):
    csv_lines = (CSV_HEADER, "2024-01-01,1,1,1,1", "2024-01-02,1,1,1,1")
    first_batch = [
        _make_download(5 + i, symbol, *csv_lines) for i, symbol in enumerate("ABCD")
    ]
    second_batch = [
        _make_download(9, "A", *csv_lines[:2]),
        _make_download(10, "B", ""),
        _make_download(1, "C", *csv_lines[:2]),
    ]
    import_bar_files(
        spark, write_tables(tmp_path / "first", bar_files=first_batch), out.path
    )
    bars_df = import_bar_files(
        spark, write_tables(tmp_path / "second", bar_files=second_batch), out.path
    )
    bar_counts = collect_values(
        bars_df.groupBy("symbol", "file_id").count(), "symbol", "file_id", "count"
    )
    assert bar_counts == [("A", 9, 1), ("B", 6, 2), ("C", 7, 2), ("D", 8, 2)]


def test_download_deduplicates_requests_retries_and_reports_status(
    spark, tmp_path, out
):
    call_log = tmp_path / "calls.txt"

    def fake_provider(symbol, lookback, start, end, interval):
        with call_log.open("a") as log_file:
            print(symbol, lookback, start, end, interval, file=log_file)
        if (
            symbol == "DOWN"
            or symbol == "FLAKY"
            and call_log.read_text().count("FLAKY") == 1
        ):
            raise ConnectionError("no answer")
        timestamps = pd.date_range(
            "2024-01-01", periods=0 if symbol == "GONE" else 2, tz="America/New_York"
        )
        return pd.DataFrame(
            {"Open": 1.0, "Close": float("inf"), "Volume": 7}, index=timestamps[::-1]
        )

    date_range = {"start_date": date(2024, 1, 1), "end_date": date(2024, 2, 1)}
    requests = [
        {"symbol": "A"},
        {"symbol": "A", "lookback": "1y", **date_range},
        {"symbol": "FLAKY", **date_range},
    ]
    requests += [
        {"symbol": "GONE"},
        {"symbol": "DOWN"},
        {"symbol": "A", "lookback": "1Y"},
    ]
    tables = write_tables(
        tmp_path,
        run_configs=[{"config_id": i, **row} for i, row in enumerate(requests)],
    )
    status_df = download_provider_history(
        spark, tables, out.path, provider=fake_provider
    )
    assert [
        row[1:] for row in collect_values(status_df, "config_id", "status", "bars")
    ] == [
        *[("saved", 2)] * 3,
        ("no_data", 0),
        ("failed", 0),
        ("bad_lookback", 0),
    ]
    calls = call_log.read_text().splitlines()
    assert calls.count("A 1y None None 1d") == 1
    assert calls.count("FLAKY None 2024-01-01 2024-02-01 1d") == 2
    saved_bars = collect_values(
        read_history(spark, out.path, 1), "ts", "open", "close", "volume"
    )
    assert saved_bars == [
        (datetime(2024, 1, day_of_month, 5, tzinfo=UTC), 1.0, None, 7)
        for day_of_month in (1, 2)
    ]


def test_saved_history_is_preserved_after_other_batches_empty_responses_and_failures(
    spark, tmp_path, out
):
    def fake_provider(symbol, *_):
        if symbol == "DOWN":
            raise ConnectionError("no answer")
        return pd.DataFrame(
            {"Open": 1.0},
            index=pd.date_range("2024-01-01", periods=int(symbol == "NEW")),
        )

    requests = [
        {"config_id": i, "symbol": symbol}
        for i, symbol in enumerate(["GONE", "DOWN", "NEW", "OTHER"])
    ]
    bars = [
        row
        for request in requests
        for row in make_scripted_bars("...", request["symbol"])
    ]
    first_batch = write_tables(
        tmp_path / "first", price_bars=bars, run_configs=requests[:3]
    )
    second_batch = write_tables(
        tmp_path / "second", price_bars=bars, run_configs=requests[3:]
    )
    extract_requested_history(spark, first_batch, out.path)
    assert collect_values(
        extract_requested_history(spark, second_batch, out.path), "config_id"
    ) == [(3,)]
    download_provider_history(spark, first_batch, out.path, provider=fake_provider)
    assert [
        read_history(spark, out.path, config_id).count() for config_id in range(4)
    ] == [3, 3, 1, 3]


@pytest.mark.parametrize("multi_line", [False, True])
def test_loads_csv_with_quotes_and_iso_timestamps_regardless_of_file_splits(
    spark, tmp_path, out, multi_line
):
    csv_dir = tmp_path / "files"
    (csv_dir / "symbol=a%2Fb+").mkdir(parents=True)
    (csv_dir / "symbol=a%2Fb+" / "1.csv").write_text(
        f"{CSV_HEADER}\n2024-01-01,1,2,3,4"
    )
    lines = [
        '"Note","Date",close,Low,High,Open',
        f'"a, ""b""{"\n" * multi_line}c","2024-01-01T00:00:00Z","4","3","2","1"',
        '5" disk,2024-01-01T19:00:00.5-05:00,,NaN,inf,-1e0',
        *[",2024-01-03,9,9,9,9"] * 5,
        ",2024-01-03 00:00,4,3,2,1",
        ",2024-01-04T01:00+0100,4,3,2,1",
        ",yesterday,4,3,2,1",
    ]
    (csv_dir / "NQ=F.csv").write_text("\r\n".join(lines))
    settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.files.maxPartitionBytes": "70",
    }
    with session_settings(spark, settings):
        assert collect_values(
            load_csv_folder(spark, csv_dir, out.path, multi_line=multi_line), "*"
        ) == [
            ("NQ=F", day(0), 1, 2, 3, 4),
            ("NQ=F", day(1).replace(microsecond=500_000), -1, None, None, None),
            ("NQ=F", day(2), 1, 2, 3, 4),
            ("NQ=F", day(3), 1, 2, 3, 4),
            ("a/b+", day(0), 1, 2, 3, 4),
        ]
    assert collect_values(SavedTable(out / "csv_lines_refused").read(), "reason") == [
        ("bad_time",)
    ]
    (csv_dir / "X.csv").write_text("Date,Open,High\n2024-01-01,1,2")
    with pytest.raises(InputError, match="'X' .* lacks the columns: Low,Close"):
        load_csv_folder(spark, csv_dir)
    with pytest.raises(InputError, match="is missing"):
        load_csv_folder(spark, tmp_path / "nowhere")


@pytest.mark.parametrize(
    "names",
    [[".DJI.csv"], [".DJI.csv", "_X.csv", "BBB.CSV", "_Y=F.Csv", "deep/er/. é%.CSV"]],
)
def test_every_csv_file_is_loaded_or_reported_in_error(spark, tmp_path, names):
    csv_dir = tmp_path / "my files"
    data_dir = tmp_path / "data"
    for name in [*names, "notes.txt", "_SUCCESS"]:
        (csv_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (csv_dir / name).write_text(f"{CSV_HEADER}\n2024-01-01,1,2,3,4")
    expected = sorted((name.rpartition("/")[2][:-4], 4) for name in names)
    for multi_line in (False, True):
        assert (
            collect_values(
                load_csv_folder(spark, csv_dir, multi_line=multi_line),
                "symbol",
                "close",
            )
            == expected
        )
        add_csv_bars(spark, data_dir, csv_dir=csv_dir)
        assert collect_values(read_bars(spark, data_dir), "symbol", "close") == expected

    (csv_dir / "_old").mkdir()
    (csv_dir / "_old" / "AAA.csv").write_text(CSV_HEADER)
    with pytest.raises(InputError, match="_old/AAA.csv"):
        load_csv_folder(spark, csv_dir)
    with pytest.raises(InputError, match="_old/AAA.csv"):
        add_csv_bars(spark, data_dir, csv_dir=csv_dir)
