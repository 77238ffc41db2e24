"""Tests for job outputs: file layout, row order and lossless round trips."""

from collections import defaultdict
from itertools import cycle

import pytest

from ebbline import Rule
from ebbline.plans.history import extract_requested_history, read_history
from ebbline.plans.indicators import (
    ibs_indicator_table,
    rolling_low_table,
    signal_export,
)
from ebbline.plans.reports import performance_summary
from ebbline.sources.exports import (
    history_csv,
    rolling_low_csv,
    signals_csv,
    strength_csv,
)
from ebbline.sources.saved import SavedTable
from ebbline.sources.tables import PRICE_COLUMNS
from tests.builders import bar, read_csv_rows, day, make_scripted_bars, write_tables
from tests.compare import assert_matches_sql, query_expected_rows, collect_values


@pytest.mark.parametrize(
    ("job", "export", "header"),
    [
        (rolling_low_table, rolling_low_csv, "symbol,datetime,Low,min_last_days"),
        (
            ibs_indicator_table,
            strength_csv,
            "symbol,datetime,open,close,high,low,ibs_value,tag",
        ),
        (signal_export, signals_csv, "symbol,timestamp,Open,High,Low,Close,ibs,tag"),
    ],
)
def test_export_overwrites_previous_output_and_round_trips(
    spark, awkward, out, job, export, header
):
    job(spark, awkward, out.path, rule=Rule(0.9, 0.1, 2))
    job(spark, awkward, out.path)
    assert ",".join(read_csv_rows(export(out))[0]) == header
    assert_matches_sql(export(out).read(), awkward, job.__name__)


def test_csv_round_trip_preserves_edge_case_symbols_prices_and_timestamps(
    spark, tmp_path
):
    symbols = [
        "",
        " ",
        "\t",
        "symbol",
        "#1",
        "a\nb",
        "a\r\nb",
        '"',
        "\\",
        "null",
        "\N{BYTE ORDER MARK}",
    ]
    lows = cycle([0.1 + 0.2, 5e-324, 2e23, 1.7976931348623157e308])
    bars = [
        bar(0, symbol=symbol, low=next(lows), ts=day(-0.123456789))
        for symbol in symbols
    ]
    result_df = rolling_low_table(spark, write_tables(tmp_path, price_bars=bars))
    assert collect_values(result_df, "symbol", "ts", "low") == sorted(
        (row["symbol"], row["ts"], row["low"]) for row in bars
    )


def test_signal_export_sorts_by_time_and_writes_both_tags_when_thresholds_overlap(
    spark, tmp_path, out
):
    tables = write_tables(tmp_path, price_bars=make_scripted_bars("b.s")[::-1])
    signal_export(
        spark,
        tables,
        out.path,
        rule=Rule(entry_threshold=0.5, exit_threshold=0.3, min_last_days=1),
    )
    actual = [
        (row["timestamp"][:10], row["tag"]) for row in read_csv_rows(signals_csv(out))
    ]
    assert actual == [
        ("2024-01-01", "entry"),
        ("2024-01-02", "entry"),
        ("2024-01-02", "exit"),
        ("2024-01-03", "exit"),
    ]


def test_history_export_writes_requested_bars_in_time_order(
    spark, awkward, out, caplog
):
    extract_requested_history(spark, awkward, out.path)
    assert "requests have no data" in caplog.text
    expected = defaultdict(list)
    actual = defaultdict(list)
    for row in sorted(
        query_expected_rows(awkward, "requested_bars"), key=lambda row: row["ts"]
    ):
        expected[row["config_id"]].append(
            tuple(row[column] for column in ("ts", *PRICE_COLUMNS))
        )
    for row in read_csv_rows(history_csv(out)):
        actual[int(row["config_id"])].append(row["Date"][:19])
    assert actual == {
        config_id: [str(bar[0])[:19] for bar in bars]
        for config_id, bars in expected.items()
    }
    for config_id in (min(expected), max(expected)):
        assert (
            collect_values(
                read_history(spark, out.path, config_id), "ts", *PRICE_COLUMNS
            )
            == expected[config_id]
        )


def test_performance_summary_writes_equity_curve_yearly_stats_and_trade_list(
    spark, awkward, out
):
    performance_summary(spark, awkward, out.path)
    for table_name in ("equity_curve", "yearly_stats", "trade_list"):
        assert_matches_sql(SavedTable(out / table_name).read(), awkward, table_name)


def test_performance_summary_logs_empty_input_and_writes_nothing(
    spark, tmp_path, out, caplog
):
    assert performance_summary(spark, write_tables(tmp_path), out.path).count() == 0
    assert "holds no trades" in caplog.text
    assert not out.exists()
