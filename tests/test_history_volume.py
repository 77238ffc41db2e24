"""Tests for the number of shuffles needed to export requested bars."""

from ebbline.plans.history import extract_requested_history
from ebbline.sources.exports import history_csv
from ebbline.sources.keyed import KeyedCsvTable
from tests.builders import bar, read_csv_rows, day, write_tables
from tests.compare import assert_matches_sql
from tests.plans import get_physical_plan


def test_exports_latest_bars_in_one_shuffle_with_skewed_requests(
    spark, tmp_path, out, monkeypatch
):
    plans, original_writer = [], KeyedCsvTable._writer

    def capture_plan(table, df):
        plans.append(get_physical_plan(df))
        return original_writer(table, df)

    monkeypatch.setattr(KeyedCsvTable, "_writer", capture_plan)
    fetches = [(symbol, price) for symbol in "AB" for price in (2.0, 1.0, 2.0)]
    bars = [
        bar(i, price, symbol=symbol, fetched_at=day(200 + price))
        for symbol, price in fetches
        for i in range(150)
    ]
    requests = [
        {
            "config_id": i,
            "symbol": "AB"[i < 3],
            "start_date": day(i).date(),
            "end_date": day(i + 3).date(),
        }
        for i in range(100)
    ]
    tables = write_tables(tmp_path, price_bars=bars, run_configs=requests)
    assert_matches_sql(
        extract_requested_history(spark, tables, out.path),
        tables,
        "extract_requested_history",
    )
    actual = [
        (int(row["config_id"]), row["Date"][:10], row["Open"])
        for row in read_csv_rows(history_csv(out))
    ]
    assert actual == [
        (i, str(day(i + offset).date()), "2.0")
        for i in range(100)
        for offset in range(3)
    ]
    assert [plan.count("- Exchange ") for plan in plans] == [1]
