"""Helpers for building small synthetic input tables."""

import csv
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbline.sources.saved import SavedTable
from ebbline.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after `START`."""
    return START + timedelta(days=offset)


def write_table(
    folder: Path, table_name: str, rows: Iterable[dict], file_name: str | None = None
) -> Path:
    """Write rows to Parquet with the schema of `table_name`, filling missing columns with null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in SCHEMAS[table_name].items()
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        folder / f"{file_name or table_name}.parquet",
    )
    return folder


def write_tables(folder: Path, **tables: Iterable[dict]) -> Path:
    """Write every input table to `folder`. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        write_table(folder, table_name, tables.get(table_name, []))
    return folder


def bar(
    day_offset: int, *prices: float | None, symbol: str = "A", **overrides: object
) -> dict:
    """Build the daily OHLC bar for `day_offset`, fetched one day later."""
    ohlc = dict(zip(("open", "high", "low", "close"), prices, strict=False))
    return {
        "symbol": symbol,
        "ts": day(day_offset),
        "fetched_at": day(day_offset + 1),
        **ohlc,
        **overrides,
    }


def make_scripted_bars(pattern: str, symbol: str = "A") -> list[dict]:
    """Build bars with equal lows, closing near the low ('b'), high ('s') or middle ('.'). Bar n opens at 100 + n."""
    closes = {"b": 51.0, "s": 149.0, ".": 90.0}
    return [
        bar(n, 100.0 + n, 150.0, 50.0, closes[char], symbol=symbol)
        for n, char in enumerate(pattern)
    ]


def make_run_trades(
    run_id: int, profits: Iterable[float | None], symbol: str = "A"
) -> list[dict]:
    """Build a run's trade records, with one two-day trade per value in `profits`."""
    return [
        {
            "run_id": run_id,
            "symbol": symbol,
            "entry_date": day(n),
            "entry_price": 100.0,
            "entry_index": n,
            "exit_date": day(n + 2),
            "exit_price": None if profit is None else round(100 + profit / 20, 2),
            "exit_index": n + 2,
            "pnl_points": None if profit is None else round(profit / 20, 2),
            "pnl_dollars": profit,
            "result": "win" if profit and profit > 0 else "loss",
        }
        for n, profit in enumerate(profits)
    ]


def read_csv_rows(table: SavedTable) -> list[dict]:
    """Read the latest CSV export as an external consumer would: one part file at a time, in name order."""
    part_files = sorted(Path(str(table.versions()[-1].folder)).rglob("part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def list_files(folder: object) -> set[Path]:
    """List all files in a folder recursively."""
    return {path for path in Path(str(folder)).rglob("*") if path.is_file()}
