"""Paths and schemas of the CSV exports in an output folder."""

from ebbline.sources.folders import Folder
from ebbline.sources.keyed import KeyedCsvTable
from ebbline.sources.saved import CsvTable
from ebbline.sources.tables import PRICE_COLUMNS, PROVIDER_HEADERS, TRADE_COLUMNS

_BAR_KEY_SCHEMA = {"symbol": "string", "ts": "timestamp"}


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def rolling_low_csv(out: Folder) -> CsvTable:
    """Return the export table for each bar's low and rolling low."""
    return CsvTable(
        out / "rolling_low",
        {**_BAR_KEY_SCHEMA, **_double_columns("low", "min_last_days")},
        {"ts": "datetime", "low": "Low"},
    )


def strength_csv(out: Folder) -> CsvTable:
    """Return the export table for each bar's internal bar strength (IBS) and tag."""
    columns = {
        **_BAR_KEY_SCHEMA,
        **_double_columns("open", "close", "high", "low", "ibs_value"),
        "tag": "string",
    }
    return CsvTable(out / "bar_strength", columns, {"ts": "datetime"})


def signals_csv(out: Folder) -> CsvTable:
    """Return the export table for entry and exit signals with their bars."""
    columns = {
        **_BAR_KEY_SCHEMA,
        **_double_columns(*PRICE_COLUMNS, "ibs"),
        "tag": "string",
    }
    return CsvTable(out / "signals", columns, {"ts": "timestamp", **PROVIDER_HEADERS})


def trade_record_csv(out: Folder, name: str = "trade_record") -> CsvTable:
    """Return the export table for the closed trades of a backtest."""
    return CsvTable(out / name, {"symbol": "string", **TRADE_COLUMNS})


def stopped_record_csv(out: Folder) -> CsvTable:
    """Return the export table for the closed trades of a backtest with stops, including exit reasons."""
    return CsvTable(
        out / "stopped_trade_record",
        {"symbol": "string", **TRADE_COLUMNS, "exit_reason": "string"},
    )


def history_csv(out: Folder) -> KeyedCsvTable:
    """Return the export table for bars served to history requests, partitioned by `config_id` range (`shelf`)."""
    columns = {
        "config_id": "bigint",
        **_BAR_KEY_SCHEMA,
        **_double_columns(*PROVIDER_HEADERS),
        "volume": "bigint",
    }
    headers = {"ts": "Date", **PROVIDER_HEADERS}
    return KeyedCsvTable(
        out / "history", columns, headers, key="config_id", order="ts", shelf_size=128
    )
