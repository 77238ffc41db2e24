"""Fixed schemas and validating readers for the input tables.

Each table is a Parquet file or folder named `<table>.parquet` inside a data folder.
"""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.money import finite_or_null
from ebbline.sources.folders import Folder, PathLike

PRICE_COLUMNS = ("open", "high", "low", "close")
EXTRA_BAR_COLUMNS = ("volume", "dividends", "stock_splits")
TRADE_AMOUNT_COLUMNS = ("entry_price", "exit_price", "pnl_points", "pnl_dollars")

# Maps bar columns to the column names used by market-data providers.
PROVIDER_HEADERS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}

TRADE_COLUMNS = {
    "entry_date": "timestamp",
    "entry_price": "double",
    "entry_index": "bigint",
    "exit_date": "timestamp",
    "exit_price": "double",
    "exit_index": "bigint",
    "pnl_points": "double",
    "pnl_dollars": "double",
    "result": "string",
}

_BAR_COLUMNS = {
    "symbol": "string",
    "ts": "timestamp",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
    "dividends": "double",
    "stock_splits": "double",
    "fetched_at": "timestamp",
}

SCHEMAS = {
    "price_bars": _BAR_COLUMNS,
    "bar_updates": {**_BAR_COLUMNS, "withdrawn": "boolean"},
    "bar_files": {
        "file_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp",
        "content": "string",
    },
    "ticks": {
        "tick_id": "bigint",
        "symbol": "string",
        "ts": "timestamp",
        "price": "double",
        "quantity": "bigint",
        "received_at": "timestamp",
    },
    "trade_records": {"run_id": "bigint", "symbol": "string", **TRADE_COLUMNS},
    "instruments": {
        "symbol": "string",
        "asset_class": "string",
        "exchange": "string",
        "time_zone": "string",
        "point_value": "double",
        "tick_size": "double",
    },
    "run_configs": {
        "config_id": "bigint",
        "symbol": "string",
        "set_id": "bigint",
        "lookback": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "parameter_sets": {
        "set_id": "bigint",
        "entry_threshold": "double",
        "exit_threshold": "double",
        "min_last_days": "int",
        "max_open_positions": "int",
    },
    "market_holidays": {"exchange": "string", "holiday_date": "date"},
}


class InputError(Exception):
    """An input table is missing or cannot be used."""


def table_path(spark: SparkSession, data_dir: PathLike, name: str) -> Folder:
    """Return the path of an input table."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def get_schema_ddl(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def read_table(
    spark: SparkSession, data_dir: PathLike, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of an input table (all by default), cast to its schema but not cleaned."""
    return read_columns(
        spark,
        data_dir,
        name,
        {column: SCHEMAS[name][column] for column in columns or SCHEMAS[name]},
    )


def read_columns(
    spark: SparkSession, data_dir: PathLike, name: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a table in a data folder, casting each to its type.

    Raises:
        InputError: The table or one of the columns is missing.
    """
    path = table_path(spark, data_dir, name)
    try:
        raw_df = spark.read.parquet(str(path))
    except AnalysisException as error:
        raise InputError(f"input table {name} is missing or empty at {path}") from error
    actual_columns = {column.lower() for column in raw_df.columns}
    if missing_columns := [
        column for column in column_types if column not in actual_columns
    ]:
        raise InputError(
            f"input table {name} at {path} lacks the columns: {', '.join(missing_columns)}"
        )
    return raw_df.selectExpr(
        *(
            f"cast({column} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
    )


def clean_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with nulls."""
    return bars.withColumns(
        {column: finite_or_null(column) for column in PRICE_COLUMNS}
    )


def clean_amounts(trades: DataFrame) -> DataFrame:
    """Replace NaN and infinite trade prices and PnL values with nulls."""
    return trades.withColumns(
        {column: finite_or_null(column) for column in TRADE_AMOUNT_COLUMNS}
    )


def read_bars(spark: SparkSession, data_dir: PathLike, *extra: str) -> DataFrame:
    """Read every downloaded version of every bar: symbol, ts, cleaned prices, the `extra` columns and fetched_at."""
    return clean_prices(
        read_table(
            spark,
            data_dir,
            "price_bars",
            "symbol",
            "ts",
            *PRICE_COLUMNS,
            *extra,
            "fetched_at",
        )
    )


def read_bar_updates(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read new, corrected and withdrawn bars with cleaned prices."""
    return clean_prices(read_table(spark, data_dir, "bar_updates"))


def read_trade_records(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read archived trades with cleaned amounts. Rows are not deduplicated."""
    return clean_amounts(read_table(spark, data_dir, "trade_records"))


def read_instruments(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the reference data for each listed symbol."""
    return read_table(spark, data_dir, "instruments")


def read_parameter_sets(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the trading rule's parameter sets, keyed by `set_id`."""
    return read_table(spark, data_dir, "parameter_sets")
