"""Ingestion of plain CSV files into the input tables. These are the only jobs that write to the data folder.

Writes are append-only and skip rows whose key already exists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bars import BAR_KEY
from ebbline.operators.series import newest
from ebbline.settings import DEFAULT_POINT_VALUE
from ebbline.sources.bar_csv import (
    ORDINARY_CSV,
    validate_files,
    parse_lines,
    read_csv_downloads,
)
from ebbline.sources.folders import Folder, PathLike, checkpoint
from ebbline.sources.tables import (
    PRICE_COLUMNS,
    PROVIDER_HEADERS,
    SCHEMAS,
    TRADE_COLUMNS,
    InputError,
    read_table,
    table_path,
)


def _append_new_rows(
    df: DataFrame, data_dir: PathLike, table_name: str, key_columns: Sequence[str]
) -> None:
    spark = df.sparkSession
    path = table_path(spark, data_dir, table_name)
    if path.exists():
        df = df.join(
            read_table(spark, data_dir, table_name, *key_columns).distinct(),
            list(key_columns),
            "left_anti",
        )
    cast_exprs = (
        f"try_cast({column if column in df.columns else 'NULL'} AS {data_type}) AS {column}"
        for column, data_type in SCHEMAS[table_name].items()
    )
    df.selectExpr(*cast_exprs).write.mode("append").parquet(str(path))


def add_csv_bars(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    csv_dir: PathLike,
    point_value: float = DEFAULT_POINT_VALUE,
) -> DataFrame:
    """Ingest a folder of `<symbol>.csv` files into `bar_files`, `price_bars` and `instruments`.

    Each file's modification time is used as its `fetched_at`, and new symbols are assigned `point_value`.
    Returns one validation row per file.
    """
    files = read_csv_downloads(spark, csv_dir)
    lines = checkpoint(parse_lines(files, ORDINARY_CSV))
    extra_columns = {
        column: F.expr(
            f"try_cast(coalesce(other_columns['{header}'], other_columns['{header.lower()}']) AS double)"
        )
        for column, header in PROVIDER_HEADERS.items()
        if column not in PRICE_COLUMNS
    }
    bars = lines.filter("ts IS NOT NULL AND missing_columns = ''").withColumns(
        extra_columns
    )
    version_key = [*BAR_KEY, "fetched_at"]
    _append_new_rows(files, data_dir, "bar_files", ["file_id"])
    _append_new_rows(
        newest(bars, version_key, "line_no"), data_dir, "price_bars", version_key
    )
    instruments = (
        files.select("symbol").distinct().withColumn("point_value", F.lit(point_value))
    )
    _append_new_rows(instruments, data_dir, "instruments", ["symbol"])
    return validate_files(lines)


def add_csv_trades(
    spark: SparkSession, data_dir: PathLike, *, csv_path: PathLike, symbol: str = ""
) -> DataFrame:
    """Append CSV trade records to `trade_records` as one run per symbol, and return the trade count per run.

    Args:
        csv_path: A CSV file or folder of CSV files with a header row. Together with the symbol, it determines the `run_id`.
        symbol: The symbol to assign to all rows, for input without a `symbol` column.
    """
    source = Folder(spark, csv_path)
    if not source.exists():
        raise InputError(f"the trade record {source} is missing")
    raw_trades = spark.read.csv(str(source), header=True, escape='"')
    if symbol:
        raw_trades = raw_trades.withColumn("symbol", F.lit(symbol))
    if missing_columns := [
        column
        for column in ("symbol", *TRADE_COLUMNS)
        if column not in raw_trades.columns
    ]:
        raise InputError(
            f"the trade record {source} lacks the columns: {', '.join(missing_columns)}"
        )
    trades = raw_trades.withColumn(
        "run_id", F.xxhash64(F.lit(repr(source.signature())), "symbol")
    )
    _append_new_rows(trades, data_dir, "trade_records", ["run_id"])
    return trades.groupBy("run_id", "symbol").agg(F.count("*").alias("trades"))
