"""Jobs that validate CSV downloads and ingest them as bars."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bars import BAR_KEY
from ebbline.sources.bar_csv import (
    ORDINARY_CSV,
    extract_latest_bars,
    validate_files,
    get_latest_valid_files,
    parse_csv_folder,
    parse_lines,
    read_csv_downloads,
)
from ebbline.sources.folders import PathLike, checkpoint, get_output_folder
from ebbline.sources.saved import SavedTable
from ebbline.sources.stores import DownloadStore
from ebbline.sources.tables import PRICE_COLUMNS, InputError, read_table

log = logging.getLogger(__name__)


def import_bar_files(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Load raw CSV downloads into a typed bar table, and return that table.

    A symbol's latest valid download replaces its earlier ones. Invalid files and lines are written to
    `quarantine` with a reason, and `rows_saved` reports the current coverage per symbol.
    """
    output_folder = get_output_folder(spark, out_dir)
    store = DownloadStore(output_folder)
    store.load(read_table(spark, data_dir, "bar_files"))
    report = SavedTable(output_folder / "rows_saved")
    report.replace(store.coverage())
    log.info(
        "saved bars to %s; the rows per symbol are in %s",
        store.bars.folder,
        report.folder,
    )
    return store.bars.read().select(*BAR_KEY, *PRICE_COLUMNS, "file_id")


def load_csv_folder(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Load standard CSV files into the table `csv_bars`. Here `data_dir` holds the CSV files, not the input tables.

    Files must be named `<symbol>.csv` or be in a `symbol=<symbol>` partition directory. Fields may be
    quoted, and timestamps are ISO 8601, defaulting to UTC. Where files overlap, the latest takes precedence.
    Rejected lines are written to `csv_lines_refused`, and bar counts per symbol to `csv_rows_saved`.

    Args:
        multi_line: Whether quoted fields may contain line breaks. If so, each file must fit in one task's memory.

    Raises:
        InputError: The directory does not exist, or a file with data is missing a price column.
    """
    output_folder = get_output_folder(spark, out_dir)
    if multi_line:
        lines = checkpoint(
            parse_lines(read_csv_downloads(spark, data_dir), ORDINARY_CSV)
        )
    else:
        lines = checkpoint(parse_csv_folder(spark, data_dir))
    if (
        invalid_row := lines.filter("line_no > 0 AND missing_columns != ''")
        .select("symbol", "missing_columns")
        .first()
    ):
        raise InputError(
            f"a file of {invalid_row.symbol!r} in {data_dir} lacks the columns: {invalid_row.missing_columns}"
        )
    bars, rejected, report = (
        SavedTable(output_folder / name)
        for name in ("csv_bars", "csv_lines_refused", "csv_rows_saved")
    )
    bars.replace(
        extract_latest_bars(lines.repartitionByRange(*BAR_KEY)).select(
            *BAR_KEY, *PRICE_COLUMNS
        )
    )
    rejected.replace(
        lines.filter("reason IS NOT NULL").select("symbol", "line_no", "reason", "line")
    )
    report.replace(bars.read().groupBy("symbol").agg(F.count("*").alias("bars")))
    log.info(
        "saved %d bars to %s and refused %d lines",
        bars.read().count(),
        bars.folder,
        rejected.read().count(),
    )
    return bars.read()


def validate_bar_files(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Report each download's validation status, missing columns and valid line count.

    `status` is 'empty', 'missing_column' or 'no_good_lines' for an invalid file, and otherwise
    'current' or 'superseded'. The report is saved as `file_validation`.
    """
    validation_results = checkpoint(
        validate_files(parse_lines(read_table(spark, data_dir, "bar_files")))
    )
    current_files = get_latest_valid_files(validation_results).withColumn(
        "standing", F.lit("current")
    )
    report = SavedTable(get_output_folder(spark, out_dir) / "file_validation")
    report.replace(
        validation_results.join(current_files, "file_id", "left").selectExpr(
            "file_id",
            "symbol",
            "coalesce(fault, standing, 'superseded') AS status",
            "missing_columns",
            "data_lines",
            "good_lines",
            "first_ts",
            "last_ts",
        )
    )
    return report.read()
