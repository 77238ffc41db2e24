"""Parse downloaded CSV text into bars.

Every download has its own header, so Spark's CSV reader, which applies one schema to all files,
cannot read them together. Instead, column positions are resolved per file and fields are extracted
by index. Malformed input never raises an error: invalid lines and files get a rejection reason.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.operators.joins import look_up
from ebbline.sources.files import read_files
from ebbline.sources.folders import Folder, PathLike, checkpoint
from ebbline.sources.tables import PRICE_COLUMNS, InputError, clean_prices

# The columns that a download must have. Missing columns are reported in this order.
REQUIRED_COLUMNS = ("High", "Low", "Close", "Open")

_FILE_COLUMNS = ("file_id", "symbol", "fetched_at")
_LINES_PER_BLOCK = 2_000
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# The longest timestamp format. Its suffix pads shorter values, defaulting to midnight and UTC.
_TIMESTAMP_TEMPLATE = "yyyy-MM-dd 00:00:00+00:00"
# File and folder names that Spark's readers ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_CSV_FIELD_PATTERN = r'(?: *+"(?:[^"]++|"")*+")?+[^,\n]*+'


@dataclass(frozen=True)
class CsvDialect:
    """SQL templates and patterns for parsing a CSV dialect.

    Attributes:
        lines: SQL that splits the text `{0}` into lines.
        cells: SQL that splits the line `{0}` into fields.
        time_pattern: Regex matching the accepted timestamp formats.
        zoned_time: SQL that fills in any missing time of day and UTC offset in the timestamp `{0}`.
    """

    lines: str
    cells: str
    time_pattern: str
    zoned_time: str


# The data provider's dialect: no quoting and a single timestamp format.
PROVIDER_CSV = CsvDialect(
    lines=r"split({0}, '\n')",
    cells="split({0}, ',')",
    time_pattern=r"\A\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d([+-]\d\d:\d\d)?)?\z",
    zoned_time=f"concat({{0}}, substring('{_TIMESTAMP_TEMPLATE}', length({{0}}) + 1))",
)
# Standard CSV from other tools: RFC 4180 quoting and ISO 8601 timestamps that default to UTC.
ORDINARY_CSV = CsvDialect(
    lines=rf"regexp_extract_all({{0}} || '\n', r'({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)\n')",
    cells=rf"""transform(
        regexp_extract_all({{0}} || ',', r'({_CSV_FIELD_PATTERN}),'),
        cell -> if(trim(cell) LIKE '"%"', replace(substr(trim(cell), 2, length(trim(cell)) - 2), '""', '"'), cell)
    )""",
    time_pattern=r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z",
    zoned_time=r"""concat(
        left({0} || ' 00:00', 16),
        coalesce(regexp_substr(substr({0}, 17), '^:[0-9.]+'), ':00'),
        coalesce(regexp_substr(substr({0}, 17), '[+-].*'), 'Z')
    )""",
)


def read_csv_downloads(spark: SparkSession, csv_dir: PathLike) -> DataFrame:
    """Read the CSV files under a folder into the bar_files schema, using modification time as `fetched_at`.

    Each file is named `<symbol>.csv` or stored in a `symbol=<symbol>` folder. Symbols may be percent-encoded
    and may start with `.` or `_`. The file extension is case-insensitive.

    Raises:
        InputError: The folder is missing, or contains CSV files inside a hidden folder.
    """
    files = _to_downloads(_load_folder(spark, csv_dir, "binaryFile"))
    hidden_files = _read_hidden_downloads(Folder(spark, csv_dir))
    return files if hidden_files is None else files.union(hidden_files)


def parse_csv_folder(spark: SparkSession, csv_dir: PathLike) -> DataFrame:
    """Parse a folder of standard CSV files like `parse_lines`, letting Spark split large files across tasks.

    Files are named as in `read_csv_downloads`. Multiline fields are not supported. After a file's first
    split, `line_no` is increasing but not consecutive. A hidden file is read by one task but parsed in parallel.
    """
    lines = _load_folder(spark, csv_dir, "text").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_modification_time AS modified",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS read_as",
        "value AS line",
    )
    splits = lines.groupBy("uri", "modified", "split").agg(
        F.expr("min(struct(read_as, line)) AS opening")
    )
    layouts = splits.select(
        "uri",
        "split",
        *_file_metadata_columns(_percent_decode(F.col("uri")), "modified"),
        F.expr("split - opening.read_as AS offset"),
        F.first("opening.line")
        .over(Window.partitionBy("uri").orderBy("split"))
        .alias("header"),
    )
    layouts = checkpoint(
        _with_column_positions(
            layouts.withColumn("names", _parse_header("header", ORDINARY_CSV))
        ).drop("header")
    )
    numbered_lines = look_up(lines, layouts, ["uri", "split"]).withColumn(
        "line_no", F.expr("offset + read_as")
    )
    parsed = _parse_fields(numbered_lines, ORDINARY_CSV)
    hidden_files = _read_hidden_downloads(Folder(spark, csv_dir))
    return (
        parsed
        if hidden_files is None
        else parsed.union(parse_lines(hidden_files, ORDINARY_CSV))
    )


def _to_downloads(files: DataFrame) -> DataFrame:
    return files.select(
        *_file_metadata_columns("path", "modificationTime"),
        F.col("content").cast("string").alias("content"),
    )


def _read_hidden_downloads(folder: Folder) -> DataFrame | None:
    """Read the hidden files that `_load_folder` skips, such as `.DJI.csv`. Return None if there are none.

    Hidden folders usually contain backups or incomplete writes, so any CSV files in them are reported
    in an `InputError`.
    """
    hidden_paths, pattern = [], "*"
    while paths := folder.matching(pattern):
        csv_paths = (path for path in paths if path.lower().endswith(".csv"))
        hidden_paths += [
            path
            for path in csv_paths
            if any(map(_HIDDEN_NAME_PATTERN.fullmatch, path.split("/")))
        ]
        pattern += "/*"
    if rejected := [
        path
        for path in hidden_paths
        if any(map(_HIDDEN_NAME_PATTERN.fullmatch, path.split("/")[:-1]))
    ]:
        raise InputError(
            f"move these CSV files out of the hidden folders of {folder}: {', '.join(rejected)}"
        )
    return _to_downloads(read_files(folder, hidden_paths)) if hidden_paths else None


def _load_folder(spark: SparkSession, csv_dir: PathLike, file_format: str) -> DataFrame:
    folder = Folder(spark, csv_dir)
    if not folder.exists():
        raise InputError(f"the folder of downloads {folder} is missing")
    return spark.read.load(
        str(folder),
        file_format,
        pathGlobFilter="*.[cC][sS][vV]",
        recursiveFileLookup=True,
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _file_metadata_columns(path_col: Column | str, modified_col: str) -> list[Column]:
    """Build the `file_id`, `symbol` and `fetched_at` columns from a file's path and modification time."""
    encoded_symbol = F.regexp_replace(
        path_col, r"(?s)^.*/symbol=([^/]*)/[^/]*$|^.*/([^/]*)\.(?i)csv$", "$1$2"
    )
    return [
        F.xxhash64(path_col, modified_col).alias("file_id"),
        _percent_decode(encoded_symbol).alias("symbol"),
        F.col(modified_col).alias("fetched_at"),
    ]


def _parse_header(header_sql: str, dialect: CsvDialect) -> Column:
    fields_sql = dialect.cells.format(
        f"regexp_replace({header_sql}, '^\N{BYTE ORDER MARK}', '')"
    )
    return F.expr(f"transform({fields_sql}, name -> trim(name))")


def _split_into_blocks(files: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Split each file into blocks of lines and repartition them so that large files are parsed in parallel."""
    blocks_sql = (
        f"transform(sequence(0, size(lines) - 1, {_LINES_PER_BLOCK}),"
        f" start -> struct(start AS first_line, slice(lines, start + 1, {_LINES_PER_BLOCK}) AS block))"
    )
    content_sql = r"replace(coalesce(content, ''), '\r\n', '\n')"
    return (
        files.selectExpr(
            *_FILE_COLUMNS, f"{dialect.lines.format(content_sql)} AS lines"
        )
        .withColumn("names", _parse_header("lines[0]", dialect))
        .selectExpr(*_FILE_COLUMNS, "names", f"inline({blocks_sql})")
        .repartition("file_id", "first_line")
    )


def _with_column_positions(df: DataFrame) -> DataFrame:
    """Add the 1-based positions of the timestamp column, each price column (0 if missing) and the other columns."""
    price_exprs = (
        f"coalesce(nullif(array_position(names, '{name}'), 0), array_position(names, '{name.lower()}'))"
        f" AS {name.lower()}_at"
        for name in REQUIRED_COLUMNS
    )
    missing_sql = ", ".join(
        f"if({name.lower()}_at = 0, '{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    known_positions = ", ".join(f"{name}_at" for name in ("time", *PRICE_COLUMNS))
    return df.selectExpr(
        "*", "greatest(array_position(names, 'Date'), 1) AS time_at", *price_exprs
    ).selectExpr(
        "*",
        f"concat_ws(',', {missing_sql}) AS missing_columns",
        f"array_except(transform(names, name -> array_position(names, name)), array({known_positions})) AS others_at",
    )


def _parse_number(col_name: str) -> Column:
    return F.when(
        F.col(col_name).rlike(_NUMBER_PATTERN), F.col(col_name).try_cast("double")
    )


def _parse_timestamp(col_name: str, dialect: CsvDialect) -> Column:
    normalized = F.expr(dialect.zoned_time.format(col_name))
    return F.when(
        F.col(col_name).rlike(dialect.time_pattern), normalized.try_cast("timestamp")
    )


def parse_lines(files: DataFrame, dialect: CsvDialect = PROVIDER_CSV) -> DataFrame:
    """Parse files into one row per header (`line_no` 0) and per non-blank data line.

    A valid line has a `ts`, the four prices and the provider's `other_columns` as strings. An invalid
    line has a null `ts`, a rejection `reason` and the raw `line`.
    """
    lines = _with_column_positions(_split_into_blocks(files, dialect)).selectExpr(
        "*", "posexplode(block) AS (line_in_block, line)"
    )
    return _parse_fields(
        lines.withColumn("line_no", F.expr("first_line + line_in_block")), dialect
    )


def _parse_fields(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    other_fields_sql = "transform(others_at, at -> struct(get(names, int(at) - 1), trim(get(cells, int(at) - 1))))"
    raw_fields = (
        lines.withColumn("cells", F.expr(dialect.cells.format("line")))
        .filter("line_no = 0 OR trim(line) != ''")
        .selectExpr(
            "*",
            "line_no > 0 AND size(cells) = size(names) AS fits_header",
            *(
                f"trim(get(cells, int({name}_at) - 1)) AS {name}_text"
                for name in ("time", *PRICE_COLUMNS)
            ),
        )
    )
    typed_fields = raw_fields.select(
        "*",
        F.when(F.col("fits_header"), _parse_timestamp("time_text", dialect)).alias(
            "ts"
        ),
        *(_parse_number(f"{price}_text").alias(price) for price in PRICE_COLUMNS),
    )
    return clean_prices(typed_fields).selectExpr(
        *_FILE_COLUMNS,
        "missing_columns",
        "line_no",
        "ts",
        *PRICE_COLUMNS,
        f"if(ts IS NULL, NULL, map_from_entries({other_fields_sql})) AS other_columns",
        "CASE WHEN line_no > 0 AND ts IS NULL THEN if(fits_header, 'bad_time', 'wrong_field_count') END AS reason",
        "if(ts IS NULL, line, NULL) AS line",
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its line counts, time range and validation error (`fault`), if any."""
    file_stats = lines.groupBy(*_FILE_COLUMNS, "missing_columns").agg(
        F.expr("count_if(line_no > 0) AS data_lines"),
        F.expr("count(ts) AS good_lines"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
    )
    return file_stats.selectExpr(
        "*",
        """CASE WHEN data_lines = 0 THEN 'empty'
                WHEN missing_columns != '' THEN 'missing_column'
                WHEN good_lines = 0 THEN 'no_good_lines' END AS fault""",
    )


def get_latest_valid_files(file_checks: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest valid file for each symbol."""
    valid_by_symbol = file_checks.filter("fault IS NULL").groupBy("symbol")
    return valid_by_symbol.agg(
        F.expr("max(struct(fetched_at, file_id)).file_id AS file_id")
    ).select("file_id")


def extract_latest_bars(lines: DataFrame) -> DataFrame:
    """Return bars deduplicated by symbol and timestamp, keeping the last valid line from the latest file."""
    latest_first = Window.partitionBy("symbol", "ts").orderBy(
        *map(F.desc, ("fetched_at", "file_id", "line_no"))
    )
    return (
        lines.filter("ts IS NOT NULL")
        .withColumn("corrected_by", F.lag("line_no").over(latest_first))
        .filter("corrected_by IS NULL")
        .select("symbol", "ts", *PRICE_COLUMNS, "file_id", "other_columns")
    )


def get_rejected_records(lines: DataFrame, file_checks: DataFrame) -> DataFrame:
    """Return invalid lines and files with their rejection `reason`. File-level records have a null `line_no`."""
    invalid_lines = lines.filter("reason IS NOT NULL").select(
        "file_id", "symbol", "reason", "line_no", "line"
    )
    invalid_files = file_checks.filter("fault IS NOT NULL").selectExpr(
        "file_id", "symbol", "fault AS reason"
    )
    return invalid_lines.unionByName(invalid_files, allowMissingColumns=True)
