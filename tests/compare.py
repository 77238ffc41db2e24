"""Helpers for comparing job output with independent reference SQL queries."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.plain_sql import load_statement


def _rows(table: pa.Table) -> list[dict]:
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system and session time zones."""
    return _rows(df.toArrow())


def collect_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a DataFrame as sorted tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def _run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def query_expected_rows(
    data_dir: Path, query_name: str, columns: str = "*", where: str = "true"
) -> list[dict]:
    """Run a reference SQL query against the tables in `data_dir` and return its rows."""
    return _rows(
        _run_sql(
            data_dir,
            f"SELECT {columns} FROM ({load_statement(query_name)}) WHERE {where}",
        )
    )


def _sort_key(values) -> list:
    return [(value is None, value) for value in values]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both lists contain the same rows, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=float_columns.__contains__) if expected else []

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[c], expected_row[c]) for c in columns
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: Path, query_name: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL query `query_name`."""
    actual = df.toArrow()
    expected = _run_sql(data_dir, load_statement(query_name))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(_rows(actual), _rows(expected))
