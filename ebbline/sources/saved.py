"""Versioned result tables with atomic overwrite and append on plain Parquet and CSV.

Every write goes to a new numbered folder inside the table's folder and is committed only once Spark
writes its `_SUCCESS` marker there. As a result, partial writes are never read, a table can be
overwritten from its own rows, and retried micro-batches are idempotent. Nothing is deleted:
`superseded` lists the folders that a retention policy may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ebbline.sources.folders import Folder
from ebbline.sources.tables import InputError

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class TableVersion(NamedTuple):
    """A single write to a table: either a full snapshot or an incremental write."""

    number: int
    is_whole: bool
    folder: Folder


class SavedTable:
    """A versioned Parquet table that supports full overwrites and appends.

    The write methods take an optional `version` number and are no-ops if the table has already
    reached it. Streaming jobs pass their batch number.
    """

    _PREFIX = ""

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()) -> None:
        self.folder = folder
        self.partition_by = list(partition_by)
        self._schema: StructType | None = None

    def newest(self, through: int | None = None) -> TableVersion | None:
        """Return the latest committed version, up to version `through`."""
        return next(self._finished(through), None)

    def versions(self, through: int | None = None) -> list[TableVersion]:
        """Return the latest committed snapshot and the incremental writes after it, up to version `through`."""
        active_versions: list[TableVersion] = []
        for version in self._finished(through):
            active_versions.append(version)
            if version.is_whole:
                break
        return active_versions[::-1]

    def exists(self, through: int | None = None) -> bool:
        """Return whether any write, up to version `through`, has been committed."""
        return self.newest(through) is not None

    def has_reached(self, version: int | None) -> bool:
        """Return whether this version or a later one has been committed."""
        return (
            version is not None
            and (latest := self.newest()) is not None
            and latest.number >= version
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of version `through`."""
        return self._load(self._required(through))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`, even if the DataFrame is empty."""
        self._save(rows, "whole", version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows to the table."""
        self._save(rows, "patch", version)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, keeping the latest version number."""
        latest = self._required()
        if not latest.is_whole:
            self._write(self.read(), self._new_folder("whole", latest.number))

    def superseded(self) -> list[str]:
        """List the folders that neither the current nor the previous version needs.

        The previous version is retained because a stream that stopped mid-batch restarts from it.
        """
        active_versions = self.versions()
        if not active_versions:
            return []
        latest = active_versions[-1].number
        retained = {*active_versions, *self.versions(latest - 1)}
        return [
            str(v.folder)
            for v in self._written()
            if v.number < latest and v not in retained
        ]

    def _written(self) -> list[TableVersion]:
        matches = (
            re.fullmatch(rf"{self._PREFIX}(\d+)-(patch|whole)-[0-9a-f]+", name)
            for name in self.folder.names()
        )
        return [
            TableVersion(int(match[1]), match[2] == "whole", self.folder / match[0])
            for match in matches
            if match
        ]

    def _finished(self, through: int | None) -> Iterator[TableVersion]:
        for version in reversed(self._written()):
            if (through is None or version.number <= through) and (
                version.folder / "_SUCCESS"
            ).exists():
                yield version

    def _required(self, through: int | None = None) -> TableVersion:
        if version := self.newest(through):
            return version
        raise InputError(f"no saved table at {self.folder}")

    def _save(
        self, rows: DataFrame, write_type: str, version: int | None, *write_args: Any
    ) -> None:
        current = latest.number if (latest := self.newest()) else -1
        if version is None or version > current:
            self._write(
                rows,
                self._new_folder(
                    write_type, current + 1 if version is None else version
                ),
                *write_args,
            )

    def _new_folder(self, write_type: str, version: int) -> Folder:
        return (
            self.folder
            / f"{self._PREFIX}{version:010d}-{write_type}-{uuid.uuid4().hex[:8]}"
        )

    def _write(self, rows: DataFrame, target: Folder) -> None:
        self._writer(rows).option(SUCCESS_MARKER_SETTING, "true").save(
            str(target), partitionBy=self.partition_by
        )
        self._schema = rows.schema

    def _load(self, version: TableVersion) -> DataFrame:
        reader = self.folder.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return self._scan(
            reader, [str(v.folder) for v in self.versions(version.number)]
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet")

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)


class PageTable(SavedTable):
    """A Parquet table for markup, which Zstandard compresses much better than the default codec."""

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return super()._writer(rows).option("compression", "zstd")


class CsvTable(SavedTable):
    """A CSV export with a header and a fixed schema, overwritten in full.

    Args:
        columns: The data type of each column, in file order.
        headings: The CSV header names, where they differ from the column names.
    """

    _OPTIONS = {
        "header": "true",
        "escape": '"',
        "timeZone": "UTC",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    # Multiline CSV files are not splittable on read, so cap the number of records per file.
    _WRITE_OPTIONS = {
        **_OPTIONS,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        "maxRecordsPerFile": "1000000",
    }
    # Unquoted empty fields are always null. A `nullValue` that never occurs preserves quoted empty strings.
    _READ_OPTIONS = {
        **_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\0",
    }

    def __init__(
        self,
        folder: Folder,
        columns: Mapping[str, str],
        headings: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, partition_by)
        self.columns = dict(columns)
        self.headings = [(headings or {}).get(name, name) for name in columns]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        renamed_df = rows.select(*self.columns, *self.partition_by).toDF(
            *self.headings, *self.partition_by
        )
        return renamed_df.write.format("csv").options(**self._WRITE_OPTIONS)

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        schema = ", ".join(
            f"`{col}` {dtype}"
            for col, dtype in zip(self.headings, self.columns.values(), strict=True)
        )
        return (
            reader.options(**self._READ_OPTIONS)
            .csv(paths, schema)
            .select(*self.headings)
            .toDF(*self.columns)
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions, such as writes, concurrently. Any failure is raised after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
