"""Partitioned tables that support upserts by rewriting only the affected partitions.

This works like Spark's dynamic partition overwrite, but copy-on-write: new partitions are written to
the next version and the old ones are left in place. An upsert reads the affected partitions, replaces
the rows with matching keys and rewrites those partitions. Each version records the locations of all
its partitions, so a read is a single scan with no merge step.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.functions.utc import utc_date
from ebbline.operators.joins import look_up
from ebbline.operators.series import newest
from ebbline.session import get_fixed_partition_count
from ebbline.sources.folders import Folder, checkpoint
from ebbline.sources.saved import (
    SUCCESS_MARKER_SETTING,
    CsvTable,
    SavedTable,
    TableVersion,
)

# Partitioning settings. Both are read on a full write; upserts reuse the stored values.
BUCKETS_SETTING = "spark.ebbline.table.buckets"
PERIOD_SETTING = "spark.ebbline.table.monthsPerPeriod"

_SHUFFLE_PARTITIONS_PER_BUCKET = 4
_LAYOUT_FILE = "_layout.json"


class _TableLayout(NamedTuple):
    """A table's schema and partitioning. `homes` maps each partition to the version that last wrote it."""

    schema: dict
    buckets: int
    months: int
    homes: dict[str, str]


class KeyedTable(SavedTable):
    """A Parquet table with upserts by key, hash-partitioned into `bucket=<n>` on the first key column.

    Args:
        time: A timestamp column that never changes for a given key. It subpartitions each bucket into
            `period=<yyyymm>`, so that new rows do not rewrite historical partitions.
    """

    _PREFIX = "version="

    def __init__(self, folder: Folder, *key: str, time: str | None = None) -> None:
        SavedTable.__init__(self, folder, ["bucket", "period"] if time else ["bucket"])
        self.key = list(key)
        self.time = time

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, replacing all rows with matching keys. Existing rows for keys in `cleared` are also deleted."""
        if self.has_reached(version):
            return
        if not self.exists():
            self.replace(df, version)
            return
        current = self._required()
        layout, df = self._layout(current), checkpoint(df)
        changes = (
            df if cleared is None else df.unionByName(cleared, allowMissingColumns=True)
        )
        changes = self._placed(changes, layout)
        if affected := _collect_partitions(changes, self.partition_by):
            retained = look_up(
                self._rows(current, self.partition_by, affected),
                changes.select(*self.key),
                self.key,
                "anti",
            )
            unaffected = {
                partition: location
                for partition, location in layout.homes.items()
                if partition not in affected
            }
            self._save(
                retained.unionByName(df.select(*retained.columns)),
                "patch",
                version,
                layout._replace(homes=unaffected),
            )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert `df`, replacing any existing rows with matching keys."""
        self.upsert(df, version)

    def read_for(self, df: DataFrame, through: int | None = None) -> DataFrame:
        """Return the stored rows that match `df` on the first key column and, if `df` has it, the time column.

        Only partitions that can contain a match are scanned.
        """
        version = self._required(through)
        join_keys = [name for name in (self.key[0], self.time) if name in df.columns]
        partition_cols = self.partition_by[: len(join_keys)]
        keys_df = df.select(*join_keys)
        stored = self._rows(
            version,
            partition_cols,
            _collect_partitions(
                self._placed(keys_df, self._layout(version)), partition_cols
            ),
        )
        return look_up(stored, keys_df.distinct(), join_keys, "semi")

    def superseded(self) -> list[str]:
        """Return the paths of old versions or partitions that neither the current nor the previous version uses."""
        if not (current := self.newest()):
            return []
        retained = [
            version for version in (current, self.newest(current.number - 1)) if version
        ]
        live = {
            (location, name)
            for version in retained
            for name, location in self._layout(version).homes.items()
        }
        folders = []
        for version in self._written():
            if version.number < current.number and version not in retained:
                partitions = self._written_partitions(version.folder)
                stale = [
                    version.folder / name
                    for name in partitions
                    if (version.folder.name, name) not in live
                ]
                folders += stale if len(stale) < len(partitions) else [version.folder]
        return list(map(str, folders))

    def _placed(self, df: DataFrame, layout: _TableLayout) -> DataFrame:
        """Add the partition columns that can be derived from the columns of `df`."""
        df = df.withColumn(
            "bucket",
            F.pmod(
                F.xxhash64(F.col(self.key[0]).cast("string")), F.lit(layout.buckets)
            ),
        )
        if self.time not in df.columns:
            return df
        month_index = (
            F.year(utc_date(self.time)) * 12 + F.month(utc_date(self.time)) - 1
        )
        period_start = month_index - F.pmod(month_index, F.lit(layout.months))
        return df.withColumn(
            "period",
            F.zeroifnull(F.floor(period_start / 12) * 100 + period_start % 12 + 1),
        )

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        """Repartition to limit files per partition and sort by key. AQE splits large partitions across tasks."""
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        repartitioned = (
            df.hint("rebalance", *self.partition_by)
            if aqe_enabled
            else df.repartition(*self.partition_by)
        )
        return repartitioned.sortWithinPartitions(*self.partition_by, *self.key)

    def _write(
        self, df: DataFrame, target: Folder, layout: _TableLayout | None = None
    ) -> None:
        if layout is None:
            spark = self.folder.spark
            default_buckets = max(
                2, get_fixed_partition_count(spark) // _SHUFFLE_PARTITIONS_PER_BUCKET
            )
            settings = (
                spark.conf.get(BUCKETS_SETTING, str(default_buckets)),
                spark.conf.get(PERIOD_SETTING, "12"),
            )
            schema = df.drop(*self.partition_by).schema.toNullable()
            layout = _TableLayout(schema.jsonValue(), *map(int, settings), homes={})
        writer = self._writer(self._in_file_order(self._placed(df, layout))).option(
            SUCCESS_MARKER_SETTING, "false"
        )
        writer.save(str(target), partitionBy=self.partition_by)
        locations = layout.homes | dict.fromkeys(
            self._written_partitions(target), target.name
        )
        (target / _LAYOUT_FILE).write_text(
            json.dumps(layout._replace(homes=locations)._asdict())
        )
        target.mark("_SUCCESS")

    def _load(self, version: TableVersion) -> DataFrame:
        return self._rows(version)

    def _rows(
        self,
        version: TableVersion,
        partition_cols: Sequence[str] = (),
        partitions: set[str] = frozenset(),
    ) -> DataFrame:
        """Read a table version, pruning the scan to `partitions` if `partition_cols` is given."""
        layout = self._layout(version)
        spark = self.folder.spark
        schema = StructType.fromJson(layout.schema)
        if not layout.homes or (partition_cols and not partitions):
            return spark.createDataFrame([], schema).limit(0)
        # Every partition this version wrote is current, and listing its folder is much faster than listing each one.
        paths = {
            location if location == version.folder.name else f"{location}/{name}"
            for name, location in layout.homes.items()
        }
        folders = [str(self.folder / path) for path in sorted(paths)]
        df = self._scan(
            spark.read.schema(schema).option("basePath", str(self.folder)), folders
        )
        if partition_cols:
            df = df.filter(
                f"{_partition_path_sql(partition_cols)} IN ({', '.join(map(repr, sorted(partitions)))})"
            )
        return df.select(*schema.names)

    def _layout(self, version: TableVersion) -> _TableLayout:
        return _TableLayout(**json.loads((version.folder / _LAYOUT_FILE).read_text()))

    def _written_partitions(self, version_folder: Folder) -> list[str]:
        return version_folder.matching(
            "/".join(f"{col_name}=*" for col_name in self.partition_by)
        )


class KeyedCsvTable(KeyedTable, CsvTable):
    """A CSV export with upserts on an integer key. Each key's rows are sorted by `order`.

    Partitioning by key would create millions of small files, so each range of `shelf_size` consecutive
    keys shares one `shelf=<first key>` partition.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Mapping[str, str],
        headers: Mapping[str, str],
        *,
        key: str,
        order: str,
        shelf_size: int,
    ) -> None:
        KeyedTable.__init__(self, folder, key)
        CsvTable.__init__(self, folder, columns, headers, ["shelf"])
        self.order = order
        self.shelf_size = shelf_size

    def newest_lines(self, df: DataFrame, version_col: str) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the row with the highest `version_col`, and add `shelf`.

        Deduplication uses the same sort as the output files, so writing a new table needs no extra shuffle.
        """
        sort_keys = ["shelf", *self.key, self.order]
        repartitioned = self._shelved(
            df.select(*self.columns, version_col)
        ).repartitionByRange(*sort_keys)
        return newest(repartitioned, sort_keys, version_col).select(
            *self.columns, "shelf"
        )

    def _placed(self, df: DataFrame, layout: _TableLayout) -> DataFrame:
        return df if "shelf" in df.columns else self._shelved(df)

    def _shelved(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shelf", F.expr(f"{self.key[0]} - pmod({self.key[0]}, {self.shelf_size})")
        )

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy("shelf", *self.key, self.order)


def _partition_path_sql(partition_cols: Sequence[str]) -> str:
    return " || '/' || ".join(
        f"'{col_name}=' || {col_name}" for col_name in partition_cols
    )


def _collect_partitions(df: DataFrame, partition_cols: Sequence[str]) -> set[str]:
    """Collect the distinct partition paths in `df`. The result size is bounded by the layout, not the row count."""
    return {
        name
        for (name,) in df.select(*partition_cols)
        .distinct()
        .selectExpr(_partition_path_sql(partition_cols))
        .collect()
    }
