"""Tests for keyed table upserts: table contents and the partitions that each upsert reads and writes."""

import re
from pathlib import Path

import pytest

from ebbline.session import session_settings
from ebbline.sources.keyed import BUCKETS_SETTING, KeyedTable
from tests.builders import list_files
from tests.compare import collect_values


def _pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def _list_parquet_files(folder) -> set[Path]:
    return {path for path in list_files(folder) if path.suffix == ".parquet"}


def test_upsert_replaces_only_specified_keys(spark, out):
    table = KeyedTable(out, "key")
    table.replace(
        _pairs(spark, ("a", 1), ("a", 2), ("A", 3), ("b", 4), ("c", 5), (None, 0))
    )
    table.upsert(
        _pairs(spark, ("a", 6), ("d", 7)),
        cleared=_pairs(spark, ("a", 0), ("b", 0), ("c", 0)),
    )
    table.upsert(_pairs(spark, ("c", 8), (None, 9)))
    expected = [("A", 3), ("a", 6), ("c", 8), ("d", 7), (None, 9)]
    assert collect_values(KeyedTable(out, "key").read(), "*") == expected
    assert collect_values(
        table.read_for(_pairs(spark, ("a", 0), ("it's new", 0))), "*"
    ) == [("a", 6)]
    assert table.read_for(_pairs(spark)).count() == 0


def test_earlier_versions_stay_readable_and_replayed_version_is_noop(spark, out):
    expected, snapshots = {}, []
    for version in range(5):
        upserted_key, deleted_key = "abcd"[version % 4], "abcd"[version % 3]
        KeyedTable(out, "key").upsert(
            _pairs(spark, (upserted_key, version)),
            version,
            cleared=_pairs(spark, (deleted_key, 0)),
        )
        expected = {
            **{key: value for key, value in expected.items() if key != deleted_key},
            upserted_key: version,
        }
        snapshots.append(sorted(expected.items()))
    table = KeyedTable(out, "key")
    table.upsert(_pairs(spark, ("a", -1)), 4)
    assert [collect_values(table.read(version), "*") for version in (1, 3, None)] == [
        snapshots[1],
        snapshots[3],
        snapshots[4],
    ]


def test_upsert_supports_empty_initial_load_and_deleting_all_rows(spark, out):
    KeyedTable(out, "key").upsert(_pairs(spark))
    KeyedTable(out, "key").upsert(_pairs(spark, ("a", 1)))
    KeyedTable(out, "key").upsert(_pairs(spark), cleared=_pairs(spark, ("a", 0)))
    result_df = KeyedTable(out, "key").read()
    assert result_df.dtypes == _pairs(spark).dtypes and result_df.count() == 0


def test_upsert_without_commit_marker_is_not_visible(spark, out, monkeypatch):
    table = KeyedTable(out, "key")
    table.replace(_pairs(spark, ("a", 1)))
    with monkeypatch.context() as patch:
        patch.setattr("ebbline.sources.folders.Folder.mark", lambda *_: None)
        table.upsert(_pairs(spark, ("a", 2)))
    table.upsert(_pairs(spark, ("b", 3)))
    assert collect_values(table.read(), "*") == [("a", 1), ("b", 3)]


def test_writes_one_file_per_partition_with_aqe_disabled(spark, out):
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false", BUCKETS_SETTING: "3"}
    ):
        KeyedTable(out, "id").replace(spark.range(1000, numPartitions=5))
    assert len(_list_parquet_files(out)) == 3


def test_bucket_layout_is_unchanged_until_compaction(spark, out):
    table = KeyedTable(out, "key")
    rows = [(f"{i:02d}", i) for i in range(40)]
    table.replace(_pairs(spark, *rows))
    with session_settings(spark, {BUCKETS_SETTING: "5"}):
        for _ in range(3):
            table.upsert(_pairs(spark, rows[0]))
        stale_partition, stale_version = table.superseded()
        assert re.search(r"0-whole-\w+/bucket=\d$", stale_partition) and re.search(
            r"1-patch-\w+$", stale_version
        )
        active_files = table.read().inputFiles() + table.read(through=2).inputFiles()
        assert not any(
            stale_partition in path or stale_version in path for path in active_files
        )
        table.compact()
    assert len(table.newest().folder.matching("bucket=*")) == 5
    assert collect_values(table.read(), "*") == rows
