"""Tests for versioned Parquet tables, scratch directories and input validation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ebbline.session import session_settings
from ebbline.sources.folders import (
    CHECKPOINT_SETTING,
    Folder,
    get_output_folder,
    get_shared_folder,
)
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.sources.tables import InputError, read_bars
from tests.builders import list_files
from tests.compare import collect_values


def test_replace_can_read_from_same_table_and_retains_old_versions(spark, out):
    table = SavedTable(out)
    table.replace(spark.range(2))
    initial_files = list_files(out)
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_values(SavedTable(out).read(), "id") == [(10,), (11,)]
    assert collect_values(table.read(through=0), "id") == [(0,), (1,)]
    assert initial_files < list_files(out)


def test_failed_write_is_not_visible_to_readers(spark, out):
    table = SavedTable(out)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert table.read().count() == 2
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_append_is_idempotent_per_version(spark, out):
    table = SavedTable(out)
    for version in (1, 2, 2, 1):
        table.append(spark.range(3), version)
    assert table.read().count() == 6


def test_compaction_supersedes_appended_folders(spark, out):
    table = SavedTable(out)
    for _ in range(3):
        table.append(spark.range(2))
    table.compact()
    assert len(table.versions()) == 1 and table.superseded() == []
    table.append(spark.range(2))
    assert table.read().count() == 8 and len(table.superseded()) == 3


def test_glob_treats_wildcards_in_base_path_as_literals(spark, tmp_path):
    (tmp_path / "[a]{b}*" / "x=1" / ".y").mkdir(parents=True)
    assert Folder(spark, tmp_path / "[a]{b}*").matching("x=*/*") == ["x=1/.y"]


def test_reading_missing_table_raises_input_error(out):
    with pytest.raises(InputError, match="no saved table"):
        SavedTable(out).read()


def test_missing_input_or_column_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="price_bars is missing"):
        read_bars(spark, tmp_path)
    incomplete_df = spark.sql(
        "SELECT 'A' symbol, now() ts, 1D open, 1D high, now() fetched_at"
    )
    incomplete_df.write.parquet(f"{tmp_path}/price_bars.parquet")
    with pytest.raises(InputError, match="lacks the columns: low, close"):
        read_bars(spark, tmp_path)


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_default_output_folder_is_under_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert Path(str(get_output_folder(spark, None))).parent == tmp_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
