"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from ebbline import Rule
from ebbline.operators.joins import BROADCAST_BYTES_SETTING, look_up
from ebbline.plans.backtests import run_totals, backtest_stored_bars
from ebbline.plans.charts import candle_series
from ebbline.plans.indicators import signal_counts
from ebbline.plans.portfolio import marked_equity
from ebbline.plans.reports import headline_report
from ebbline.plans.tuning import parameter_sweep
from ebbline.session import session_settings


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def _count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def _trades(spark, tables):
    return backtest_stored_bars(spark, tables, Rule())


@pytest.mark.parametrize(
    "job", [_trades, signal_counts, marked_equity, headline_report]
)
def test_core_jobs_shuffle_once_and_stay_in_the_jvm(spark, market, plan_of, job):
    plan = plan_of(job(spark, market))
    assert _count_operators("Exchange", plan) == 1
    assert not re.search(
        "SinglePartition|Python|Pandas|Cartesian|NestedLoop|unboundedfollowing", plan
    )


def test_sweep_shuffles_bars_once_for_all_parameter_sets(spark, market, plan_of):
    assert plan_of(parameter_sweep(spark, market)).count("REPARTITION_BY_COL") == 1


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, market, plan_of):
    assert "GreaterThanOrEqual(ts," in plan_of(candle_series(spark, market))
    read_schema = "symbol:string,ts:timestamp,high:double,low:double,close:double,fetched_at:timestamp"
    assert f"ReadSchema: struct<{read_schema}>" in plan_of(signal_counts(spark, market))


@pytest.mark.usefixtures("as_if_huge")
def test_long_series_are_partitioned_by_chunk_and_limited_before_next_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(run_totals(spark, awkward))
    partition_keys = re.findall(r"hashpartitioning\((.*)\), REPARTITION_BY_COL", plan)
    assert partition_keys
    assert all("_chunk" in keys for keys in partition_keys)
    assert "row_number(), 3, Partial" in plan
    assert "count(distinct" not in plan


@pytest.mark.parametrize(
    ("value", "is_broadcast"), [("'x'", True), ("struct(repeat('x', 1000))", False)]
)
def test_lookup_table_is_broadcast_only_within_byte_threshold(
    spark, plan_of, value, is_broadcast
):
    lookup_df = spark.range(10).selectExpr("id", f"{value} AS value")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "5000"}):
        assert (
            "Broadcast" in plan_of(look_up(spark.range(100), lookup_df, ["id"]))
        ) == is_broadcast
