"""Tests that compare each job's output with its reference SQL query."""

from dataclasses import asdict

import pytest

from ebbline import Rule
from ebbline.catalog import discover_jobs
from ebbline.plain_sql import has_statement
from ebbline.session import session_settings
from tests.builders import write_tables
from tests.compare import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
JOBS_REQUIRING_EXTRA_INPUTS = ("add_csv_bars", "add_csv_trades", "load_csv_folder")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_market_data(spark, data_sets, pytestconfig, name):
    tables = data_sets / pytestconfig.getoption("scale")
    assert_matches_sql(JOBS[name](spark, tables), tables, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.usefixtures("as_if_huge")
def test_job_matches_sql_on_chunked_edge_case_data_in_non_utc_time_zone(
    spark, awkward, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        assert_matches_sql(JOBS[name](spark, awkward), awkward, name)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_EXTRA_INPUTS]
)
def test_job_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []


def test_overfit_check_includes_parameter_sets_without_trades(spark, tmp_path):
    tables = write_tables(tmp_path, parameter_sets=[{"set_id": 1, **asdict(Rule())}])
    result_df = JOBS["sweep_overfit_check"](spark, tables)
    assert result_df.count() == 70
    assert_matches_sql(result_df, tables, "sweep_overfit_check")
