"""Tests for the command-line interface."""

import pytest

from ebbline.catalog import discover_jobs
from ebbline.cli import main
from ebbline.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("spark")


def test_missing_input_logs_error_and_returns_nonzero_exit_code(tmp_path, caplog):
    assert main(["backtest_trades", str(tmp_path)]) == 1
    assert "price_bars is missing" in caplog.text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
