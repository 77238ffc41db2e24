"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ebbline.operators.chunks import MIN_ROWS_SETTING, SHARES_SETTING
from ebbline.operators.joins import BROADCAST_ROWS_SETTING
from ebbline.session import build_session, session_settings
from ebbline.sources.folders import Folder
from tests.awkward import write_edge_case_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the data set in TEST_DATA_DIR to compare with plain SQL",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_sets() -> Path:
    """Root folder of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market(data_sets: Path) -> Path:
    """The sf0.01 dataset: 40 symbols with years of history."""
    return data_sets / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """A small dataset consisting mostly of edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Folder:
    """An output folder that does not exist yet."""
    return Folder(spark, tmp_path / "out")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: chunk any series longer than 60 rows and disable broadcast joins."""
    settings = {
        MIN_ROWS_SETTING: "60",
        SHARES_SETTING: "1000",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
