import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.slicing import MIN_SLICE_ROWS_SETTING
from tallyhouse.session import SPARK_TUNING_CONFIG
from tallyhouse.sources.layers import Lake
from tests import awkward_data
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    options = SPARK_TUNING_CONFIG | {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST transitions; no result should depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("tallyhouse-tests").master("local[*]")
    session = builder.config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=7)
    )


@pytest.fixture
def small_slices(spark):
    """Lower the slice threshold so that small keys are split like hot keys on a cluster."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
