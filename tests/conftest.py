import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.settings import Settings
from tests import awkward
from tests.support import LARGE_INPUT_CONF, MEDIUM_INPUT_CONF, configured, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "5g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small input tables with many nulls, ties, duplicates and boundary values."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def other_awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=2))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def input_dir(tmp_path):
    """Per-test directory for input tables."""
    return str(tmp_path / "input")


@pytest.fixture
def settings(tmp_path):
    """Settings with a warehouse directory that persists for the duration of the test."""
    return Settings(warehouse_dir=str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_medium(spark):
    with configured(spark, MEDIUM_INPUT_CONF):
        yield


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield
