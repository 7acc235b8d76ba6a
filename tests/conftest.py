import os
from pathlib import Path

import pytest

from cotejo.session import build_session
from tests.awkward import write_edge_case_lakehouse
from tests.support import SqlResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root) -> SqlResults:
    """Return the medium-sized generated dataset with its reference SQL results."""
    return SqlResults(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> SqlResults:
    """Return a small synthetic lakehouse of edge cases with its reference SQL results."""
    return SqlResults(write_edge_case_lakehouse(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(params=["generated", "awkward"])
def tables(request) -> SqlResults:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
