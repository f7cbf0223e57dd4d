import os

import pytest
from reviewmill.session import get_session
from reviewmill.settings import BROADCAST_ROWS, HOT_GROUP_ROWS
from tests.support.awkward_tables import write_edge_case_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The suite runs thousands of short jobs, which are faster without the C2 JIT compiler.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, tiny_tables) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, like=tiny_tables)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    """Parametrise a test over the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Lower the size thresholds so a few hundred rows exercise the large-scale code paths."""
    configure(
        {
            HOT_GROUP_ROWS.key: 25,
            BROADCAST_ROWS.key: 40,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 4,
        }
    )
