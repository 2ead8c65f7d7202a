from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from homeworth.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from homeworth.plans.preparation import PreparationResult
from homeworth.queries.inputs import prepared_houses
from homeworth.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.python.unix.domain.socket.enabled": "true",
            # On tables this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: multiple range partitions per sort, and salted instead of broadcast joins."""
    large_table_conf = {
        BROADCAST_LIMIT_SETTING: "-1",
        ROWS_PER_SALT_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def prepared(spark: SparkSession, data_dir: str) -> PreparationResult:
    return prepared_houses(spark, data_dir, with_test=True)


@pytest.fixture(scope="session")
def gated_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("gated"))
