from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from stocktide.session import build_session
from stocktide.sources.store import TableStore
from tests.awkward import EdgeCaseTables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session whose workers start outside the repository and so, as on a cluster, cannot import it."""
    work_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work_dir / "shared"),
    }
    with chdir(work_dir), pytest.MonkeyPatch.context() as patch:
        # The tests run thousands of tiny jobs, which are faster with only the C1 JIT compiler enabled.
        patch.setenv(
            "_JAVA_OPTIONS",
            "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def wide_spark(spark: SparkSession) -> SparkSession:
    """A session that mimics large-scale query plans by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return EdgeCaseTables(seed=1).build()


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict[str, list[dict]]
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows, files=2)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward"])
def case(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """A query's session and data directory: sample data on ``spark``, then edge-case data on ``wide_spark``."""
    session_fixture = "spark" if request.param == "sample" else "wide_spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{request.param}_dir"
    )
