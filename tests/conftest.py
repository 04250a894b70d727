from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetmill.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import session_settings, write_tables

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every local file it writes.
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session whose time zone has midnight DST gaps in 2017 and 2018, to catch zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing so that small test data stays spread across partitions, as large data would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that builds a data directory from lists of rows. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)
