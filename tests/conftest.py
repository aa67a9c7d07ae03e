from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import generate_edge_case_shop
from tests.support import LARGE_DATA_CONF, write_export
from tillhouse.folders import generate_unique_name
from tillhouse.session import session_builder, settings
from tillhouse.warehouse import Warehouse

# Without its native library, Hadoop spawns a process for every file it creates.
_FAST_JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving, which must not affect results."""
    options = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=options).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("awkward"), generate_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, generate_unique_name("test"), str(tmp_path / "warehouse"), buckets=4
    )
