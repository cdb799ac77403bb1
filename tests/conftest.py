from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from daybook.session import build_session
from daybook.sources.lake import Lake
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # On data this small, optimizing generated code takes longer than running it.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override a Spark config value for the duration of one test."""
    with ExitStack() as stack:

        def set_for_test(name: str, value: str) -> None:
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_for_test


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with one year of typical data for 40 sites."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory with edge-case data for a few sites."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every table is empty."""
    tables = {name: table.slice(0, 0) for name, table in awkward_data.tables().items()}
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
