"""Shared fixtures, including a Spark session configured to expose bugs that local defaults would hide."""

import os

import pytest

from farelake.session import build_session
from farelake.sources import Warehouse
from tests.awkward import write_edge_case_tables, write_tables
from tests.rows import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "6g",
            # Use different JVM and session time zones, both with DST: results must not depend on either.
            "spark.driver.extraJavaOptions": (
                f"-Duser.timezone=America/New_York -Dderby.stream.error.file={base_dir / 'derby.log'}"
            ),
            "spark.sql.session.timeZone": "Europe/Berlin",
            # Keep several partitions even for tiny inputs, so that groups really are split across them.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark):
    return lambda entity, *rows: make_df(spark, entity.raw_schema, list(rows))
