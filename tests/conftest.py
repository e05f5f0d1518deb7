"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from doorstep.session import build_session, session_options
from doorstep.sources.storage import Folder
from tests.awkward_tables import write_edge_case_tables

# Results must not depend on the session time zone, broadcast joins, or data fitting in one task.
EDGE_CASE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "doorstep-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def awkward_session(spark) -> Iterator[SparkSession]:
    with session_options(spark, EDGE_CASE_SPARK_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Return the sample or edge-case data directory, applying EDGE_CASE_SPARK_CONF for the latter."""
    if request.param == "awkward":
        request.getfixturevalue("awkward_session")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


class Interrupted(Exception):
    """Raised to simulate an interrupted job."""


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable[[str], None]:
    """Return a function that makes a versioned table's next commit fail after its rows are written."""
    original_create = Folder.create
    tables_to_fail = set()

    def create_or_fail(folder: Folder, name: str, content: bytes = b"") -> None:
        table_name = folder.path.split("/")[-2]
        if table_name in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise Interrupted(table_name)
        original_create(folder, name, content)

    monkeypatch.setattr(Folder, "create", create_or_fail)
    return tables_to_fail.add
