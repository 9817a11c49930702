import os
from pathlib import Path

import pytest

from cupel.session import build_session
from cupel.sinks.warehouse import Warehouse
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    session = build_session(
        "cupel-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    with Warehouse.scratch(spark) as scratch_warehouse:
        yield scratch_warehouse


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(data_root, tmp_path_factory):
    """Return the path to a copy of the smallest landing tables with many edge-case rows added."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)
