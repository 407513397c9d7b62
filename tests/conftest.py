import os
import uuid
from pathlib import Path

import pytest

from calibrant.session import get_session
from calibrant.sources.schemas import SCHEMAS
from calibrant.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_export_file


@pytest.fixture(scope="session", autouse=True)
def spark():
    # Use a time zone with DST to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as on a cluster.
    session = get_session("local[*,2]", {**settings, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        write_export_file(export_dir, name, rows)
    return str(export_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_export_file(export_dir, name, [])
    return str(export_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
