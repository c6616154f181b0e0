import os
from pathlib import Path

import pytest

from casemart import Warehouse
from casemart.session import session_builder
from tests.awkward_data import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty datasets."""
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins, since some lookup tables are too large to broadcast at full scale."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
