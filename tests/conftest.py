import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farelake.plans.lakehouse import Lakehouse
from tests import odd_rows
from tests.support import ZONE_CSV, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a shared SparkSession. It uses a daylight saving time zone to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    """Create a temporary lakehouse. Its directory name contains a space to catch path-handling bugs."""
    (tmp_path / "zones.csv").write_text(ZONE_CSV)
    return Lakehouse.at(
        spark, str(tmp_path / "the lake"), zone_list=str(tmp_path / "zones.csv")
    )
