import os
from pathlib import Path

import pytest

from shoptrail.session import session_builder
from tests.samples import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark():
    """SparkSession in a time zone with daylight saving, to catch code that assumes UTC."""
    session = (
        session_builder("shoptrail tests")
        .master("local[*]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    """Path to a synthetic dataset with nulls, ties, duplicates and boundary timestamps."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Path to an empty dataset."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_dataset(data_dir)
    return str(data_dir)
