import os
from pathlib import Path

import pytest

from ledgerloom import Warehouse, build_session
from tests import awkward_bank, small_bank
from tests.support import to_multiset, write_parquet


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def bank(warehouse, tmp_path) -> Warehouse:
    """Return a warehouse with the `small_bank` dataset loaded into its detail layer."""
    small_bank.store_tables(warehouse, tmp_path, small_bank.TABLES)
    return warehouse


@pytest.fixture
def on_small_bank(spark, tmp_path_factory):
    """Return a function that runs a predefined query on `small_bank`, with optional table overrides."""

    def run_query(query, table_overrides: dict | None = None):
        input_dir = tmp_path_factory.mktemp("tables")
        for table, rows in (small_bank.TABLES | (table_overrides or {})).items():
            write_parquet(input_dir, table, rows, table.name)
        return to_multiset(query(spark, str(input_dir)))

    return run_query


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    return awkward_bank.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sf0.01", "awkward"])
def ledger_folder(request) -> Path:
    """Return an input directory, parametrized over the standard and edge-case datasets."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_folder")
    return request.getfixturevalue("data_root") / request.param
