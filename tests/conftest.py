from pathlib import Path

import pytest

from tests.dirty_sources import generate_dirty_tables
from tests.support import get_test_data_dir, start_spark, write_sources
from tiffinhouse.plans import increment
from tiffinhouse.runtime import partitioning
from tiffinhouse.storage import scope, table
from tiffinhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return get_test_data_dir()


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extracts(spark, tmp_path_factory):
    """Return a factory that writes source tables to a new directory and returns its path."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("extracts"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Override thresholds so small tables use the large-table paths: pruning and compaction."""
    monkeypatch.setattr(table, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(table, "MAX_FOLDERS", 2)
    monkeypatch.setattr(scope, "LISTED_BATCH_ROWS", 12)
    monkeypatch.setattr(scope, "LARGE_BATCH_ROWS", 20)
    monkeypatch.setattr(increment, "BULK_SHARE", 1e9)
    monkeypatch.setattr(partitioning, "LARGE_SCAN_BYTES", 0)
