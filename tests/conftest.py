"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.session import session_builder
from riskloom.sources.tables import TABLE_SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import append_records, read_parquet_records, force_skew_handling

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Tests are too short-lived to benefit from full JIT optimisation.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to catch unintended conversions of wall-clock timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, awkward_dir: str) -> str:
    """Return a data directory in which every table except ``model_nodes`` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_records(
            folder,
            name,
            read_parquet_records(awkward_dir, name) if name == "model_nodes" else [],
        )
    return str(folder)


@pytest.fixture
def tables_of(tmp_path: Path) -> Callable[..., Path]:
    """Return a function that appends records to the named tables and returns their directory."""

    def write_tables(**tables: list[dict]) -> Path:
        for name, records in tables.items():
            append_records(tmp_path / "tables", name, records)
        return tmp_path / "tables"

    return write_tables


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Force skew handling by treating keys with a few dozen rows as hot keys."""
    with force_skew_handling(spark):
        yield
