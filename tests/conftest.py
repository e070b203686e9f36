"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.samples import generate_messy_tables, write_tables
from tillmark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a large UTC offset that keeps even tiny data in multiple partitions."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillmark tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={root}",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function mapping a scale factor, such as ``sf0.01``, to its sample directory."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: str(Path(root, scale))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case version of every input table and return the directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def on_write(monkeypatch: pytest.MonkeyPatch) -> Callable[[Callable], list]:
    """Register a callback to run on each subsequently written DataFrame and collect its results."""

    def register_callback(callback: Callable[[DataFrame], object]) -> list:
        results = []
        original_init = DataFrameWriter.__init__

        def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
            results.append(callback(df))
            original_init(writer, df)

        monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
        return results

    return register_callback
