"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdfast.session import build_session
from holdfast.sources.store import Workspace
from tests.support.inputs import InputTables, random_customers, small_registry


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Path to a sample dataset large enough to include every type of corrupt file."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def customers() -> list[dict]:
    """Synthetic customers with a known churn signal, missing values, outliers and rare categories."""
    return random_customers(1_500)


@pytest.fixture(scope="session")
def customer_dir(
    tmp_path_factory: pytest.TempPathFactory, customers: list[dict]
) -> str:
    """Directory containing the synthetic customers and a small model registry."""
    inputs = InputTables(tmp_path_factory.mktemp("customers"))
    return inputs.add(subscribers=customers, model_registry=small_registry())


@pytest.fixture
def inputs(tmp_path: Path) -> InputTables:
    """Empty directory for input tables."""
    return InputTables(tmp_path / "data")


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Workspace:
    """Empty workspace whose path requires URI encoding."""
    return Workspace(spark, str(tmp_path / "job output"))


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
