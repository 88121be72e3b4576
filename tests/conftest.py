"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from carrydesk.session import build_session
from carrydesk.sources.store import Store
from carrydesk.sources.tables import Export
from tests.support.awkward import generate_edge_case_tables
from tests.support.settings import LARGE_DATA_SETTINGS, changed_settings
from tests.support.tables import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # UTC+05:45 exposes hour or date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_huge(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_tables(0),
        files_per_table=2,
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward(spark: SparkSession, awkward_folder: str) -> Export:
    return Export(spark, awkward_folder)


@pytest.fixture
def awkward_store(awkward: Export, tmp_path) -> Store:
    return Store.starting_as(awkward, str(tmp_path / "awkward-store"))


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
