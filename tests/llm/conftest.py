"""Shared DataFrame fixtures for the corpus operator tests."""

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from carrydesk.llm.corpus import read_table
from tests.llm.rows import EDGE_CASE_ROWS, make_documents

# Disable timing checks: the first example's runtime includes imports and vocabulary loading.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def sample_documents(spark: SparkSession, sample_folder: str) -> DataFrame:
    return read_table(spark, sample_folder, "documents")


@pytest.fixture(scope="session")
def sample_labels(spark: SparkSession, sample_folder: str) -> DataFrame:
    return read_table(spark, sample_folder, "labels")
