"""Shared fixtures for the text operator tests."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.tables import make_edge_case_documents


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: str) -> str:
    """Return the path of the smallest standard corpus with enough labels for training."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession) -> DataFrame:
    return make_edge_case_documents(spark)
