"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runledger.plans.parallel import run_concurrently
from runledger.plans.scratch import CHECKPOINT_SETTING
from runledger.session import session_builder
from runledger.store.dataset import Store
from tests.hostile_tables import write_edge_case_tables
from tests.rows import MessageStream, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs that don't benefit from the optimizing JIT but do reuse generated code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Retry failed tasks once to mimic a cluster.
    with session_builder("local[4,2]").config(map=settings).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def on_all_tables(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Run a check concurrently on the sample, edge-case and empty datasets, plus the `odd` dataset if installed."""
    generated_dir = tmp_path_factory.mktemp("tables")
    folders = [
        sample_dir,
        write_edge_case_tables(generated_dir / "hostile"),
        write_tables(generated_dir / "empty"),
    ]
    folders += map(str, Path(sample_dir).parent.glob("odd"))

    def run_check(check: Callable[[str], None], folder: str) -> None:
        try:
            check(folder)
        except Exception as exc:
            exc.add_note(f"on the tables in {folder}")
            raise

    return lambda check: run_concurrently(
        spark, [partial(run_check, check, folder) for folder in folders]
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> MessageStream:
    return MessageStream(spark, tmp_path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.getAll.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
