"""Scratch space in the cluster's shared checkpoint folder, used to materialize DataFrames and truncate lineage."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from runledger.filesystem import Location, OwnedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, OwnedDirectory] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark is running locally."""
    sc = spark.sparkContext
    configured_path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_path:
        return configured_path
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = Location(spark, tempfile.gettempdir()).new_folder("runledger")
    folder.remove_at_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a `with` block on exit. Results must be written or shown before then."""
    folders: list[OwnedDirectory] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedDirectory:
    """Create an empty shared folder, deleted when the enclosing `scratch_scope` ends or else at application exit."""
    folder = Location(spark, get_shared_folder(spark)).new_folder(purpose)
    folder.remove_at_exit()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a shared path that does not exist yet, for temporary output that need not outlive the application."""
    return f"{create_scratch_folder(spark, purpose).path}/{purpose}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return a DataFrame backed by the stored result.

    A table in shared storage survives executor loss, and its size on disk tells Spark whether it is small
    enough to broadcast.
    """
    return _store(df, create_scratch_folder(df.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete all of its intermediate scratch data."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _store(compute(), folder)


def release_materialized(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if (folder := _table_folders.pop(table, None)) is not None:
            folder.remove()


def replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialize `new_df`, then release `old_df`. Used to update state in iterative algorithms."""
    materialized_df = materialize(new_df)
    release_materialized(old_df)
    return materialized_df


def _store(df: DataFrame, folder: OwnedDirectory) -> DataFrame:
    table = write_table(df, f"{folder.path}/table")
    _table_folders[table] = folder
    return table
