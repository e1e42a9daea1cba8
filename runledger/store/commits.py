"""Atomic multi-table transactions over Parquet, backed by a commit log.

Each write in a transaction goes to a new folder. A numbered log entry, created last, records which folders
belong to which table. Readers resolve folders only through the log, so they never see a partial transaction.
Data is never overwritten or deleted, which isolates readers from later commits. Only one writer is supported
at a time; a concurrent writer fails when its commit number already exists.
"""

from __future__ import annotations

import copy
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import explode, lit, try_element_at
from pyspark.sql.types import StructType

from runledger.filesystem import Location, DiskUsage, find_last_sequence_number
from runledger.plans.literals import literal_dataframe
from runledger.plans.parallel import run_concurrently

_COMMIT_LOG_DIR = "_commits"

# Every Nth commit writes a full manifest instead of a delta, which bounds the log entries a reader must replay.
_FULL_MANIFEST_INTERVAL = 100


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of the rejected transaction's writes are visible."""


class RewoundCheckpointError(RuntimeError):
    """A batch predates the stream's last committed one, so batch IDs no longer identify what was written."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its number restarts with every new checkpoint, so the stream's id is part of its name."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class CommitState:
    """Each table's folders and the commit metadata (`marks`) as of commit `number`."""

    number: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    def followed_by(self, entry: Mapping[str, Any]) -> CommitState:
        removed = set(entry["retired"])
        folders = {
            table: [name for name in names if name not in removed]
            for table, names in self.folders.items()
        }
        for table, names in entry["added"].items():
            folders[table] = folders.get(table, []) + names
        return CommitState(self.number + 1, folders, entry["marks"])

    def next_batch(self, stream_id: str) -> MicroBatch:
        """Return the batch that follows the stream's last committed batch."""
        return MicroBatch(
            stream_id, self.marks.get("last_batches", {}).get(stream_id, -1) + 1
        )

    def has_batch(self, batch: MicroBatch) -> bool:
        """Return whether the batch is already committed, e.g. when Spark replays it after a post-commit crash."""
        last = self.next_batch(batch.stream_id).batch_id - 1
        if batch.batch_id < last:
            # Spark replays only the last batch. An older ID may now cover other rows, so skipping could lose data.
            raise RewoundCheckpointError(
                f"got batch {batch.batch_id} after {last}; start from a new checkpoint"
            )
        return batch.batch_id == last


class TableSet:
    """Tables that share a root folder and commit log. A table that was never written reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schemas = schemas
        self._known = CommitState()
        self._is_pinned = False
        self._usage: dict[str, dict[str, DiskUsage]] = {}

    def state(self) -> CommitState:
        """Return the latest commit state, or the pinned state if this view is pinned."""
        if not self._is_pinned:
            self._known = self._state_at(
                find_last_sequence_number(self.log_file, self._known.number)
            )
        return self._known

    def pinned(self, commit_number: int | None = None) -> Self:
        """Return a view of the tables pinned to a commit, by default the current one."""
        view = copy.copy(self)
        view._known, view._is_pinned = (
            self.state() if commit_number is None else self._state_at(commit_number)
        ), True
        return view

    def folders(self, table: str) -> list[str]:
        return self.state().folders.get(table, [])

    def schema(self, table: str) -> StructType:
        return self.schemas[table]

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        paths = [
            self.path_of(name)
            for name in (self.folders(table) if folders is None else folders)
        ]
        if not paths:
            return literal_dataframe(self.spark, [], self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(
            *paths, recursiveFileLookup=True
        )

    def written_since(self, baseline: TableSet, table: str) -> DataFrame:
        """Read the folders added to a table since `baseline`, an earlier pinned view."""
        baseline_folders = set(baseline.folders(table))
        return self.read(
            table,
            [name for name in self.folders(table) if name not in baseline_folders],
        )

    def follow(self, table: str) -> DataFrame:
        """Stream the `folder` names that add new rows to a table, excluding rewrites of existing rows."""
        log_dir = self.root / _COMMIT_LOG_DIR
        log_dir.make_folder()
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", _FULL_MANIFEST_INTERVAL
        )
        entries_df = reader.schema("new_rows map<string, array<string>>").json(
            log_dir.path
        )
        return entries_df.select(
            explode(try_element_at("new_rows", lit(table))).alias("folder")
        )

    def usage(self, table: str) -> dict[str, DiskUsage]:
        """Return a table's file count and size per folder, oldest first. Cached, since folders are immutable."""
        cached = self._usage.get(table, {})
        self._usage[table] = {
            name: cached.get(name) or self.location_of(name).usage()
            for name in self.folders(table)
        }
        return self._usage[table]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by rewrites or failed transactions. Safe to delete once no running job uses them."""
        folders = self.state().folders
        referenced = {name for names in folders.values() for name in names}
        tables = sorted({*self.schemas, *folders})
        on_disk = (
            f"{table}/{child}"
            for table in tables
            for child in (self.root / table).children()
        )
        return [self.path_of(name) for name in on_disk if name not in referenced]

    def begin(self) -> Transaction:
        return Transaction(self)

    def path_of(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders are relative so the root can move; linked folders are URIs."""
        return folder if ":" in folder else f"{self.root.path}/{folder}"

    def location_of(self, folder: str) -> Location:
        return Location(self.spark, self.path_of(folder))

    def log_file(self, commit_number: int) -> Location:
        return self.root / f"{_COMMIT_LOG_DIR}/{commit_number:012d}.json"

    def _state_at(self, commit_number: int) -> CommitState:
        last_manifest = max(1, commit_number - commit_number % _FULL_MANIFEST_INTERVAL)
        state = (
            self._known
            if last_manifest <= self._known.number <= commit_number
            else CommitState(last_manifest - 1)
        )
        while state.number < commit_number:
            state = state.followed_by(self.log_file(state.number + 1).read_json())
        return state


class Transaction:
    """Writes that become visible atomically on `commit`. `before` is the snapshot the transaction started from."""

    def __init__(self, tables: TableSet):
        self.before = tables.pinned()
        self.marks = dict(self.before.state().marks)
        self._added: dict[str, list[str]] = defaultdict(list)
        self._new_rows: dict[str, list[str]] = defaultdict(list)
        self._retired: list[str] = []
        self._unwritten: dict[str, DataFrameWriter] = {}

    @property
    def has_rows(self) -> bool:
        return bool(self._added)

    def append(self, table: str, df: DataFrame, prefix: str = "") -> None:
        """Append rows conformed to the table's schema: extra columns are dropped and missing ones are null.

        The new folder's name starts with `prefix`.
        """
        self._new_rows[table].append(self._new_folder(table, df, prefix))

    def replace(
        self,
        table: str,
        df: DataFrame,
        folders: Sequence[str] | None = None,
        prefix: str = "",
        partition_cols: Sequence[str] = (),
    ) -> None:
        """Replace the whole table, or the given folders, with `df`. `partition_cols` are extra columns of `df`."""
        self._new_folder(table, df, prefix, partition_cols)
        self.retire(self.before.folders(table) if folders is None else folders)

    def retire(self, folders: Sequence[str]) -> None:
        """Remove folders from their tables without deleting them from disk."""
        self._retired += folders

    def link(self, table: str, path: str) -> None:
        """Register existing Parquet data as part of a table without copying or modifying it."""
        folder = Location(self.before.spark, path).qualified()
        self._added[table].append(folder)
        self._new_rows[table].append(folder)

    def write(self) -> None:
        """Run all pending writes concurrently. The data is not visible to readers until the commit."""
        pending, self._unwritten = self._unwritten, {}
        run_concurrently(
            self.before.spark,
            [partial(writer.parquet, path) for path, writer in pending.items()],
        )

    def commit(self, batch: MicroBatch | None = None) -> None:
        """Flush pending writes and commit the transaction, recording its micro-batch if given."""
        self.write()
        if batch:
            self.marks["last_batches"] = {
                **self.marks.get("last_batches", {}),
                batch.stream_id: batch.batch_id,
            }
        entry = {
            "added": self._added,
            "new_rows": self._new_rows,
            "retired": self._retired,
            "marks": self.marks,
        }
        state = self.before.state().followed_by(entry)
        if state.number % _FULL_MANIFEST_INTERVAL == 0:
            entry = {**entry, "added": state.folders, "retired": []}
        try:
            self.before.log_file(state.number).create_json(entry)
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.before.root.path} was changed by another writer"
            ) from exc

    def _new_folder(
        self, table: str, df: DataFrame, prefix: str, partition_cols: Sequence[str] = ()
    ) -> str:
        folder = f"{table}/{prefix}{uuid.uuid4().hex}"
        schema = StructType(
            [*self.before.schema(table), *(df.schema[name] for name in partition_cols)]
        )
        self._unwritten[self.before.path_of(folder)] = df.to(schema).write.partitionBy(
            *partition_cols
        )
        self._added[table].append(folder)
        return folder
