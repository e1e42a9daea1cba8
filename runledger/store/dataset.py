"""The store: versioned records with their history, lineage, dead letters and consumed offsets."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, StructType

from runledger.operators.positions import is_from_broker
from runledger.plans.literals import literal_dataframe
from runledger.schema import (
    DEAD_LETTERS,
    FIELD_KINDS,
    HISTORY,
    LINEAGE,
    OFFSETS,
    POSITION,
    RECORDS,
    SCHEMAS,
    INGESTED_FILES,
    columns,
)
from runledger.store.commits import MicroBatch, Transaction, TableSet
from runledger.store.lineage_rows import (
    IDS_PER_RECORD,
    run_subfolder,
    build_version_lineage,
)
from runledger.store.shared import SharedTable
from runledger.store.spans import may_contain_versions, format_version_range_label

STORE_TABLES = (RECORDS, HISTORY, DEAD_LETTERS, LINEAGE, OFFSETS, INGESTED_FILES)

# Operations recorded in the history table: append, soft delete and compaction.
WRITE = "WRITE"
DELETE = "DELETE"
OPTIMIZE = "OPTIMIZE"

# Intermediate columns used during ingestion, in addition to the table columns.
_WORKING_COLUMNS = (
    "broker_time",
    "is_message",
    "is_valid",
    "is_stored",
    "window_start",
    "word",
    "bits",
    "outcome",
)


def is_in_snapshot(version: int | Column | None, withdrawn_in: Column) -> Column:
    """Return a predicate for records added and not yet soft-deleted as of `version` (None for the current one)."""
    if version is None:
        return withdrawn_in.isNull()
    return (col("delta_version") <= version) & (
        withdrawn_in.isNull() | (withdrawn_in > version)
    )


def validate_snapshot_version(version: int | None, latest: int | None) -> None:
    """Reject a future version, since its snapshot would change with the next append."""
    if version is not None and (latest is None or version > latest):
        raise ValueError(f"there is no version {version} yet; the latest is {latest}")


def resume_offsets(offsets_df: DataFrame) -> DataFrame:
    """Return the next offset to consume for each partition that has a committed batch."""
    return (
        offsets_df.filter("is_committed")
        .groupBy("msg_partition")
        .agg(F.max("until_offset").alias("resume_offset"))
    )


class Store(TableSet):
    """A versioned dataset. Each record carries the version that added it, so snapshots use predicate pushdown.

    If `shared_table` is set, a plain Parquet copy of the dataset at that path is synced after each commit.
    """

    def __init__(self, spark: SparkSession, path: str, shared_table: str = ""):
        super().__init__(spark, path, {table: SCHEMAS[table] for table in STORE_TABLES})
        self.shared_table = SharedTable(spark, shared_table) if shared_table else None

    def added_fields(self) -> dict[str, DataType]:
        """Return the record fields added beyond the nine standard ones. They are null in rows that predate them."""
        return {
            name: FIELD_KINDS[kind]
            for name, kind in self.state().marks.get("added_fields", {}).items()
        }

    def add_fields(self, field_kinds: Mapping[str, str]) -> None:
        """Evolve the schema to store more message keys as text, number or boolean. No data is rewritten."""
        txn = self.begin()
        existing = txn.marks.get("added_fields", {})
        used = {
            *SCHEMAS[RECORDS].names,
            *SCHEMAS[DEAD_LETTERS].names,
            *_WORKING_COLUMNS,
            *map(str.lower, existing),
        }
        new_fields = {
            name: kind
            for name, kind in field_kinds.items()
            if existing.get(name) != kind
        }
        for name, kind in new_fields.items():
            if (
                kind not in FIELD_KINDS
                or name.lower() in used
                or not re.fullmatch(r"[A-Za-z]\w*", name)
            ):
                raise ValueError(
                    f"cannot add {name!r} as {kind!r}: it needs a new name and one of {list(FIELD_KINDS)}"
                )
            used.add(name.lower())
        if new_fields:
            txn.marks["added_fields"] = existing | new_fields
            txn.commit()

    def schema(self, table: str) -> StructType:
        added_fields = columns(**self.added_fields()) if table == RECORDS else []
        return StructType([*super().schema(table), *added_fields])

    def latest_version(self) -> int | None:
        return self.state().marks.get("version")

    def next_offsets(self) -> Mapping[str, int]:
        """Return the highest consumed offset plus one, keyed by broker partition as a string."""
        return self.state().marks.get("next_offsets", {})

    def read_around(self, table: str, versions: range | None) -> DataFrame:
        """Read a table, pruning folders outside `versions` before file listing. May include other versions."""
        return self.read(
            table,
            [
                name
                for name in self.folders(table)
                if versions is None or may_contain_versions(name, versions)
            ],
        )

    def lineage_around(self, run_id: str) -> DataFrame:
        """Read a run's lineage, pruning compacted folders to the run's bucket. May include other runs."""
        bucket_paths = {
            name: run_subfolder(name, run_id) for name in self.folders(LINEAGE)
        }
        existing = [
            path
            for name, path in bucket_paths.items()
            if path == name or self.location_of(path).exists()
        ]
        return self.read(LINEAGE, existing)

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return the dataset as of a version, by default the current one."""
        store = self.pinned()
        validate_snapshot_version(version, store.latest_version())
        records_df = store.read_around(
            RECORDS, None if version is None else range(version + 1)
        )
        return records_df.filter(is_in_snapshot(version, store.withdrawn_in()))

    def withdrawn_in(self) -> Column:
        """Return a column with the version that soft-deleted each record, or null if none did."""
        delete_versions = []
        for deletion in self.state().marks.get("withdrawals", []):
            condition = col("delta_version") <= deletion["through_version"]
            for name, value in deletion["fields"].items():
                condition &= col(name) == value
            delete_versions.append(when(condition, deletion["version"]))
        return coalesce(*delete_versions, lit(None)).cast("bigint")

    def history(self) -> DataFrame:
        """Return the history, with one row per version."""
        return self.read(HISTORY).filter(col("delta_version").isNotNull())

    def batches(self) -> DataFrame:
        """Return valid and invalid row counts for every stored batch, including those that created no version."""
        return self.read(HISTORY).filter(col("batch_id").isNotNull())

    def lineage(self) -> DataFrame:
        return self.read(LINEAGE)

    def dead_letters(self) -> DataFrame:
        return self.read(DEAD_LETTERS)

    def positions(self) -> DataFrame:
        """Return the partition and offset of every message ever stored or rejected. May contain duplicates."""
        return (
            self.read(RECORDS)
            .select(*POSITION)
            .union(self.dead_letters().select(*POSITION))
        )

    def begin(self) -> StoreTransaction:
        return StoreTransaction(self)

    def begin_first(self) -> StoreTransaction:
        """Begin the initial transaction, raising if the store is not empty."""
        if self.state().number:
            raise ValueError(f"{self.root.path} is not empty")
        return self.begin()

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Initialize an empty store from Parquet paths keyed by table name. The data is linked, not copied."""
        txn = self.begin_first()
        for table, path in paths.items():
            txn.link(table, path)
        for table, column, metadata_key in (
            (HISTORY, "delta_version", "version"),
            (LINEAGE, "id", "lineage_id"),
        ):
            if table in paths:
                df = self.spark.read.schema(SCHEMAS[table]).parquet(paths[table])
                txn.marks[metadata_key] = df.agg(F.max(column)).first()[0]
        if OFFSETS in paths:
            offsets_df = self.spark.read.schema(SCHEMAS[OFFSETS]).parquet(
                paths[OFFSETS]
            )
            txn.advance_offsets(
                dict(resume_offsets(offsets_df.filter(is_from_broker())).collect())
            )
        txn.commit()

    def branch_from(self, source: Store, tables: Sequence[str]) -> None:
        """Initialize an empty store as a shallow clone of the given tables. `source` is never modified."""
        txn, source = self.begin_first(), source.pinned()
        txn.marks.update(source.state().marks)
        for table in tables:
            for folder in source.folders(table):
                txn.link(table, source.path_of(folder))
        txn.commit()


class StoreTransaction(Transaction):
    """A transaction on the store that may create a dataset version."""

    before: Store

    def take_versions(self, count: int = 1) -> int:
        """Reserve the next version numbers and return the first."""
        latest_version = self.marks.get("version")
        first_version = 0 if latest_version is None else latest_version + 1
        if count:
            self.marks["version"] = first_version + count - 1
        return first_version

    def take_lineage_ids(self, count: int) -> int:
        """Reserve the next lineage IDs and return the first."""
        last_id = self.marks.get("lineage_id") or 0
        self.marks["lineage_id"] = last_id + count
        return last_id + 1

    def append_version(
        self,
        records_df: DataFrame,
        batch_label: str,
        row_count: int,
        git_sha: str | None,
    ) -> int:
        """Append valid records and their lineage as a new version, given their row count and minimum Git SHA."""
        version = self.take_versions()
        first_id = self.take_lineage_ids(row_count * IDS_PER_RECORD)
        records_df = records_df.withColumn("delta_version", lit(version).cast("bigint"))
        label = format_version_range_label(version, version)
        self.append(RECORDS, records_df, label)
        self.append(
            LINEAGE,
            build_version_lineage(
                records_df, batch_label, row_count, git_sha, first_id
            ),
            label,
        )
        return version

    def advance_offsets(self, offsets: Mapping[int, int]) -> None:
        """Advance the consumed offsets of broker partitions. Other partitions never resume, so are not tracked."""
        current = self.marks.get("next_offsets", {})
        updates = {
            str(partition): offset
            for partition, offset in offsets.items()
            if partition >= 0
        }
        self.marks["next_offsets"] = current | {
            key: max(end, current.get(key, end)) for key, end in updates.items()
        }

    def append_with_versions(self, records_df: DataFrame) -> None:
        """Append records that already have a `delta_version`, e.g. when migrating a dataset."""
        min_version, max_version = records_df.agg(
            F.min("delta_version"), F.max("delta_version")
        ).first()
        if min_version is not None:
            self.append(
                RECORDS,
                records_df,
                format_version_range_label(min_version, max_version),
            )
            self.skip_versions_to(max_version)

    def skip_versions_to(self, version: int | None) -> None:
        """Advance the version counter to at least `version`, which is in use but may be missing from the history."""
        self.marks["version"] = max(
            (v for v in (version, self.marks.get("version")) if v is not None),
            default=None,
        )

    def commit(self, batch: MicroBatch | None = None) -> None:
        super().commit(batch)
        if shared_table := self.before.shared_table:
            store = self.before.pinned(self.before.state().number + 1)
            shared_table.catch_up(store, is_in_snapshot(None, store.withdrawn_in()))

    def withdraw(self, field_values: Mapping[str, str], through_version: int) -> int:
        """Create a version that soft-deletes records matching `field_values`, up to and including `through_version`."""
        version = self.take_versions()
        deletion = {
            "version": version,
            "through_version": through_version,
            "fields": dict(field_values),
        }
        self.marks["withdrawals"] = [*self.marks.get("withdrawals", []), deletion]
        return version

    def log(self, version: int | None, operation: str, **details: str | int) -> None:
        """Append a history row. Pending writes are flushed first so its timestamp is close to the commit time."""
        self.write()
        row = {
            "delta_version": version,
            "committed_at": datetime.now(UTC),
            "operation": operation,
            **details,
        }
        self.append(
            HISTORY, literal_dataframe(self.before.spark, [row], SCHEMAS[HISTORY])
        )
