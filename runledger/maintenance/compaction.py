"""Compaction of the small files produced by frequent appends."""

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit

from runledger.filesystem import DiskUsage
from runledger.functions.aggregates import row_count, value_range
from runledger.lineage.history import with_cumulative_rows
from runledger.plans.sizes import estimate_memory_bytes
from runledger.schema import (
    DEAD_LETTERS,
    HISTORY,
    LINEAGE,
    OFFSETS,
    POSITION,
    RECORDS,
    STORAGE_SORT_KEYS,
)
from runledger.store.dataset import OPTIMIZE, Store
from runledger.store.lineage_rows import get_bucket_count, rewrite_lineage
from runledger.store.spans import merge_version_range_labels

TARGET_FILE_BYTES = 128 * 1024**2

# Compaction blocks the consumer, so even a small one is spread over up to this many tasks. Their output files are
# compacted again later, once there is enough data to fill them.
_TARGET_PARALLELISM = 8
_MIN_BYTES_PER_TASK = 4 * 1024**2

# Each task sorts its file's rows in memory, where they are many times larger than on disk. Files that reach half this
# limit count as full regardless of their compressed size, and are labelled as such in the folder name.
_SORT_BYTES = 256 * 1024**2
_FULL_LABEL = "full-"
_FULL_FOLDER_PATTERN = re.compile(rf"[/-]{_FULL_LABEL}[0-9a-f]{{32}}$")

# Files are range-partitioned on these keys so that Parquet statistics allow data skipping. Lineage has its own layout.
_SORT_KEYS = {
    RECORDS: STORAGE_SORT_KEYS,
    DEAD_LETTERS: POSITION,
    HISTORY: ("delta_version",),
    OFFSETS: ("planned_at", "msg_partition"),
}


def compact(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> int | None:
    """Compact small files into files of up to `target_bytes`. Return the new version, or None for a no-op.

    A table is compacted only if that at least halves its small file count. Folders whose files are large enough are
    not read. Every row keeps its version, so snapshots are unchanged, and the version ranges of the new record files
    overlap only at their boundaries. The files are replaced in one commit; until then readers see only the old ones.

    If a file's rows would be too large for one task to sort in memory, more and smaller files are written, though
    always fewer than the number of input files.
    """
    txn, compacted_tables = store.begin(), set()
    for table in (*_SORT_KEYS, LINEAGE):
        usage_by_folder = txn.before.usage(table)
        folders = [
            name
            for name, usage in usage_by_folder.items()
            if _needs_compaction(name, usage, target_bytes)
        ]
        file_count = sum(
            math.ceil(usage_by_folder[name].files / get_bucket_count(name))
            for name in folders
        )
        target_files = _target_file_count(
            sum(usage_by_folder[name].bytes for name in folders), target_bytes
        )
        if 2 * target_files > file_count:
            continue
        df = txn.before.read(table, folders)
        if table == LINEAGE:
            rewrite_lineage(txn, df, folders)
        else:
            sort_tasks = estimate_memory_bytes(df) / _SORT_BYTES
            target_files = min(max(target_files, math.ceil(sort_tasks)), file_count - 1)
            sorted_df = df.repartitionByRange(
                target_files, *_SORT_KEYS[table]
            ).sortWithinPartitions(*_SORT_KEYS[table])
            txn.replace(
                table,
                sorted_df,
                folders,
                merge_version_range_labels(folders)
                + (_FULL_LABEL if 2 * sort_tasks >= target_files else ""),
            )
        compacted_tables.add(table)
    # Every compaction adds a history file, so the history table alone must not trigger another compaction.
    if compacted_tables <= {HISTORY}:
        return None
    version = txn.take_versions()
    txn.log(version, OPTIMIZE)
    txn.commit()
    return version


def _needs_compaction(folder: str, usage: DiskUsage, target_bytes: int) -> bool:
    return (
        2 * usage.bytes < usage.files * target_bytes
        and not _FULL_FOLDER_PATTERN.search(folder)
    )


def _target_file_count(total_bytes: int, target_bytes: int) -> int:
    return max(
        1,
        math.ceil(total_bytes / target_bytes),
        min(_TARGET_PARALLELISM, total_bytes // _MIN_BYTES_PER_TASK),
    )


def count_data_files(store: Store) -> int:
    """Return the number of data files in the store's records table."""
    return sum(usage.files for usage in store.usage(RECORDS).values())


def compact_and_report(
    store: Store, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the store and return per-version statistics with the file counts before and after."""
    file_counts = {"files_before": count_data_files(store)}
    compact(store, target_bytes)
    file_counts["files_after"] = count_data_files(store)
    aggregates = [
        row_count("rows_added"),
        count_distinct("run_id").alias("runs"),
        *value_range(),
    ]
    versions = with_cumulative_rows(
        store.read(RECORDS).groupBy("delta_version").agg(*aggregates), "snapshot_rows"
    )
    return versions.withColumns(
        {name: lit(count).cast("bigint") for name, count in file_counts.items()}
    )
