"""Sync and repair of a lineage table left incomplete by crashes or independent writers.

Only folders containing updated or deleted rows are rewritten. Inserted rows are written to a new folder.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when

from runledger.functions.aggregates import row_count, version_range
from runledger.functions.text import code_version_or_unknown
from runledger.functions.times import format_utc_timestamp
from runledger.lineage.lookups import get_earliest_rows
from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import with_row_number
from runledger.plans.scratch import materialize
from runledger.schema import LINEAGE, RECORDS, VERSION_RUN
from runledger.store.dataset import Store, StoreTransaction
from runledger.store.lineage_rows import rewrite_lineage, run_aggregates
from runledger.store.spans import format_version_range_label

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# If the log has several rows for a (version, run) pair, the first in this sort order is used.
_LOG_COLUMNS = ("processed_at", "batch_id", "git_sha", "row_count")


def sync_lineage(store: Store, log: DataFrame) -> DataFrame:
    """Merge a lineage log into the store's lineage table, leaving one row per version and run.

    Existing (version, run) pairs keep their earliest row. New pairs are inserted with the next available ids,
    ordered by version and run. Returns the merged table with `found_in`: both, index or log.
    """
    txn = store.begin()
    index = txn.before.lineage()
    non_key_columns = [name for name in index.columns if name not in VERSION_RUN]
    deduplicated_log = log.groupBy(*VERSION_RUN).agg(
        F.min(struct(*_LOG_COLUMNS)).alias("logged")
    )
    is_new = col("id").isNull()
    merged = materialize(
        get_earliest_rows(index, *non_key_columns)
        .join(deduplicated_log, list(VERSION_RUN), "full")
        .withColumns({name: coalesce(name, f"logged.{name}") for name in _LOG_COLUMNS})
        .withColumn(
            "found_in",
            when(is_new, "log").when(col("logged").isNull(), "index").otherwise("both"),
        )
        .drop("logged")
    )
    existing = merged.filter(~is_new)
    duplicate_ids = index.select("id").join(existing.select("id"), "id", "anti")
    _apply_lineage_edits(
        txn,
        materialize(
            duplicate_ids.withColumns({"action": lit(DELETE), "new_row_count": lit(0)})
        ),
    )
    inserted = _insert_lineage_rows(txn, merged.filter(is_new))
    if txn.has_rows:
        txn.commit()
    return existing.unionByName(inserted)


def repair_lineage(store: Store) -> DataFrame:
    """Reconcile lineage with the dataset in one commit and return the changes.

    Deletes orphaned rows and all but the first row of each (version, run) pair, updates incorrect row counts,
    and inserts rows for missing pairs. Correct rows are left unchanged.
    """
    txn = store.begin()
    changes = materialize(_diff_lineage(txn.before.read(RECORDS), txn.before.lineage()))
    is_insert = col("action") == INSERT
    _apply_lineage_edits(
        txn,
        changes.filter(~is_insert).select(
            col("old_id").alias("id"), "action", "new_row_count"
        ),
    )
    audit_columns = {
        "batch_id": lit("repair"),
        "processed_at": format_utc_timestamp(current_timestamp()),
    }
    _insert_lineage_rows(
        txn,
        changes.filter(is_insert)
        .withColumnRenamed("new_row_count", "row_count")
        .withColumns(audit_columns),
    )
    if txn.has_rows:
        txn.commit()
    return changes.drop("run_row_count", "run_git_sha")


def _diff_lineage(records: DataFrame, lineage: DataFrame) -> DataFrame:
    runs = materialize(records.groupBy(*VERSION_RUN).agg(*run_aggregates()))
    versions = runs.groupBy("delta_version").agg(
        F.sum("run_row_count").alias("version_rows"),
        code_version_or_unknown(F.min("run_git_sha")).alias("version_sha"),
    )
    first_ids = lineage.groupBy(*VERSION_RUN).agg(F.min("id").alias("id"))
    expected = null_safe_join(
        runs.join(first_ids, list(VERSION_RUN), "left"), versions, ["delta_version"]
    )

    action = (
        when(col("version_rows").isNull(), DELETE)
        .when(col("id").isNull(), INSERT)
        .when(col("row_count") != col("version_rows"), UPDATE)
    )
    # Including the id makes the join key unique on both sides.
    joined = lineage.select(*VERSION_RUN, "id", "row_count", "git_sha").join(
        expected, [*VERSION_RUN, "id"], "full"
    )
    return joined.filter(action.isNotNull()).select(
        *VERSION_RUN,
        col("id").alias("old_id"),
        action.alias("action"),
        col("row_count").alias("old_row_count"),
        col("version_rows").alias("new_row_count"),
        coalesce("git_sha", "version_sha").alias("git_sha"),
        "run_row_count",
        "run_git_sha",
    )


def _apply_lineage_edits(txn: StoreTransaction, edits: DataFrame) -> None:
    """Apply `edits` by id, either deleting the lineage row or setting its `row_count` to `new_row_count`."""
    if edits.isEmpty():
        return
    store = txn.before
    # A folder's last path segment is unique. Only one path per affected file is collected.
    affected_files = (
        store.lineage()
        .select("id", "_metadata.file_path")
        .join(edits, "id", "semi")
        .select("file_path")
    )
    path_segments = {
        name
        for row in affected_files.distinct().collect()
        for name in unquote(row.file_path).split("/")
    }
    folders = [
        folder
        for folder in store.folders(LINEAGE)
        if folder.rpartition("/")[2] in path_segments
    ]
    retained = (
        store.read(LINEAGE, folders)
        .join(edits, "id", "left")
        .filter(~col("action").eqNullSafe(DELETE))
    )
    rewrite_lineage(
        txn,
        retained.withColumn("row_count", coalesce("new_row_count", "row_count")),
        folders,
    )


def _insert_lineage_rows(txn: StoreTransaction, new_rows: DataFrame) -> DataFrame:
    """Insert rows with the next available ids, ordered by version and run, and return them."""
    count, first_version, last_version = new_rows.agg(
        row_count(), *version_range()
    ).first()
    if not count:
        return new_rows
    numbered = with_row_number(new_rows, VERSION_RUN, "id")
    numbered = numbered.withColumn("id", col("id") + (txn.take_lineage_ids(count) - 1))
    txn.append(
        LINEAGE,
        numbered.sortWithinPartitions("run_id"),
        format_version_range_label(first_version, last_version),
    )
    return numbered
