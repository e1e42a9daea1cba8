"""Tests for atomic multi-table commits and snapshot isolation."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, sha1

from runledger.lineage import lookups, queries
from runledger.maintenance.compaction import compact
from runledger.schema import LINEAGE, LONG, RECORDS, TEXT, columns
from runledger.store.commits import (
    MicroBatch,
    ConcurrentCommitError,
    RewoundCheckpointError,
    TableSet,
)
from runledger.store.dataset import WRITE, Store
from runledger.store.keyed import KeyedTable
from runledger.store.tables import Tables
from tests.rows import (
    dataset,
    collect_dicts,
    make_dataframe,
    stored,
    collect_tuples,
    write_tables,
)

COUNTS_SCHEMA = columns(key=TEXT, total=LONG)


def append(store, *row_overrides, git_sha="aaaaaaa"):
    transaction = store.begin()
    version = transaction.append_version(
        dataset(store.spark, row_overrides), "0", len(row_overrides), git_sha
    )
    transaction.log(version, WRITE)
    transaction.commit()
    return version


def test_lookup_by_run_returns_version_and_git_sha(store):
    append(store, {"run_id": "run_abc"}, {"run_id": "run_def"}, git_sha="1234abc")
    result_df = lookups.lookup_by_run(store.lineage(), "run_abc")
    assert collect_tuples(
        result_df, "run_id", "git_sha", "delta_version", "row_count"
    ) == [("run_abc", "1234abc", 0, 2)]


def test_lookup_by_version_returns_only_runs_in_that_version(store):
    append(store, {"run_id": "early"})
    append(store, {"run_id": "one"}, {"run_id": "two"}, {"run_id": "two"}, git_sha=None)
    assert collect_tuples(
        lookups.lookup_by_version(store.lineage(), 1), "run_id", "git_sha"
    ) == [
        ("one", "unknown"),
        ("two", "unknown"),
    ]
    assert collect_tuples(
        lookups.latest(store.lineage(), 2), "recency", "delta_version"
    ) == [(1, 1), (2, 1)]


def test_unknown_runs_and_versions_return_no_rows(store):
    append(store, {})
    for run_id in ("run_missing", "RUN_A", "run_a ", "' OR '1'='1"):
        assert lookups.lookup_by_run(store.lineage(), run_id).isEmpty()
    assert lookups.lookup_by_version(store.lineage(), 7).isEmpty()


def test_new_store_is_empty(spark, store):
    assert store.latest_version() is None
    for report in (
        queries.lineage_by_run,
        queries.lineage_by_version,
        queries.snapshot_as_of_version,
    ):
        assert report(spark, store.root.path).isEmpty()
    assert collect_tuples(queries.dataset_check(spark, store.root.path)) == [
        (0, 0, 0, None, None, None, 0)
    ]


def test_snapshot_is_isolated_from_later_appends(spark, store):
    append(store, {"value": 1.0})
    append(store, {"value": 2.0})
    pinned_store = store.pinned()
    append(store, {"value": 3.0})
    third_commit_time = max(
        row["committed_at"] for row in collect_dicts(store.history())
    ).isoformat()

    assert collect_tuples(pinned_store.snapshot(), "value") == [(1.0,), (2.0,)]
    assert collect_tuples(
        queries.snapshot_as_of_version(spark, store.root.path, version=0), "value"
    ) == [(1.0,)]
    assert (
        queries.snapshot_as_of_version(
            spark, store.root.path, before=third_commit_time
        ).count()
        == 2
    )
    assert collect_tuples(
        queries.provenance_trace(spark, store.root.path, version=2), "delta_version"
    ) == [(2,)]


def test_version_queries_prune_unrelated_folders(spark, store):
    def get_scanned_version_ranges(df):
        return {re.search(r"/(v\d+-v\d+)-", path)[1] for path in df.inputFiles()}

    append(store, {})
    append(store, {})
    compact(store)
    append(store, {})
    assert get_scanned_version_ranges(store.snapshot()) == {"v0-v1", "v3-v3"}
    assert get_scanned_version_ranges(
        queries.snapshot_as_of_version(spark, store.root.path, version=2)
    ) == {"v0-v1"}
    assert get_scanned_version_ranges(
        queries.provenance_trace(spark, store.root.path, version=3)
    ) == {"v3-v3"}
    assert get_scanned_version_ranges(
        queries.lineage_by_version(spark, store.root.path, version=1)
    ) == {"v0-v1"}
    assert [
        queries.lineage_by_version(spark, store.root.path, n).count() for n in range(5)
    ] == [1, 1, 0, 1, 0]


def test_uncommitted_writes_are_not_visible(spark, store):
    append(store, {})
    transaction = store.begin()
    transaction.append_version(dataset(spark, [{}]), "1", 1, None)
    transaction.write()

    assert (
        store.latest_version(),
        store.snapshot().count(),
        store.lineage().count(),
    ) == (0, 1, 1)
    assert len(store.unused_folders()) == 2
    assert append(store, {}) == 1


def test_failed_write_aborts_transaction(spark, store):
    transaction = store.begin()
    transaction.append(RECORDS, dataset(spark, [{}]))
    transaction.append(
        LINEAGE,
        spark.range(1).withColumn("run_id", raise_error("disk full").cast("string")),
    )
    with pytest.raises(Exception, match="disk full"):
        transaction.commit()
    assert store.snapshot().isEmpty()


def test_concurrent_commit_is_rejected(spark, store):
    stale_transaction = Store(spark, store.root.path).begin()
    stale_transaction.append_version(
        dataset(spark, [{"run_id": "slower"}]), "0", 1, None
    )
    append(store, {"run_id": "faster"})
    with pytest.raises(ConcurrentCommitError):
        stale_transaction.commit()
    assert collect_tuples(store.snapshot(), "run_id") == [("faster",)]


def test_reopened_table_set_restores_state_from_long_commit_history(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "set"), {"counts": COUNTS_SCHEMA})
    for batch_id in range(103):
        transaction = tables.begin()
        if batch_id in (0, 50, 99, 101):
            write = transaction.replace if batch_id == 50 else transaction.append
            write(
                "counts", make_dataframe(spark, COUNTS_SCHEMA, [("commit", batch_id)])
            )
        transaction.commit(MicroBatch("stream", batch_id))

    (tmp_path / "set").rename(tmp_path / "moved")
    reopened_tables = TableSet(
        spark, str(tmp_path / "moved"), {"counts": COUNTS_SCHEMA}
    )
    assert collect_tuples(reopened_tables.read("counts"), "total") == [
        (50,),
        (99,),
        (101,),
    ]
    assert collect_tuples(reopened_tables.pinned(7).read("counts"), "total") == [(0,)]
    assert reopened_tables.state().has_batch(MicroBatch("stream", 102))
    assert not reopened_tables.state().has_batch(MicroBatch("other", 0))


def test_trial_store_continues_version_history_without_modifying_source_tables(
    spark, tmp_path
):
    history = [{"delta_version": 4, "operation": WRITE}]
    tables = Tables(
        spark,
        write_tables(tmp_path, dataset_records=stored([{}]), dataset_commits=history),
    )
    trial_store = tables.trial_store("dataset_records", "dataset_commits")

    assert append(trial_store, {}) == 5
    assert (trial_store.snapshot().count(), tables.records.count()) == (2, 1)
    with pytest.raises(ValueError, match="not empty"):
        trial_store.adopt({})


def test_trial_store_does_not_modify_live_store(spark, store):
    append(store, {})
    trial_store = Tables(spark, store.root.path).trial_store(RECORDS)
    assert append(trial_store, {}) == 1
    assert (trial_store.snapshot().count(), store.snapshot().count()) == (2, 1)


@pytest.mark.parametrize("rewrite_bytes", [0, 10**9], ids=["set beside", "rewritten"])
def test_keyed_table_upsert_is_idempotent_per_batch(spark, tmp_path, rewrite_bytes):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    counts_table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key, rewrite_bytes
    )
    counts_table.upsert(
        spark.range(3000).select(
            sha1(col("id").cast("string")).alias("key"), lit(0).alias("total")
        )
    )
    batch_df = make_dataframe(spark, COUNTS_SCHEMA, [("a", 1), (None, 10), (None, 10)])
    for batch_id in (0, 1, 1, 2):
        counts_table.upsert(batch_df, MicroBatch("stream", batch_id))
    with pytest.raises(RewoundCheckpointError):
        counts_table.upsert(batch_df, MicroBatch("stream", 0))

    assert collect_tuples(counts_table.read().filter("total > 0")) == [
        (None, 60),
        ("a", 3),
    ]
    assert counts_table.read().count() == 3002
    assert len(counts_table.tables.folders("rows")) == (1 if rewrite_bytes else 4)
