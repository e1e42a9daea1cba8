"""Tests for backfill, repair and cleanup jobs. Each job must be atomic and idempotent."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, octet_length, repeat

from runledger.functions.aggregates import version_range
from runledger.ingest.backfill import backfill
from runledger.ingest.batching import batch_lineage
from runledger.ingest.validation import standard_rules
from runledger.lineage import queries as lineage
from runledger.maintenance.compaction import (
    compact,
    compact_and_report,
    count_data_files,
)
from runledger.maintenance.dedupe import deduplicate_records
from runledger.maintenance.lineage_upkeep import repair_lineage, sync_lineage
from runledger.maintenance.redrive import redrive
from runledger.maintenance.retraction import affected_runs, retract_release
from runledger.quality.audit import lineage_audit
from runledger.schema import LINEAGE, LINEAGE_LOG, RECORDS
from runledger.store.commits import MicroBatch
from runledger.store.dataset import STORE_TABLES, Store, StoreTransaction
from runledger.store.spans import single_version_range, format_version_range_label
from runledger.store.tables import Tables
from runledger.streaming.consumer import Consumer
from tests.rows import (
    at,
    dataset,
    collect_dicts,
    letter,
    message,
    messages,
    record,
    stored,
    table,
    collect_tuples,
    write_tables,
)

DAY = 86_400


@pytest.fixture
def store_of(spark, tmp_path):
    """Return a factory that creates a store seeded with the given rows."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path / "tables", **rows)
    ).trial_store(*STORE_TABLES)


def make_lineage_entry(version, run_id, row_count=1, **fields):
    defaults = {
        "batch_id": "0",
        "git_sha": "aaaaaaa",
        "processed_at": "2026-03-02 12:00:00.000000",
    }
    return (
        defaults
        | {"delta_version": version, "run_id": run_id, "row_count": row_count}
        | fields
    )


def consume(store, *batches):
    for batch_id, rows in enumerate(batches):
        Consumer(store).process(
            messages(store.spark, *rows), MicroBatch("stream", batch_id)
        )


def test_backfill_matches_streaming_consumer_output(spark, store):
    topic_messages = [
        message(0),
        message(1, seconds=14.999999, run_id="run_b", git_sha=None),
        message(2, seconds=15, value=100),
        message(3, seconds=2 * DAY),
    ]
    backfill(store, messages(spark, *topic_messages))

    assert collect_tuples(store.snapshot(0), "msg_offset") == [(0,), (1,)]
    assert collect_tuples(
        store.batches(), "batch_id", "delta_version", "good_rows"
    ) == [(0, 0, 2), (1, None, 0), (2, 1, 1)]
    assert collect_tuples(store.dead_letters(), "batch_id", "error") == [
        ("1", "value 100.0 out of expected range")
    ]
    expected_df = batch_lineage(messages(spark, *topic_messages)).drop("batch_id")
    assert collect_tuples(store.lineage(), *expected_df.columns) == collect_tuples(
        expected_df
    )

    assert store.next_offsets() == {"0": 4}
    state_after_backfill = store.state()
    backfill(store, messages(spark, *topic_messages))
    assert store.state() == state_after_backfill
    backfill(store, messages(spark, *topic_messages[2:], message(4, seconds=3 * DAY)))
    assert collect_tuples(store.snapshot(), "delta_version", "msg_offset") == [
        (0, 0),
        (0, 1),
        (1, 3),
        (2, 4),
    ]
    assert [
        version for _, version in collect_tuples(store.lineage(), "id", "delta_version")
    ] == [0, 0, 1, 2]


def test_time_travel_prunes_later_backfill_version_ranges(spark, store):
    backfill(
        store,
        messages(spark, *[message(n, seconds=15 * n) for n in range(6)]),
        band_rows=2,
    )
    assert collect_tuples(store.read_around(RECORDS, range(3)), "delta_version") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert store.snapshot().count() == 6


def test_compaction_preserves_all_snapshots(store):
    consume(
        store,
        [message(0), message(1, value=7)],
        [message(2, run_id="run_b"), message(3, value=None)],
    )
    store_before = store.pinned()
    report_df = compact_and_report(store)

    assert collect_tuples(report_df.drop("files_before")) == [
        (0, 2, 1, 1.5, 7.0, 2, 1),
        (1, 1, 1, 1.5, 1.5, 3, 1),
    ]
    assert count_data_files(store_before) > 1
    for version in (0, 1, None):
        assert collect_tuples(store.snapshot(version)) == collect_tuples(
            store_before.snapshot(version)
        )
    assert collect_tuples(store.lineage()) == collect_tuples(store_before.lineage())
    assert collect_tuples(store.history(), "delta_version", "operation")[-1] == (
        2,
        "OPTIMIZE",
    )
    assert compact(store) is None


def test_compaction_skips_large_files_and_is_atomic(store, monkeypatch):
    def crash_before_commit(txn):
        txn.write()
        raise OSError("power cut")

    consume(store, [message(0)], [message(1)])
    state_before = store.state()
    assert compact(store, target_bytes=100) is None
    monkeypatch.setattr(StoreTransaction, "commit", crash_before_commit)
    with pytest.raises(OSError):
        compact(store)
    assert (store.state(), store.snapshot().count()) == (state_before, 2)


def test_redrive_recovers_dead_letters_that_now_pass_validation(store_of):
    recovered_fields = {"value": 500.0, "run_id": "run_b", "git_sha": None}
    dead_letters = [
        letter(1, "2026-01-01 00:00:00.000000", value=5000.0),
        letter(1, "2026-01-02 00:00:00.000000", **recovered_fields),
        letter(2, value=1000.0),
        letter(2, value=1000.0),
        letter(3, value=float("nan")),
        letter(4, value=200.0),
    ]
    records = stored([{"msg_partition": 9, "msg_offset": 4}])
    store = store_of(
        dead_letters=dead_letters,
        dataset_records=records,
        dataset_commits=[{"delta_version": 6}],
    )

    assert collect_tuples(
        redrive(store, standard_rules(-1000, 1000)),
        "msg_offset",
        "outcome",
        "delta_version",
    ) == [
        (1, "recovered", 7),
        (2, "still_invalid", None),
        (3, "still_invalid", None),
        (4, "already_stored", None),
    ]
    appended_df = store.snapshot().filter("delta_version = 7").drop("source_file")
    assert collect_dicts(appended_df) == [
        record(**recovered_fields, msg_partition=9, msg_offset=1, delta_version=7)
    ]
    assert collect_tuples(
        store.lineage(), "delta_version", "run_id", "git_sha", "row_count"
    ) == [(7, "run_b", "unknown", 1)]
    assert collect_tuples(store.dead_letters(), "msg_offset") == [(2,), (3,)]

    state_after_redrive = store.state()
    redrive(store, standard_rules(-1000, 1000))
    assert store.state() == state_after_redrive


def test_retraction_preserves_historical_snapshots(spark, store_of):
    faulty_fields = {"tool_version": "1.1", "value": 50.0}
    records = [
        faulty_fields,
        {},
        faulty_fields | {"run_id": "run_b", "delta_version": 1},
        {"tool_version": "1.10"},
    ]
    records += [faulty_fields | {"tool": None, "value": 1.5}, {"delta_version": 1}]
    history = [
        {"delta_version": 0, "committed_at": at(-30 * DAY)},
        {"delta_version": 1, "committed_at": at(0)},
    ]
    store = store_of(dataset_records=stored(records), dataset_commits=history)
    metrics_before = collect_tuples(
        lineage.point_in_time_metrics(spark, store.root.path)
    )
    version = retract_release(store, "Solver", "1.1")

    assert collect_tuples(affected_runs(store, version)) == [
        ("run_a", 1, 4, 1, 0, 0, 2),
        ("run_b", 1, 0, 1, 1, 1, 2),
    ]
    assert [store.snapshot(as_of).count() for as_of in (0, 1, 2, None)] == [4, 6, 4, 4]
    assert collect_tuples(store.history(), "delta_version", "operation")[-1] == (
        2,
        "DELETE",
    )
    assert retract_release(store, "Solver", "1.1") is None

    *historical_metrics, latest_metrics = collect_tuples(
        lineage.point_in_time_metrics(spark, store.root.path)
    )
    assert (historical_metrics, latest_metrics[2:]) == (
        metrics_before,
        (2, 4, 1.5, 1.5, 1.5),
    )
    diff_df = lineage.version_diff(spark, store.root.path, since="2026-03-01")
    assert collect_tuples(
        diff_df, "old_rows", "added_rows", "old_mean", "new_mean"
    ) == [(4, 1, 13.625, 1.5)]

    consume(store, [message(99, **faulty_fields)])
    assert store.snapshot().count() == 5


def test_repair_reconciles_lineage_with_dataset(store_of):
    runs = [(0, "sound"), (0, "miscounted"), (0, "repeated"), (1, "missing")]
    lineage_rows = [
        make_lineage_entry(0, "sound", 3),
        make_lineage_entry(0, "miscounted"),
        make_lineage_entry(0, "repeated", 3),
        make_lineage_entry(0, "repeated"),
        make_lineage_entry(5, "x"),
    ]
    store = store_of(
        dataset_records=stored(
            {"delta_version": version, "run_id": run_id} for version, run_id in runs
        ),
        lineage_index=[row | {"id": 10 + i} for i, row in enumerate(lineage_rows)],
    )
    valid_rows = collect_dicts(store.lineage().filter("id = 10"))

    assert collect_tuples(
        repair_lineage(store), "old_id", "action", "old_row_count", "new_row_count"
    ) == [
        (None, "insert", None, 1),
        (11, "update", 1, 3),
        (13, "delete", 1, None),
        (14, "delete", 1, None),
    ]
    assert collect_tuples(store.lineage(), "id") == [(10,), (11,), (12,), (15,)]
    assert collect_dicts(store.lineage().filter("id = 10")) == valid_rows
    assert lineage_audit(store.snapshot(), store.lineage()).isEmpty()
    assert repair_lineage(store).isEmpty()


def test_sync_creates_lineage_then_inserts_only_missing_keys(spark, store):
    log_rows = [
        make_lineage_entry(1, "b"),
        make_lineage_entry(1, "b", 9, batch_id="1"),
        make_lineage_entry(0, "c"),
        make_lineage_entry(1, "a"),
    ]
    sync_lineage(store, table(spark, LINEAGE_LOG, log_rows))
    new_log_df = table(
        spark, LINEAGE_LOG, [make_lineage_entry(1, "a", 7), make_lineage_entry(0, "a")]
    )

    assert collect_tuples(
        sync_lineage(store, new_log_df),
        "id",
        "delta_version",
        "run_id",
        "row_count",
        "found_in",
    ) == [
        (1, 0, "c", 1, "index"),
        (2, 1, "a", 1, "both"),
        (3, 1, "b", 1, "index"),
        (4, 0, "a", 1, "log"),
    ]
    state_after_sync = store.state()
    sync_lineage(store, new_log_df)
    assert (store.state(), store.lineage().count()) == (state_after_sync, 4)


def test_deduplication_keeps_earliest_record(spark):
    duplicates = [
        {"delta_version": 2},
        {"delta_version": 1},
        {"delta_version": 1},
        {"tool": None},
        {"tool": None},
    ]
    deduplicated_df = deduplicate_records(
        dataset(spark, [*duplicates, {"tool": ""}, {"run_id": "run_b"}])
    )
    assert collect_tuples(deduplicated_df, "msg_offset", "copies") == [
        (1, 3),
        (3, 2),
        (5, 1),
        (6, 1),
    ]
    assert deduplicate_records(deduplicated_df).count() == 4


def test_compacted_file_version_ranges_overlap_only_at_boundaries(spark, store):
    txn = store.begin()
    txn.append_with_versions(
        dataset(spark, [{"delta_version": n % 40} for n in range(800)]).repartition(16)
    )
    txn.commit()
    compact(
        store,
        target_bytes=sum(usage.bytes for usage in store.usage(RECORDS).values()) // 4,
    )

    files = store.read(RECORDS).groupBy(input_file_name()).agg(*version_range())
    version_ranges = collect_tuples(files, "first_version", "last_version")
    assert 1 < len(version_ranges) <= 5
    assert all(
        prev_end <= next_start
        for (_, prev_end), (next_start, _) in pairwise(version_ranges)
    )


def append_wide_records(store, version, rows, files):
    """Append highly compressible records that take 10 kB each in memory but negligible space on disk."""
    records_df = dataset(store.spark, [{"delta_version": version}] * rows).repartition(
        files
    )
    txn = store.begin()
    txn.append_with_versions(
        records_df.withColumn("cell_name", repeat(lit("x"), 10_000))
    )
    txn.commit()


def test_compaction_limits_sort_size_per_task_regardless_of_compression(store):
    append_wide_records(store, version=0, rows=32_000, files=8)
    compact(store)

    files = (
        store.read(RECORDS)
        .groupBy(input_file_name())
        .agg(F.sum(octet_length("cell_name")).alias("bytes"))
    )
    assert [size < 256 * 1024**2 for (size,) in collect_tuples(files, "bytes")] == [
        True,
        True,
    ]
    assert collect_tuples(store.snapshot(), "msg_offset") == list(zip(range(32_000)))

    [compacted_folder] = store.folders(RECORDS)
    append_wide_records(store, version=2, rows=40, files=4)
    compact(store)
    assert compacted_folder in store.folders(RECORDS) and count_data_files(store) == 3
    assert [
        store.read_around(RECORDS, single_version_range(version)).count()
        for version in (0, 2)
    ] == [32_000, 40]


def test_compaction_reduces_file_count_for_wide_rows(store):
    append_wide_records(store, version=0, rows=54_000, files=3)
    assert compact(store) == 1
    assert (count_data_files(store), store.snapshot().count()) == (2, 54_000)


def test_lookup_by_run_prunes_most_compacted_lineage_files(spark, store):
    txn = store.begin()
    rows = [make_lineage_entry(n % 7, f"run_{n % 200}", id=n) for n in range(400)]
    txn.append(
        LINEAGE,
        table(spark, LINEAGE, rows).repartition(40),
        format_version_range_label(0, 6),
    )
    txn.commit()
    compact(store)

    result_df = lineage.lineage_by_run(spark, store.root.path, "run_7")
    assert collect_tuples(result_df, "delta_version") == [(0,), (4,)]
    assert len(result_df.inputFiles()) <= len(store.lineage().inputFiles()) / 8
    assert store.read_around(LINEAGE, single_version_range(7)).inputFiles() == []
    assert store.lineage().count() == 400


@pytest.mark.parametrize("job", ["repair", "sync"])
def test_lineage_maintenance_preserves_valid_folders_and_all_labels(spark, store, job):
    txn = store.begin()
    txn.append_with_versions(
        dataset(spark, [{"delta_version": version} for version in range(3)])
    )
    txn.append(
        LINEAGE,
        table(spark, LINEAGE, [make_lineage_entry(0, "run_a", id=1)]),
        format_version_range_label(0, 0),
    )
    txn.append(
        LINEAGE,
        table(spark, LINEAGE, [make_lineage_entry(1, "run_a", id=n) for n in (2, 3)]),
        format_version_range_label(1, 1),
    )
    txn.take_lineage_ids(3)
    txn.commit()
    valid_folder, folder_with_duplicates = store.folders(LINEAGE)
    (
        repair_lineage(store)
        if job == "repair"
        else sync_lineage(
            store, table(spark, LINEAGE_LOG, [make_lineage_entry(2, "run_a")])
        )
    )

    assert valid_folder in store.folders(
        LINEAGE
    ) and folder_with_duplicates not in store.folders(LINEAGE)
    assert [
        collect_tuples(store.read_around(LINEAGE, single_version_range(version)), "id")
        for version in range(3)
    ] == [[(1,)], [(2,)], [(4,)]]
    assert collect_tuples(store.lineage_around("run_a"), "id") == [(1,), (2,), (4,)]
    assert store.lineage_around("run_b").filter("run_id = 'run_b'").isEmpty()


def test_snapshot_rejects_future_version_or_timestamp(spark, store, tmp_path):
    consume(store, [message(0)])
    parquet_tables = Tables(
        spark, write_tables(tmp_path / "plain", dataset_commits=[{"delta_version": 0}])
    )
    for tables in (Tables(spark, store.root.path), parquet_tables):
        tables.snapshot(0)
        with pytest.raises(ValueError, match="no version 1 yet"):
            tables.snapshot(1)
        with pytest.raises(ValueError, match="still to come"):
            tables.snapshot_before(at(100_000 * DAY))


def test_external_readers_of_shared_table_see_committed_rows_exactly_once(
    spark, tmp_path
):
    def read_shared_offsets():
        return [
            offset
            for (offset,) in collect_tuples(
                spark.read.parquet(str(tmp_path / "shared")), "msg_offset"
            )
        ]

    store = Store(spark, str(tmp_path / "store"), str(tmp_path / "shared"))
    consume(
        store, [message(0)], [message(1, tool_version="1.1"), message(2, value=None)]
    )
    compact(store)
    uncommitted_txn = store.begin()
    uncommitted_txn.append_with_versions(store.snapshot())
    uncommitted_txn.write()
    assert read_shared_offsets() == [0, 1]

    # Use a writer with no shared table configured to simulate a crash between committing and copying to that table.
    Consumer(Store(spark, store.root.path)).process(
        messages(spark, message(3)), MicroBatch("other", 0)
    )
    Consumer(store).process(messages(spark, message(4)), MicroBatch("other", 1))
    assert read_shared_offsets() == [0, 1, 3, 4]

    retract_release(store, "Solver", "1.1")
    assert read_shared_offsets() == [0, 3, 4]
    assert (store.snapshot(1).count(), len(store.shared_table.unused_folders())) == (
        2,
        1,
    )
