"""Tests that the consumer stores or dead-letters each message exactly once, even after failures."""

import json
import shutil
import time

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count_distinct

from runledger.ingest.validation import standard_rules
from runledger.maintenance.compaction import compact
from runledger.maintenance.redrive import redrive
from runledger.operators.positions import filter_from_offsets
from runledger.quality import accounts
from runledger.schema import HISTORY, LINEAGE, OFFSETS, RECORD_FIELDS
from runledger.sources.topics import MessageFolder
from runledger.store.commits import MicroBatch
from runledger.store.dataset import STORE_TABLES, StoreTransaction
from runledger.store.tables import Tables
from runledger.streaming import queries
from runledger.streaming.consumer import Consumer, get_resume_point
from tests.rows import (
    collect_dicts,
    letter,
    message,
    messages,
    record,
    stored,
    collect_tuples,
    write_tables,
)

# Synthetic payload that is not valid UTF-8.
MALFORMED_PAYLOAD = b"\xff\x00 garbage"


def test_each_batch_with_valid_records_increments_version(store, feed):
    consumer = Consumer(store)
    feed.deliver(consumer, message(0), message(1), message(2, value=100))
    feed.deliver(consumer, message(3, run_id=""), message(4, payload=None))
    feed.deliver(consumer)
    feed.deliver(consumer, message(9), message(0, partition=1))

    assert collect_tuples(store.snapshot(), "delta_version", "msg_offset") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 9),
    ]
    assert collect_dicts(store.snapshot().select(*RECORD_FIELDS).distinct()) == [
        record()
    ]
    assert collect_tuples(store.history(), "delta_version", "operation") == [
        (0, "WRITE"),
        (1, "WRITE"),
    ]
    assert collect_tuples(store.batches(), "batch_id", "good_rows", "bad_rows") == [
        (0, 2, 1),
        (1, 0, 2),
        (2, 2, 0),
    ]
    assert collect_tuples(store.lineage(), "delta_version", "batch_id") == [
        (0, "0"),
        (1, "2"),
    ]
    assert store.next_offsets() == {"0": 10, "1": 1}


def test_dead_letters_preserve_record_error_and_raw_payload(
    spark, store, feed, tmp_path
):
    dead_letter_topic = MessageFolder(str(tmp_path / "failures"))
    out_of_range = message(0, value=1e16)
    feed.deliver(
        Consumer(store, dead_letter_topic=dead_letter_topic),
        out_of_range,
        message(1, payload=MALFORMED_PAYLOAD),
        message(2),
    )

    first, second = collect_dicts(store.dead_letters().orderBy("msg_offset"))
    assert (first["original_record"], first["payload"]) == (
        record(value=1e16),
        out_of_range["payload"],
    )
    assert (first["error"], first["batch_id"]) == (
        "value 1e+16 out of expected range",
        "0",
    )
    assert (second["original_record"], second["payload"]) == (
        dict.fromkeys(RECORD_FIELDS),
        MALFORMED_PAYLOAD,
    )
    assert second["error"] == "missing cell_name, missing run_id, missing value"
    published = [
        json.loads(row["payload"])
        for row in collect_dicts(dead_letter_topic.read(spark))
    ]
    assert sorted(row["original_record"]["offset"] for row in published) == [0, 1]


def test_lineage_records_batch_and_run_stats(store, feed):
    batch = [
        message(0, run_id="one", git_sha="ccccccc"),
        message(1, run_id="one", git_sha="bbbbbbb"),
        message(2, run_id="two", git_sha=None, partition=1),
        message(3, run_id="rejected", git_sha="0000000", value=None),
    ]
    feed.deliver(Consumer(store), *batch)
    assert collect_tuples(
        store.lineage(),
        "run_id",
        "row_count",
        "git_sha",
        "run_row_count",
        "run_git_sha",
    ) == [
        ("one", 3, "bbbbbbb", 2, "bbbbbbb"),
        ("two", 3, "bbbbbbb", 1, None),
    ]


def test_lineage_ids_are_unique_and_increase_with_version(store, feed):
    for start_offset in (0, 3000):
        feed.deliver(
            Consumer(store),
            *[
                message(n, run_id=f"run_{n}")
                for n in range(start_offset, start_offset + 3000)
            ],
        )
    ids, versions = zip(*collect_tuples(store.lineage(), "id", "delta_version"))
    assert len(set(ids)) == 6000
    assert list(versions) == sorted(versions)


@pytest.mark.parametrize("unwritten", [LINEAGE, HISTORY])
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    store, feed, monkeypatch, unwritten
):
    original_append = StoreTransaction.append

    def append_or_crash(txn, table, *args):
        if table == unwritten:
            txn.write()
            raise OSError("power cut")
        original_append(txn, table, *args)

    feed.deliver(Consumer(store), message(0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoreTransaction, "append", append_or_crash)
        feed.deliver(Consumer(store), message(1), message(2, value=None))
    assert any("dataset_records" in path for path in store.unused_folders())
    assert collect_tuples(accounts.reconcile_by_run(store)) == [("run_a", 1, 1, 0)]

    feed.deliver(Consumer(store))
    assert collect_tuples(accounts.reconcile_by_run(store)) == [("run_a", 2, 2, 1)]
    assert collect_tuples(store.history(), "delta_version") == [(0,), (1,)]
    recovered_state = store.state()
    feed.deliver(Consumer(store))
    assert store.state() == recovered_state


def test_replaying_committed_batch_is_idempotent(store, feed):
    class CrashAfterCommitConsumer(Consumer):
        def process(self, rows, batch):
            super().process(rows, batch)
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException):
        feed.deliver(
            CrashAfterCommitConsumer(store), message(0), message(1, value=None)
        )
    feed.deliver(Consumer(store))
    assert collect_tuples(accounts.reconcile_by_run(store)) == [("run_a", 1, 1, 1)]


def test_task_retries_cause_no_data_loss_or_duplicates(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    messages_df = messages(
        spark, *[message(offset, value=offset * 10) for offset in range(12)]
    )
    Consumer(store).process(
        messages_df.mapInArrow(fail_first_attempt, messages_df.schema),
        MicroBatch("stream", 0),
    )
    assert collect_tuples(accounts.reconcile_by_run(store)) == [("run_a", 10, 10, 2)]


def test_new_checkpoint_reprocesses_messages_without_overwriting(store, feed, tmp_path):
    feed.deliver(Consumer(store), message(0), message(1, value=None))
    old_rows = {name: collect_dicts(store.read(name)) for name in STORE_TABLES}
    feed.checkpoint = str(tmp_path / "new checkpoint")
    feed.deliver(Consumer(store), message(2))

    assert collect_tuples(
        accounts.reconcile_by_position(store, 0),
        "msg_offset",
        "old_copies",
        "all_copies",
    ) == [(0, 1, 2), (2, 0, 1)]
    for name, rows in old_rows.items():
        assert all(row in collect_dicts(store.read(name)) for row in rows)
    for rows in (store.history(), store.dead_letters()):
        assert collect_tuples(
            rows.agg(count_distinct("batch_id"), count_distinct("stream_id"))
        ) == [(1, 2)]


def test_stale_checkpoint_raises_instead_of_skipping_messages(store, feed, tmp_path):
    feed.deliver(Consumer(store), message(0))
    backup = shutil.copytree(feed.checkpoint, tmp_path / "backup")
    feed.deliver(Consumer(store), message(1))
    feed.deliver(Consumer(store), message(2))
    feed.checkpoint = str(backup)
    with pytest.raises(StreamingQueryException, match="got batch 1 after 2"):
        feed.deliver(Consumer(store), message(3))
    assert store.snapshot().count() == 3


def test_resume_skips_messages_already_written_by_uncommitted_batch(
    spark, feed, tmp_path
):
    tables_dir = write_tables(
        tmp_path / "tables",
        dataset_records=stored(
            [{"msg_partition": 9, "msg_offset": 5, "delta_version": 3}]
        ),
        dataset_commits=[{"delta_version": 3}, {"delta_version": 6}],
        dead_letters=[letter(6)],
        checkpoint_offsets=[
            {
                "batch_id": 0,
                "msg_partition": 9,
                "from_offset": 0,
                "until_offset": 4,
                "is_committed": True,
            },
            {
                "batch_id": 1,
                "msg_partition": 9,
                "from_offset": 4,
                "until_offset": 8,
                "is_committed": False,
            },
        ],
    )
    store = Tables(spark, tables_dir).trial_store(*STORE_TABLES)
    resume_point = get_resume_point(store, feed.checkpoint)
    feed.stream = filter_from_offsets(feed.stream, resume_point.offsets)
    backlog = [message(offset, partition=9) for offset in range(2, 8)]
    feed.deliver(
        Consumer(store, already_stored=resume_point.already_stored),
        *backlog,
        message(0, partition=1),
    )

    assert collect_tuples(store.snapshot(), "delta_version", "msg_offset") == [
        (3, 5),
        (7, 0),
        (7, 4),
        (7, 7),
    ]
    assert collect_tuples(
        store.read(OFFSETS).dropna(), "msg_partition", "until_offset"
    ) == [(1, 1), (9, 8)]
    assert get_resume_point(store, feed.checkpoint).offsets == {9: 4}
    assert get_resume_point(store, str(tmp_path / "later")).offsets == {9: 8, 1: 1}


def test_consumer_auto_compacts_store(store, feed):
    for offset in range(2):
        feed.deliver(Consumer(store, compact_every=2), message(offset))
    assert collect_tuples(store.history(), "delta_version", "operation") == [
        (0, "WRITE"),
        (1, "WRITE"),
        (2, "OPTIMIZE"),
    ]
    assert len(store.snapshot().inputFiles()) == 1


def test_consumer_with_trigger_interval_runs_until_stopped(spark, store, tmp_path):
    topic = MessageFolder(str(tmp_path / "topic"))
    query = Consumer(store).start(
        topic.stream(spark), str(tmp_path / "checkpoint"), trigger_seconds=1
    )
    try:
        topic.send(messages(spark, message(0)), MicroBatch("sender", 0))
        deadline = time.monotonic() + 120
        while (
            store.latest_version() is None
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert query.isActive
    finally:
        query.stop()
    assert store.snapshot().count() == 1


def test_table_replay_reports_per_batch_counts(spark, tmp_path):
    malformed_flags = [False, True, False, True, True, True, False, False, True]
    topic_messages = [
        message(offset, payload=MALFORMED_PAYLOAD) if is_malformed else message(offset)
        for offset, is_malformed in enumerate(malformed_flags)
    ]
    counts_df = queries.consume_batch_counts(
        spark, write_tables(tmp_path, topic_messages=topic_messages)
    )
    assert collect_tuples(counts_df) == [(0, 2, 1, 0), (1, 0, 3, None), (2, 2, 1, 1)]


def test_schema_evolution_applies_to_subsequent_writes(store, feed):
    field_types = {"corner": "text", "temp_c": "number", "converged": "boolean"}
    extra_fields = {"corner": "ss", "temp_c": 85}
    feed.deliver(Consumer(store), message(0, **extra_fields))
    store.add_fields(field_types)
    store.add_fields(field_types)
    mistyped_message = message(2, corner=[1], temp_c="85", converged="true")
    feed.deliver(
        Consumer(store),
        message(1, **extra_fields, converged=False),
        mistyped_message,
        message(3, value=500, converged=True),
    )
    redrive(store, standard_rules(-1000, 1000))
    compact(store)

    assert collect_tuples(store.snapshot(), "msg_offset", "value", *field_types) == [
        (0, 1.5, None, None, None),
        (1, 1.5, "ss", 85.0, False),
        (2, 1.5, "[1]", None, None),
        (3, 500.0, None, None, True),
    ]
    assert collect_tuples(store.snapshot(0), "msg_offset") == [(0,)]
    for invalid_fields in (
        {"Value": "number"},
        {"corner": "number"},
        {"shape": "list"},
        {"a.b": "text"},
    ):
        with pytest.raises(ValueError, match="cannot add"):
            store.add_fields(invalid_fields)
