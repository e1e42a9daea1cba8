"""Tests for the streaming monitor jobs. Each delivery restarts the job from its checkpoint."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from runledger.maintenance.compaction import compact
from runledger.schema import RECORDS, SPEC_LIMITS
from runledger.store.commits import MicroBatch
from runledger.streaming import filters, summaries
from runledger.streaming.consumer import Consumer
from runledger.streaming.late_records import LATE, LateRecordRouter
from tests.rows import (
    at,
    dataset,
    collect_dicts,
    message,
    messages,
    record,
    table,
    collect_tuples,
)

HOUR = 3600


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def simulated(seconds):
    return at(seconds).isoformat()


def test_reject_rate_alert_requires_twenty_messages_and_over_ten_percent_rejected(
    spark, feed, output
):
    job = summaries.RejectRates(spark, output)
    feed.deliver(
        job,
        *[message(n, value=None if n < 2 else 1) for n in range(20)],
        message(20, seconds=9 * HOUR),
    )
    assert collect_tuples(job.read(), "messages", "rejected", "is_alert") == [
        (1, 0, False),
        (20, 2, False),
    ]

    feed.deliver(
        job,
        message(21, seconds=299.9, value=None),
        message(22, seconds=300, payload=None),
    )
    assert collect_tuples(job.read(), "tool", "messages", "rejected", "is_alert") == [
        (None, 1, 1, False),
        ("Solver", 1, 0, False),
        ("Solver", 21, 3, True),
    ]


def test_late_record_updates_all_four_sliding_windows(spark, feed, output):
    job = summaries.MetricWindows(spark, output)
    feed.deliver(
        job,
        message(0, timestamp=simulated(0), value=1),
        message(1, timestamp=simulated(999 * HOUR)),
    )
    feed.deliver(
        job,
        message(2, timestamp=simulated(900), value=3),
        message(3, timestamp="yesterday"),
    )
    early_windows = [
        row for row in collect_dicts(job.read()) if row["window_start"] < at(HOUR)
    ]
    assert sorted(
        (row["window_start"], row["records"], row["mean_value"])
        for row in early_windows
    ) == [
        (at(-2700), 1, 1.0),
        (at(-1800), 2, 2.0),
        (at(-900), 2, 2.0),
        (at(0), 2, 2.0),
        (at(900), 1, 3.0),
    ]


def test_out_of_order_message_merges_two_sessions(spark, feed, output):
    job = summaries.RunSessions(spark, output)
    feed.deliver(
        job,
        message(0),
        message(1, seconds=120),
        message(2, seconds=180.000001),
        message(3, run_id=""),
    )
    assert job.read().count() == 3

    feed.deliver(job, message(0, partition=1, seconds=60, value=None))
    assert sorted(tuple(row.values()) for row in collect_dicts(job.read())) == [
        ("run_a", at(0), at(120), 3, 1),
        ("run_a", at(180.000001), at(180.000001), 1, 0),
    ]


def test_late_record_does_not_overwrite_newer_record(spark, feed, output):
    job = summaries.LatestResults(spark, output)
    job.load(
        dataset(
            spark,
            [
                {"cell_name": name, "timestamp": simulated(0), "value": 1.0}
                for name in "abc"
            ],
        )
    )
    batch = [
        message(10, cell_name="a", timestamp=simulated(-1), value=2),
        message(11, cell_name="b", timestamp=simulated(0), value=2),
        message(2, cell_name="c", timestamp=simulated(0), value=2),
        message(12, cell_name="d", tool=None, timestamp=simulated(5), value=2),
        message(13, cell_name="e", timestamp=None),
    ]
    feed.deliver(job, *batch)
    feed.deliver(
        job, message(14, cell_name="d", tool=None, timestamp=simulated(4), value=3)
    )
    job.load(dataset(spark, [{"cell_name": "loaded too late"}]))
    assert collect_tuples(job.read(), "cell_name", "value", "action") == [
        ("a", 1.0, "kept"),
        ("b", 2.0, "updated"),
        ("c", 1.0, "kept"),
        ("d", 2.0, "inserted"),
    ]


@pytest.mark.parametrize(
    "kind", [summaries.RejectRates, summaries.RunSessions, LateRecordRouter]
)
def test_batch_replay_is_idempotent(spark, output, kind):
    job = kind(spark, output)
    batch_df = messages(spark, message(0))
    job.process(batch_df, MicroBatch("stream", 0))
    rows_before_replay = collect_dicts(job.read())
    job.process(batch_df, MicroBatch("stream", 0))
    assert collect_dicts(job.read()) == rows_before_replay


def test_cell_summary_processes_appends_and_ignores_compactions(
    spark, store, feed, output, tmp_path
):
    summary = summaries.CellSummary(spark, output)
    follower = summaries.StoreFollower(store, summary)
    feed.deliver(
        Consumer(store), message(0, value=5), message(1, value=-5, partition=1)
    )
    follower.catch_up(store.follow(RECORDS), str(tmp_path / "following"))
    feed.deliver(Consumer(store), message(2, run_id="last", git_sha=None))
    compact(store)
    follower.catch_up(store.follow(RECORDS), str(tmp_path / "following"))
    assert collect_tuples(summary.read()) == [
        ("ring_v1", 3, -5.0, 5.0, 0, 1, "last", None)
    ]


def test_late_records_are_not_added_to_closed_windows(spark, feed, output):
    job = LateRecordRouter(spark, output)
    first_hour_fields = {"timestamp": simulated(10), "value": 4}
    future_message = message(1, timestamp=simulated(999 * HOUR))
    feed.deliver(
        job,
        message(0, **first_hour_fields),
        future_message,
        message(2, seconds=25 * HOUR - 1, **first_hour_fields),
    )
    assert collect_tuples(job.read(), "is_closed", "records") == [
        (False, 1),
        (False, 2),
    ]

    feed.deliver(
        job,
        message(3, seconds=25 * HOUR, **first_hour_fields),
        message(4, timestamp="soon"),
    )
    feed.deliver(
        job,
        message(0, partition=1, seconds=20, **first_hour_fields),
        message(5, value=None),
    )
    assert collect_tuples(job.read(), "is_closed", "records", "late_records") == [
        (False, 1, 0),
        (True, 0, 1),
        (True, 2, 2),
    ]
    assert collect_tuples(
        job.tables.read(LATE), "msg_partition", "msg_offset", "reason"
    ) == [
        (0, 3, "window closed"),
        (0, 4, "unreadable time"),
        (1, 0, "window closed"),
    ]


def test_each_spec_limit_violation_emits_one_alert(spark, feed, output):
    limits = [
        ("ring_v1", "loss_db", 1.0, 2.0),
        ("open", "loss_db", None, 2.0),
        ("swapped", "loss_db", 2.0, 1.0),
    ]
    job = filters.SpecAlerts(spark, output, table(spark, SPEC_LIMITS, limits))
    assert job.read().isEmpty()
    feed.deliver(
        job,
        message(0, value=1),
        message(1, value=2.5),
        message(2, cell_name="open", value=-99),
    )
    feed.deliver(
        job,
        message(3, value=2.5),
        message(4, cell_name="swapped"),
        message(5, value=100),
    )
    feed.deliver(job)
    alerts = collect_tuples(job.read(), "msg_offset", "side", "broken_limit")
    assert alerts == [(1, "high", 2.0), (3, "high", 2.0), (4, "low", 2.0)]


def test_spec_alerts_distribute_hot_key_across_partitions(spark, output, configure):
    cells = ["hot" if n % 3 == 0 else f"cell {n % 500}" for n in range(6000)]
    skewed_df = messages(
        spark, *[message(offset, cell_name=cell) for offset, cell in enumerate(cells)]
    )
    limits_df = table(
        spark, SPEC_LIMITS, [(cell, "loss_db", 2.0, 3.0) for cell in set(cells)]
    )
    job = filters.SpecAlerts(spark, output, limits_df)
    baseline_alerts = collect_tuples(job.select(skewed_df), *job.schema.names)
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})

    assert collect_tuples(
        job.select(skewed_df), *job.schema.names
    ) == baseline_alerts and len(baseline_alerts) == len(cells)
    partition_counts_df = job.select(skewed_df).groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 0.15 * len(cells)


def test_deduplicates_across_restarts_and_keeps_late_records(spark, feed, output):
    job = filters.DeduplicationFilter(spark, output)
    equivalent_payload = json.dumps(
        record(value=-0.0, tool=None, retry=1), sort_keys=True, indent=2
    ).encode()
    feed.deliver(
        job,
        message(0, value=0, tool=None),
        message(1, value=0, tool=None),
        message(2, value=None),
    )
    late_message = message(5, seconds=-20_000 * HOUR, run_id="run_b")
    feed.deliver(
        job,
        message(3, payload=equivalent_payload),
        message(4, value=0, tool=""),
        late_message,
    )
    assert collect_tuples(job.read(), "tool", "run_id") == [
        (None, "run_a"),
        ("", "run_a"),
        ("Solver", "run_b"),
    ]
