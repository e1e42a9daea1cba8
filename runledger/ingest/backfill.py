"""Backfill a store from retained messages in one batch job instead of sequential micro-batches."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)

from runledger.functions.aggregates import version_range
from runledger.functions.times import SECOND, shifted, format_utc_timestamp
from runledger.ingest.batching import (
    TRIGGER_SECONDS,
    batch_window,
    number_batches,
    join_runs_to_batches,
    aggregate_runs,
)
from runledger.ingest.dead_letters import check_messages, dead_letters
from runledger.ingest.validation import Rule
from runledger.operators.hot_groups import salted_lookup
from runledger.operators.joins import null_safe_join
from runledger.operators.positions import is_from_broker, filter_new_messages
from runledger.plans.scratch import materialize, scratch_scope
from runledger.schema import DEAD_LETTERS, HISTORY, LINEAGE, OFFSETS, RECORDS
from runledger.store.dataset import WRITE, Store, StoreTransaction
from runledger.store.lineage_rows import IDS_PER_RECORD, with_ids
from runledger.store.spans import format_version_range_label

_MAX_VERSION_RANGES = 64


def backfill(
    store: Store,
    messages: DataFrame,
    rules: Sequence[Rule] | None = None,
    trigger_seconds: int = TRIGGER_SECONDS,
    band_rows: int = 100_000_000,
) -> None:
    """Store the messages with the versions that a consumer triggered every `trigger_seconds` would have written.

    All versions become visible in one commit. Offsets already in the store are skipped, so reruns are
    idempotent and only add new messages. Records are written in version ranges of about `band_rows` rows or
    more, so that time travel queries can prune whole directories.
    """
    txn = store.begin()
    with scratch_scope():
        new_messages = (
            filter_new_messages(messages, txn.before.positions())
            if txn.before.state().number
            else messages
        )
        validated = check_messages(new_messages, rules, txn.before.added_fields())
        validated = materialize(
            validated.withColumn("window_start", batch_window(trigger_seconds)).drop(
                "broker_time"
            )
        )
        if not validated.isEmpty():
            _write_batches(txn, validated, trigger_seconds, band_rows)
            txn.commit()


def _write_batches(
    txn: StoreTransaction,
    validated: DataFrame,
    trigger_seconds: int,
    rows_per_range: int,
) -> None:
    stream_id = f"backfill-{uuid.uuid4().hex}"
    triggered_at = shifted(col("window_start"), trigger_seconds * SECOND)
    run_stats = aggregate_runs(validated)
    batches = materialize(number_batches(run_stats))
    version_count, valid_count = batches.agg(
        count("delta_version"), F.sum("good_rows")
    ).first()
    first_id = (
        txn.take_lineage_ids(valid_count * IDS_PER_RECORD)
        + col("earlier_rows") * IDS_PER_RECORD
    )
    first_version = txn.take_versions(version_count)
    label = (
        format_version_range_label(first_version, first_version + version_count - 1)
        if version_count
        else ""
    )
    batches = batches.withColumn("delta_version", col("delta_version") + first_version)

    batched = salted_lookup(
        validated,
        batches.select("window_start", "batch_id", "delta_version"),
        ["window_start"],
    )
    for bounds in _plan_version_ranges(
        batches, max(rows_per_range, valid_count / _MAX_VERSION_RANGES)
    ):
        in_range = col("window_start").between(
            *(timestamp_micros(lit(micros)) for micros in bounds.windows)
        )
        records = batched.filter(col("is_valid") & in_range).sortWithinPartitions(
            "delta_version"
        )
        txn.append(
            RECORDS,
            records,
            format_version_range_label(bounds.first_version, bounds.last_version),
        )
    txn.append(
        DEAD_LETTERS, dead_letters(batched, stream_id, col("batch_id"), triggered_at)
    )
    lineage = with_ids(
        join_runs_to_batches(run_stats, batches), first_id
    ).sortWithinPartitions("run_id")
    txn.append(
        LINEAGE,
        lineage.withColumn("processed_at", format_utc_timestamp(triggered_at)),
        label,
    )

    offset_ranges = validated.groupBy("window_start", "msg_partition").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
    )
    offset_ranges = null_safe_join(
        offset_ranges, batches.select("window_start", "batch_id"), ["window_start"]
    )
    offset_metadata = {
        "stream_id": lit(stream_id),
        "planned_at": triggered_at,
        "is_committed": lit(True),
    }
    txn.append(OFFSETS, offset_ranges.withColumns(offset_metadata))
    end_offsets = (
        validated.filter(is_from_broker())
        .groupBy("msg_partition")
        .agg(F.max("msg_offset") + 1)
    )
    txn.advance_offsets(dict(end_offsets.collect()))
    commit_metadata = {
        "stream_id": lit(stream_id),
        "committed_at": triggered_at,
        "operation": lit(WRITE),
    }
    txn.append(HISTORY, batches.withColumns(commit_metadata))


def _plan_version_ranges(batches: DataFrame, rows_per_range: float) -> list[Row]:
    """Group versions into ranges of about `rows_per_range` records.

    `windows` holds each range's first and last window start, in epoch microseconds.
    """
    start = unix_micros("window_start")
    ranges = batches.filter(col("delta_version").isNotNull()).groupBy(
        floor(col("earlier_rows") / rows_per_range)
    )
    return ranges.agg(
        *version_range(), array(F.min(start), F.max(start)).alias("windows")
    ).collect()
