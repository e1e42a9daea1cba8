"""Exactly-once ingestion of a message stream into dataset versions, dead letters and lineage."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from runledger.ingest.dead_letters import as_messages, check_messages, dead_letters
from runledger.ingest.stamping import RUN_ID_DIGITS
from runledger.ingest.validation import Rule, standard_rules
from runledger.maintenance.compaction import compact
from runledger.operators import positions
from runledger.plans.literals import literal_dataframe
from runledger.plans.scratch import materialize
from runledger.schema import DEAD_LETTERS, OFFSETS, SCHEMAS, UNKNOWN_CODE_VERSION
from runledger.sources.topics import Topic
from runledger.store.commits import MicroBatch
from runledger.store.dataset import WRITE, Store, StoreTransaction, resume_offsets
from runledger.streaming.folder_jobs import FolderJob
from runledger.streaming.jobs import MicroBatchJob, get_or_init_checkpoint_value

logger = logging.getLogger(__name__)


class Consumer(MicroBatchJob):
    """Stores each micro-batch in one commit: valid records as a new version, invalid ones as dead letters.

    The same commit holds the version's lineage, the batch's row counts and the consumed offsets. A batch without
    valid records creates no version. Dead letters are also published to `dead_letter_topic`, if set.
    Messages in `already_stored` (see `get_resume_point`) are skipped. As the store's only writer,
    the consumer also compacts small files every `compact_every` batches.
    """

    def __init__(
        self,
        store: Store,
        rules: Sequence[Rule] | None = None,
        dead_letter_topic: Topic | None = None,
        already_stored: DataFrame | None = None,
        compact_every: int = 0,
    ):
        self.store = store
        self.rules = standard_rules() if rules is None else rules
        self.dead_letter_topic = dead_letter_topic
        self.already_stored = already_stored
        self.compact_every = compact_every

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        txn = self.store.begin()
        if not txn.before.state().has_batch(batch):
            self.store_batch(txn, batch_df, batch)

    def store_batch(
        self, txn: StoreTransaction, messages_df: DataFrame, batch: MicroBatch
    ) -> None:
        """Add the messages to the transaction and commit it, unless it contains no writes."""
        validated_df = self._check(messages_df, txn.before).persist()
        try:
            if stats := _collect_partition_stats(validated_df):
                self._write(txn, validated_df, stats, batch)
            if txn.has_rows:
                txn.commit(batch)
        finally:
            validated_df.unpersist()
        if self.compact_every and (batch.batch_id + 1) % self.compact_every == 0:
            compact(self.store)

    def _check(self, messages_df: DataFrame, store: Store) -> DataFrame:
        """Validate messages. Those already stored get a null `is_valid`, so they are written to neither table."""
        validated_df = check_messages(messages_df, self.rules, store.added_fields())
        if self.already_stored is None:
            return validated_df
        flagged_df = positions.with_membership(
            validated_df, self.already_stored, "is_stored"
        )
        return flagged_df.withColumn(
            "is_valid", when(~col("is_stored"), col("is_valid"))
        )

    def _write(
        self,
        txn: StoreTransaction,
        validated_df: DataFrame,
        stats: list[Row],
        batch: MicroBatch,
    ) -> None:
        now = datetime.now(UTC)
        n_valid = sum(row.good for row in stats)
        n_invalid = sum(row.bad for row in stats)
        if n_invalid:
            dead_letters_df = dead_letters(
                validated_df, batch.stream_id, lit(batch.batch_id), lit(now)
            )
            txn.append(DEAD_LETTERS, dead_letters_df)
            if self.dead_letter_topic:
                self.dead_letter_topic.send(as_messages(dead_letters_df), batch)

        version = None
        if n_valid:
            git_sha = min(
                (row.git_sha for row in stats if row.git_sha is not None), default=None
            )
            version = txn.append_version(
                validated_df.filter("is_valid"), str(batch.batch_id), n_valid, git_sha
            )
        if resumable_stats := [row for row in stats if row.is_resumable]:
            _save_offsets(txn, resumable_stats, batch, now)
        txn.log(
            version,
            WRITE,
            stream_id=batch.stream_id,
            batch_id=batch.batch_id,
            good_rows=n_valid,
            bad_rows=n_invalid,
        )
        logger.info(
            "batch %d: %d good, %d bad, version %s",
            batch.batch_id,
            n_valid,
            n_invalid,
            version,
        )


class FileConsumer(FolderJob):
    """Ingests files directly, without a topic. Files are marked as ingested in the commit that stores their lines.

    A line that is not a JSON object is passed through unchanged, so it is dead-lettered with its raw text.
    """

    def __init__(
        self,
        consumer: Consumer,
        git_sha: str = UNKNOWN_CODE_VERSION,
        run_id_digits: int = RUN_ID_DIGITS,
    ):
        super().__init__(consumer.store, git_sha, run_id_digits)
        self.consumer = consumer

    def take(self, file_parts_df: DataFrame, size: int, batch: MicroBatch) -> None:
        txn = self.consumer.store.begin()
        state = txn.before.state()
        partition = lit(positions.watched_partition(state.number + 1))
        self.note_taken(txn, file_parts_df.withColumn("msg_partition", partition))
        messages_df = self.stamped(file_parts_df, size).withColumn(
            "msg_partition", partition
        )
        self.consumer.store_batch(txn, messages_df, state.next_batch(batch.stream_id))


class ResumePoint(NamedTuple):
    offsets: positions.Offsets
    already_stored: DataFrame


def get_resume_point(store: Store, checkpoint: str) -> ResumePoint:
    """Where a consumer with a new checkpoint must go on in order to take over a store.

    Each partition resumes at its last committed offset. An unfinished batch may have left rows beyond that;
    their positions are `already_stored`, as are those that a backfill has stored since. The offsets are tied to the
    checkpoint, so restarts find the same ones. Files of messages are told apart by their positions alone.
    """
    snapshot = store.pinned(
        get_or_init_checkpoint_value(
            store.spark, checkpoint, "takeover_commit", store.state().number
        )
    )
    offsets = dict(
        resume_offsets(
            snapshot.read(OFFSETS).filter(positions.is_from_broker())
        ).collect()
    )
    stored_df = positions.filter_from_offsets(
        store.positions().filter(~positions.is_from_watched_folder()), offsets
    )
    return ResumePoint(offsets, materialize(positions.pack_positions(stored_df)))


def _collect_partition_stats(validated_df: DataFrame) -> list[Row]:
    """Collect one row of statistics per message partition. This is the only batch data sent to the driver."""
    is_valid = col("is_valid")
    stats_df = validated_df.groupBy("msg_partition").agg(
        count_if(is_valid).alias("good"),
        count_if(~is_valid).alias("bad"),
        F.min(when(is_valid, col("git_sha"))).alias("git_sha"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return stats_df.withColumn(
        "is_resumable", ~positions.is_from_watched_folder()
    ).collect()


def _save_offsets(
    txn: StoreTransaction, stats: list[Row], batch: MicroBatch, planned_at: datetime
) -> None:
    """Record the consumed offset ranges. Each starts where the last ended, so lost offsets remain auditable."""
    next_offsets = txn.before.next_offsets()
    offset_ranges = []
    for row in stats:
        expected_offset = next_offsets.get(str(row.msg_partition), row.first_offset)
        offset_ranges.append(
            {
                "stream_id": batch.stream_id,
                "batch_id": batch.batch_id,
                "msg_partition": row.msg_partition,
                "from_offset": min(expected_offset, row.first_offset),
                "until_offset": row.last_offset + 1,
                "planned_at": planned_at,
                "is_committed": True,
            }
        )
    txn.append(
        OFFSETS, literal_dataframe(txn.before.spark, offset_ranges, SCHEMAS[OFFSETS])
    )
    txn.advance_offsets({row.msg_partition: row.last_offset + 1 for row in stats})
