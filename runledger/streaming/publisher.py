"""The publisher: from the files of a watched folder to stamped messages on a topic."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from runledger.ingest.stamping import RUN_ID_DIGITS
from runledger.schema import (
    TIMESTAMP,
    LONG,
    SCHEMAS,
    INGESTED_FILES,
    TEXT,
    UNKNOWN_CODE_VERSION,
    columns,
)
from runledger.sources.topics import Topic
from runledger.store.commits import MicroBatch, TableSet
from runledger.streaming.folder_jobs import FolderJob

logger = logging.getLogger(__name__)

_BAD_LINES, _SENDING = "bad_lines", "sending"
_TABLE_SCHEMAS = {
    INGESTED_FILES: SCHEMAS[INGESTED_FILES],
    _BAD_LINES: columns(source_file=TEXT, line=TEXT),
    _SENDING: columns(
        folder=TEXT,
        source_file=TEXT,
        file_bytes=LONG,
        modified_at=TIMESTAMP,
        run_id=TEXT,
        part=LONG,
        part_id=LONG,
    ),
}


class Publisher(FolderJob):
    """Publishes each file once. Lines that are not JSON objects are quarantined without failing the file.

    Quarantined lines and the list of published files are stored at the `aside` path. Sending and committing cannot
    be atomic, so files are first recorded as pending. After a crash, exactly those files are resent as the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        aside: str,
        git_sha: str = UNKNOWN_CODE_VERSION,
        run_id_digits: int = RUN_ID_DIGITS,
    ):
        super().__init__(TableSet(spark, aside, _TABLE_SCHEMAS), git_sha, run_id_digits)
        self.topic = topic

    def bad_lines(self) -> DataFrame:
        """Return the quarantined lines with their source files."""
        return self.tables.read(_BAD_LINES)

    def published_files(self) -> DataFrame:
        """Return each published file's name, size, modification time and `run_id`."""
        return self.tables.read(INGESTED_FILES).drop("msg_partition")

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        self._send_noted_files()
        super().process(df, batch)

    def take(self, parts: DataFrame, size_bytes: int, batch: MicroBatch) -> None:
        txn = self.tables.begin()
        txn.append(_SENDING, parts)
        txn.marks[_SENDING] = {"name": uuid.uuid4().hex, "size": size_bytes}
        txn.commit()
        self._send_noted_files()

    def _send_noted_files(self) -> None:
        txn = self.tables.begin()
        if not (pending := txn.marks.pop(_SENDING, None)):
            return
        parts = txn.before.read(_SENDING)
        is_message = col("is_message")
        stamped_df = self.stamped(parts, pending["size"]).persist()
        try:
            message_count, bad_line_count = stamped_df.agg(
                count_if(is_message), count_if(~is_message)
            ).first()
            if message_count:
                self.topic.send(
                    stamped_df.filter(is_message),
                    MicroBatch(pending["name"], txn.before.state().number),
                )
            if bad_line_count:
                txn.append(
                    _BAD_LINES,
                    stamped_df.filter(~is_message).withColumnRenamed("payload", "line"),
                )
            self.note_taken(txn, parts)
            txn.retire(txn.before.folders(_SENDING))
            txn.commit()
        finally:
            stamped_df.unpersist()
        logger.info(
            "published %d messages, set %d lines aside", message_count, bad_line_count
        )
