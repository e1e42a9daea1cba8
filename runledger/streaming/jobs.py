"""Base classes for streaming jobs, covering query startup and micro-batch identification."""

import threading
import uuid
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runledger.filesystem import Location
from runledger.ingest.batching import TRIGGER_SECONDS
from runledger.plans.scratch import scratch_scope
from runledger.session import default_settings
from runledger.sources.files import small_file_settings
from runledger.store.commits import MicroBatch

# PySpark starts its callback server on the first `foreachBatch` call, and that initialization is not thread-safe.
_SETUP_LOCK = threading.Lock()


def get_or_init_checkpoint_value(
    spark: SparkSession, checkpoint: str, name: str, initial_value: Any
) -> Any:
    """Return a value stored in the checkpoint, initializing it on first use. Deleting the checkpoint resets it."""
    value_file = Location(spark, checkpoint) / f"{name}.json"
    if not value_file.exists():
        value_file.create_json(initial_value)
    return value_file.read_json()


class StreamingJob(ABC):
    """A source-agnostic job whose input stream can come from Kafka, a folder or a replayed table."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        trigger_seconds: int | None = TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Start the query in the background, resuming from the checkpoint.

        If `trigger_seconds` is None, process the available data and stop.
        """
        writer = self.writer(stream, checkpoint).option(
            "checkpointLocation", checkpoint
        )
        with default_settings(stream.sparkSession, self.settings(stream.sparkSession)):
            if trigger_seconds is None:
                return writer.trigger(availableNow=True).start()
            return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

    def run(
        self,
        stream: DataFrame,
        checkpoint: str,
        trigger_seconds: int | None = TRIGGER_SECONDS,
    ) -> None:
        """Start the query and block until it terminates. An error in a batch stops the stream and is raised here."""
        with default_settings(
            stream.sparkSession, small_file_settings(stream.sparkSession)
        ):
            self.start(stream, checkpoint, trigger_seconds).awaitTermination()

    def catch_up(self, stream: DataFrame, checkpoint: str) -> None:
        """Process all available data, then return."""
        self.run(stream, checkpoint, trigger_seconds=None)

    def settings(self, spark: SparkSession) -> dict[str, str | int]:
        """Return job-specific overrides of Spark's SQL defaults. The query copies them at startup."""
        # A batch is only cached for seconds, so compression is not worth the cost.
        return {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

    @abstractmethod
    def writer(self, stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""


class MicroBatchJob(StreamingJob):
    """Processes each micro-batch as a static DataFrame. The last batch may be redelivered after a crash."""

    def writer(self, stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        stream_id = get_or_init_checkpoint_value(
            stream.sparkSession, checkpoint, "stream_id", uuid.uuid4().hex
        )

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(df, MicroBatch(stream_id, batch_id))

        with _SETUP_LOCK:
            return stream.writeStream.foreachBatch(process_batch)

    @abstractmethod
    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch. Implementations must be idempotent."""
