"""Message topics backed by Kafka or by a folder of message files. Both expose the same message schema."""

import json
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, get, lit, struct

from runledger.filesystem import Location
from runledger.operators.positions import (
    Offsets,
    filter_from_offsets,
    message_file_partition,
)
from runledger.sources.files import BYTES_PER_BATCH, file_stream_reader
from runledger.store.commits import MicroBatch

_SOURCE_FILE_HEADER = "source_file"
_KAFKA_EARLIEST = -2
_MESSAGE_FILE_SCHEMA = "payload binary, source_file string, broker_time timestamp"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector.

    The connector only accepts starting offsets that cover all of the topic's `partitions`. If the partition count
    is unknown, a resumed stream starts at the earliest offsets and filters out messages already consumed.
    """

    servers: str
    name: str
    partitions: int = 0
    messages_per_batch: int = 200_000_000

    def source_options(self, offsets: Offsets | None = None) -> dict[str, str]:
        """Build options that start at the given offsets, or else the earliest, and tolerate data lost to retention."""
        starting_offsets = "earliest"
        if offsets and self.partitions:
            known_offsets = {
                int(partition): offset for partition, offset in offsets.items()
            }
            starting_offsets = json.dumps(
                {
                    self.name: {
                        p: known_offsets.get(p, _KAFKA_EARLIEST)
                        for p in range(self.partitions)
                    }
                }
            )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Split a hot topic partition across multiple tasks.
            "maxRecordsPerPartition": "500000",
        }

    def stream(self, spark: SparkSession, offsets: Offsets | None = None) -> DataFrame:
        kafka_rows = (
            spark.readStream.format("kafka")
            .options(**self.source_options(offsets))
            .load()
        )
        return filter_from_offsets(self.as_messages(kafka_rows), offsets or {})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return self.as_messages(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def send(self, messages: DataFrame, batch: MicroBatch) -> None:
        """Send messages with at-least-once delivery: a batch replayed after a crash is sent again."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        self.as_kafka_rows(messages).write.format("kafka").options(**options).save()

    @staticmethod
    def as_messages(kafka_rows: DataFrame) -> DataFrame:
        header = get(
            F.filter("headers", lambda entry: entry["key"] == _SOURCE_FILE_HEADER), 0
        )
        return kafka_rows.select(
            col("partition").cast("bigint").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("broker_time"),
            col("value").alias("payload"),
            header["value"].cast("string").alias("source_file"),
        )

    @staticmethod
    def as_kafka_rows(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka rows. No key is set, so even a very large run is spread across all partitions."""
        header = struct(
            lit(_SOURCE_FILE_HEADER).alias("key"),
            col("source_file").cast("binary").alias("value"),
        )
        return messages.select(
            col("payload").alias("value"), array(header).alias("headers")
        )


@dataclass(frozen=True)
class MessageFolder:
    """A topic backed by Spark-written Parquet files. Each file is a partition, and the row index is the offset."""

    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def stream(self, spark: SparkSession, offsets: Offsets | None = None) -> DataFrame:
        reader = file_stream_reader(spark, self.bytes_per_batch).schema(
            _MESSAGE_FILE_SCHEMA
        )
        return filter_from_offsets(
            self._placed(reader.parquet(self._folder(spark).path)), offsets or {}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        reader = spark.read.option("recursiveFileLookup", True).schema(
            _MESSAGE_FILE_SCHEMA
        )
        return self._placed(reader.parquet(self._folder(spark).path))

    def send(self, messages: DataFrame, batch: MicroBatch) -> None:
        """Send (`payload`, `source_file`) rows exactly once by writing each batch atomically to its own subfolder."""
        timestamped = messages.select(
            "payload", "source_file", current_timestamp().alias("broker_time")
        )
        batch_folder = (
            self._folder(messages.sparkSession)
            / f"{batch.stream_id}-{batch.batch_id:012d}"
        )
        if not batch_folder.exists():
            batch_folder.create_folder(timestamped.write.parquet)

    def _folder(self, spark: SparkSession) -> Location:
        folder = Location(spark, self.path)
        folder.make_folder()
        return folder

    @staticmethod
    def _placed(messages: DataFrame) -> DataFrame:
        # Spark includes a random ID in every output file name, so the name can identify a partition.
        partition = message_file_partition(col("_metadata.file_name")).alias(
            "msg_partition"
        )
        offset = col("_metadata.row_index").alias("msg_offset")
        return messages.select(
            partition, offset, "broker_time", "payload", "source_file"
        )


Topic = KafkaTopic | MessageFolder


def open_topic(address: str) -> Topic:
    """Open `kafka://host:port[,host:port]/name[?partitions=N]` as a Kafka topic, and any other address as a folder."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return MessageFolder(address)
    return KafkaTopic(
        url.netloc,
        url.path.strip("/"),
        int(dict(parse_qsl(url.query)).get("partitions", 0)),
    )
