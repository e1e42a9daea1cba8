"""Streaming jobs that filter messages into an append-only table. Spark's file sink provides exactly-once writes."""

from abc import abstractmethod
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from runledger.analytics.yields import is_out_of_spec, is_below_lower_limit
from runledger.filesystem import Location
from runledger.functions.text import record_digest
from runledger.ingest.validation import valid_records
from runledger.operators.hot_groups import uniform_salted_lookup
from runledger.plans.literals import literal_dataframe
from runledger.schema import (
    CELL_METRIC,
    DOUBLE,
    POSITION_TYPES,
    RECORD_FIELDS,
    RECORD_TYPES,
    TEXT,
    columns,
)
from runledger.streaming.jobs import StreamingJob

_MIN_STATE_PARTITIONS = 16
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    # Tracking the row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamFilter(StreamingJob):
    """Appends the rows returned by `select` to the Parquet table at `path`."""

    schema: StructType

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def select(self, messages: DataFrame) -> DataFrame:
        """Return the rows to write to the sink."""

    def writer(self, stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        return (
            self.select(stream)
            .select(*self.schema.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        if not Location(self.spark, self.path).exists():
            return literal_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


class SpecAlerts(StreamFilter):
    """Emits an alert with full provenance for each valid result outside the spec limits of its cell and metric.

    Hot keys in a stream are not known in advance, so if the limits are too large to broadcast, every cell and
    metric key is salted across `num_salts` tasks.
    """

    _PROVENANCE = ("run_id", "tool", "tool_version", "git_sha")
    schema = columns(
        **POSITION_TYPES,
        **dict.fromkeys(CELL_METRIC, TEXT),
        value=DOUBLE,
        side=TEXT,
        broken_limit=DOUBLE,
        **dict.fromkeys(_PROVENANCE, TEXT),
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec_limits: DataFrame,
        num_salts: int = 64,
    ):
        super().__init__(spark, path)
        self.spec_limits = spec_limits
        self.lanes = num_salts

    def select(self, messages: DataFrame) -> DataFrame:
        breach = {
            "side": when(is_below_lower_limit(), "low").otherwise("high"),
            "broken_limit": when(is_below_lower_limit(), col("lower_limit")).otherwise(
                col("upper_limit")
            ),
        }
        records = valid_records(messages, [*CELL_METRIC, *self._PROVENANCE])
        return (
            uniform_salted_lookup(records, self.spec_limits, CELL_METRIC, self.lanes)
            .filter(is_out_of_spec())
            .withColumns(breach)
        )


class DeduplicationFilter(StreamFilter):
    """Emits each valid record once, dropping duplicates caused by producer retries.

    The state is a 16-byte digest per record, stored in RocksDB rather than on the heap. It never expires, because
    bounding it with a watermark would also drop late records that are not duplicates.
    """

    schema = columns(**RECORD_TYPES, **POSITION_TYPES)

    def select(self, messages: DataFrame) -> DataFrame:
        digest = record_digest(RECORD_FIELDS).alias("digest")
        records = valid_records(messages).select(*self.schema.names, digest)
        return records.mapInArrow(
            _deduplicate_before_shuffle, records.schema
        ).dropDuplicates(["digest"])

    def settings(self, spark: SparkSession) -> dict[str, str | int]:
        # Each partition has its own RocksDB instance, and the partition count is fixed when the query first starts.
        num_partitions = max(
            _MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism
        )
        return (
            super().settings(spark)
            | _ROCKSDB_STATE_CONFIG
            | {"spark.sql.shuffle.partitions": num_partitions}
        )


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by digest.

    Streaming deduplication has no map-side step, so a heavily duplicated record would otherwise overload one task.
    """
    for batch in batches:
        yield batch.take(
            pc.index_in(pc.unique(batch["digest"]), value_set=batch["digest"])
        )
