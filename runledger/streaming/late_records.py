"""Event-time windows that are finalized after a grace period, with late records routed to a separate table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, unix_micros, when

from runledger.functions.aggregates import (
    STATISTICS_TYPES,
    final_statistics,
    merged_statistics,
    partial_statistics,
)
from runledger.functions.times import HOUR, MINUTE, parse_iso_timestamp, window_start
from runledger.ingest.validation import valid_records
from runledger.schema import TIMESTAMP, POSITION_TYPES, RECORD_TYPES, TEXT, columns
from runledger.store.commits import MicroBatch, Transaction, TableSet
from runledger.streaming.jobs import MicroBatchJob

OPEN = "open_windows"
CLOSED = "closed_windows"
LATE = "late_records"

_KEY = ("window_start", "metric")
_WINDOWS_SCHEMA = columns(window_start=TIMESTAMP, metric=TEXT, **STATISTICS_TYPES)
_LATE_RECORDS_SCHEMA = columns(
    **RECORD_TYPES,
    **POSITION_TYPES,
    broker_time=TIMESTAMP,
    window_start=TIMESTAMP,
    reason=TEXT
)


class LateRecordRouter(MicroBatchJob):
    """Aggregates valid results per metric and simulation-time window, closing each window `grace_hours` after its end.

    Spark's watermark would silently drop late results, and a single future-dated result would close windows early,
    so this job uses the latest broker time seen as its clock. Each result is either aggregated into its window or,
    if it is late or has an unparseable timestamp, written to the late records table. Closed windows are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int = 60,
        grace_hours: int = 24,
    ):
        self.tables = TableSet(
            spark,
            path,
            {
                OPEN: _WINDOWS_SCHEMA,
                CLOSED: _WINDOWS_SCHEMA,
                LATE: _LATE_RECORDS_SCHEMA,
            },
        )
        self.length = window_minutes * MINUTE
        self.grace = grace_hours * HOUR

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        txn = self.tables.begin()
        if txn.before.state().has_batch(batch):
            return
        routed_df = self._route(df, txn.marks.get("clock")).persist()
        try:
            max_broker_time = routed_df.agg(F.max("arrival")).first()[0]
            if max_broker_time is not None:
                self._write(txn, routed_df, max_broker_time)
                txn.commit(batch)
        finally:
            routed_df.unpersist()

    def read(self) -> DataFrame:
        """Return one row per window and metric, with its statistics, `late_records` count and `is_closed` flag.

        Results with an unparseable timestamp are counted under a null window.
        """
        snapshot = self.tables.pinned()
        late_df = snapshot.read(LATE).select(
            *_KEY, lit(0).alias("records"), lit(True).alias("is_late")
        )
        is_closed = coalesce(
            self._closes_at() <= lit(snapshot.state().marks.get("clock")), lit(True)
        )
        return (
            snapshot.read(CLOSED)
            .unionByName(snapshot.read(OPEN))
            .unionByName(late_df, allowMissingColumns=True)
            .groupBy(*_KEY)
            .agg(*merged_statistics(), count("is_late").alias("late_records"))
            .select(
                *_KEY, is_closed.alias("is_closed"), *final_statistics(), "late_records"
            )
        )

    def _closes_at(self) -> Column:
        return unix_micros("window_start") + (self.length + self.grace)

    def _route(self, messages: DataFrame, max_broker_time: int | None) -> DataFrame:
        """Return valid records, setting `reason` on those excluded from aggregation.

        Arrival time is at least `max_broker_time`, so a lagging partition cannot move the clock backwards.
        """
        reason = when(col("window_start").isNull(), "unreadable time")
        reason = reason.when(self._closes_at() <= col("arrival"), "window closed")
        return (
            valid_records(messages)
            .withColumn("event_time", parse_iso_timestamp(col("timestamp")))
            .withColumn("window_start", window_start(col("event_time"), self.length))
            .withColumn(
                "arrival", greatest(unix_micros("broker_time"), lit(max_broker_time))
            )
            .withColumn("reason", reason)
            .select(*_LATE_RECORDS_SCHEMA.names, "arrival")
        )

    def _write(
        self, txn: Transaction, routed_df: DataFrame, max_broker_time: int
    ) -> None:
        on_time_stats = (
            routed_df.filter(col("reason").isNull())
            .groupBy(*_KEY)
            .agg(*partial_statistics())
        )
        windows = (
            txn.before.read(OPEN)
            .unionByName(on_time_stats)
            .groupBy(*_KEY)
            .agg(*merged_statistics())
        )
        txn.append(LATE, routed_df.filter(col("reason").isNotNull()))
        txn.append(CLOSED, windows.filter(self._closes_at() <= max_broker_time))
        txn.replace(OPEN, windows.filter(self._closes_at() > max_broker_time))
        txn.marks["clock"] = max_broker_time
