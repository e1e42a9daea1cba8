"""Incremental streaming aggregations that accept arbitrarily late records.

Without a watermark, Spark's state store would retain every key indefinitely, duplicating the output rows.
Instead, the output table serves as the state: each micro-batch is aggregated separately and merged into it.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.types import StructType

from runledger.functions.aggregates import (
    STATISTICS_TYPES,
    final_statistics,
    merged_statistics,
    partial_statistics,
    sums,
)
from runledger.functions.text import is_non_empty
from runledger.functions.times import MINUTE, SECOND, window_start
from runledger.ingest.parsing import parse_messages, with_event_time
from runledger.ingest.validation import CHECKED_FIELDS, is_valid, valid_records
from runledger.operators.grouping import aggregate_by
from runledger.schema import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    LONG,
    POSITION_TYPES,
    RECORDS,
    TEXT,
    columns,
)
from runledger.store.commits import MicroBatch
from runledger.store.dataset import Store
from runledger.store.keyed import KeyedTable
from runledger.streaming.jobs import MicroBatchJob


class RunningSummary(MicroBatchJob):
    """Upserts each micro-batch exactly once into the keyed table at `path`."""

    schema: StructType

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.schema, self.merge)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        self.table.upsert(self.contribution(df), batch)

    @abstractmethod
    def contribution(self, df: DataFrame) -> DataFrame:
        """Transform a micro-batch into rows to upsert into the summary table."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge summary rows into one row per key."""

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.table.read()


class RejectRates(RunningSummary):
    """Counts messages, rejects and bytes per tool and broker-time window, and flags high reject rates."""

    schema = columns(
        window_start=TIMESTAMP,
        tool=TEXT,
        messages=LONG,
        rejected=LONG,
        payload_bytes=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        minutes: int = 5,
        alert_min_messages: int = 20,
        alert_percent: int = 10,
    ):
        super().__init__(spark, path)
        self.minutes = minutes
        self.alert_messages = alert_min_messages
        self.alert_percent = alert_percent

    def contribution(self, df: DataFrame) -> DataFrame:
        return parse_messages(df, [*CHECKED_FIELDS, "tool"]).select(
            window_start(col("broker_time"), self.minutes * MINUTE).alias(
                "window_start"
            ),
            "tool",
            lit(1).alias("messages"),
            (~is_valid()).cast("int").alias("rejected"),
            zeroifnull(F.length("payload")).alias("payload_bytes"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "tool").agg(
            *sums("messages", "rejected", "payload_bytes")
        )

    def read(self) -> DataFrame:
        messages = col("messages")
        rejected = col("rejected")
        is_alert = (messages >= self.alert_messages) & (
            rejected * 100 > messages * self.alert_percent
        )
        return self.table.read().withColumn("is_alert", is_alert)


class MetricWindows(RunningSummary):
    """Computes statistics per metric over sliding simulation-time windows. Late results update past windows."""

    schema = columns(window_start=TIMESTAMP, metric=TEXT, **STATISTICS_TYPES)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self.length, self.slide = length, slide

    def contribution(self, df: DataFrame) -> DataFrame:
        return (
            with_event_time(valid_records(df, ["metric", "timestamp"]))
            .groupBy(
                window("event_time", self.length, self.slide)["start"].alias(
                    "window_start"
                ),
                "metric",
            )
            .agg(*partial_statistics())
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "metric").agg(*merged_statistics())

    def read(self) -> DataFrame:
        return self.table.read().select("window_start", "metric", *final_statistics())


class RunSessions(RunningSummary):
    """Sessionizes each run's messages by broker time. A gap of more than `gap_seconds` ends a session.

    An out-of-order message may bridge two sessions, which are then merged.
    """

    schema = columns(
        run_id=TEXT,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        messages=LONG,
        rejected=LONG,
    )

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 60):
        super().__init__(spark, path)
        self.gap = gap_seconds * SECOND

    def contribution(self, df: DataFrame) -> DataFrame:
        # Messages in the same gap-sized time bucket always share a session. Pre-aggregating limits the window
        # function in `merge` to one row per run and bucket, regardless of message volume.
        time_buckets = (
            parse_messages(df, CHECKED_FIELDS)
            .filter(is_non_empty("run_id"))
            .groupBy("run_id", window_start(col("broker_time"), self.gap).alias("slot"))
        )
        return time_buckets.agg(
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
            count("*").alias("messages"),
            count_if(~is_valid()).alias("rejected"),
        ).drop("slot")

    def merge(self, df: DataFrame) -> DataFrame:
        run_window = Window.partitionBy("run_id").orderBy("first_seen")
        prev_last_seen = F.max("last_seen").over(
            run_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "silence", unix_micros("first_seen") - unix_micros(prev_last_seen)
            )
            .withColumn("session", count_if(col("silence") > self.gap).over(run_window))
            .groupBy("run_id", "session")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                *sums("messages", "rejected"),
            )
            .drop("session")
        )


class LatestResults(RunningSummary):
    """Keeps the latest result per cell, metric and tool.

    Results are ordered by simulation time, so a late record never overwrites a newer one.
    """

    _KEY = ("cell_name", "metric", "tool")
    # Results are compared by these fields in order. A message has no version yet, so a stored row wins ties.
    _RESULT = columns(
        event_time=TIMESTAMP,
        **POSITION_TYPES,
        delta_version=LONG,
        value=DOUBLE,
        run_id=TEXT,
        tool_version=TEXT,
    )
    schema = columns(**dict.fromkeys(_KEY, TEXT), result=_RESULT, was_stored=BOOLEAN)

    def load(self, records: DataFrame) -> None:
        """Initialize the table from the dataset if it does not exist yet."""
        if not self.table.exists():
            self.table.upsert(self._candidates(records))

    def contribution(self, df: DataFrame) -> DataFrame:
        records = valid_records(df, [*self._KEY, "tool_version", "timestamp"])
        return self._candidates(
            records.withColumn("delta_version", lit(None).cast("bigint"))
        )

    def _candidates(self, records: DataFrame) -> DataFrame:
        was_stored = col("delta_version").isNotNull().alias("was_stored")
        return with_event_time(records).select(
            *self._KEY, struct(*self._RESULT.names).alias("result"), was_stored
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            self._KEY,
            F.max("result").alias("result"),
            F.max("was_stored").alias("was_stored"),
        )

    def read(self) -> DataFrame:
        """Return the latest result per key, with the upsert outcome (kept, updated or inserted) in `action`."""
        is_stored = col("result.delta_version").isNotNull()
        action = (
            when(is_stored, "kept")
            .when(col("was_stored"), "updated")
            .otherwise("inserted")
        )
        output_cols = [
            f"result.{name}"
            for name in ("value", "event_time", "run_id", "tool_version")
        ]
        return self.table.read().select(
            *self._KEY, *output_cols, action.alias("action")
        )


class CellSummary(RunningSummary):
    """Tracks each cell's record count, value range, versions and latest provenance from a stream of dataset rows."""

    _LAST = columns(delta_version=LONG, **POSITION_TYPES, run_id=TEXT, git_sha=TEXT)
    INPUT = ("cell_name", "value", *_LAST.names)
    schema = columns(
        cell_name=TEXT,
        records=LONG,
        min_value=DOUBLE,
        max_value=DOUBLE,
        first_version=LONG,
        last=_LAST,
    )

    def contribution(self, df: DataFrame) -> DataFrame:
        row_summaries = df.select(
            "cell_name",
            lit(1),
            "value",
            "value",
            "delta_version",
            struct(*self._LAST.names),
        )
        return row_summaries.toDF(*self.schema.names)

    def merge(self, df: DataFrame) -> DataFrame:
        agg_funcs = {
            "records": F.sum,
            "min_value": F.min,
            "max_value": F.max,
            "first_version": F.min,
            "last": F.max,
        }
        return aggregate_by(
            df,
            ["cell_name"],
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
        )

    def read(self) -> DataFrame:
        last = col("last")
        latest = {
            "last_version": last["delta_version"],
            "last_run_id": last["run_id"],
            "last_git_sha": last["git_sha"],
        }
        return self.table.read().withColumns(latest).drop("last")


class StoreFollower(MicroBatchJob):
    """Forwards records appended to a live store to another job. Its input stream is `store.follow(RECORDS)`."""

    def __init__(self, store: Store, job: MicroBatchJob):
        self.store = store
        self.job = job

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        self.job.process(
            self.store.read(RECORDS, [row.folder for row in df.collect()]), batch
        )
