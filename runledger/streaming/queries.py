"""Dry runs of the streaming jobs. Each replays a full table into scratch storage and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, unix_micros, when

from runledger.lineage.lookups import summarise_runs
from runledger.operators.positions import filter_from_offsets, pack_positions
from runledger.plans.scratch import materialize, scratch_path
from runledger.schema import (
    DEAD_LETTERS,
    HISTORY,
    LINEAGE,
    OFFSETS,
    POSITION,
    RECORD_FIELDS,
    RECORDS,
)
from runledger.store.dataset import Store
from runledger.store.tables import Source, resolve_tables
from runledger.streaming import filters, summaries
from runledger.streaming.consumer import Consumer, get_resume_point
from runledger.streaming.late_records import LateRecordRouter
from runledger.streaming.replay import Replay, replay


def _consume_to_store(spark: SparkSession, source: Source) -> Store:
    tables = resolve_tables(spark, source)
    store = tables.trial_store()
    replay(Consumer(store), tables.messages)
    return store


def consume_to_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Consume the topic and return the resulting versioned dataset."""
    return (
        _consume_to_store(spark, source)
        .snapshot()
        .select(*RECORD_FIELDS, *POSITION, "delta_version")
    )


def consume_to_dead_letters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the messages rejected by the consumer, with their errors and stored payload sizes."""
    return (
        _consume_to_store(spark, source)
        .dead_letters()
        .select(
            *POSITION,
            "original_record.*",
            length("payload").cast("bigint").alias("raw_bytes"),
            "error",
            col("batch_id").cast("bigint"),
            concat("failed_at", lit("Z")).cast("timestamp").alias("failed_at"),
        )
    )


def consume_to_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lineage recorded by the consumer, aggregated per run."""
    return summarise_runs(_consume_to_store(spark, source).read(LINEAGE))


def consume_batch_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid and rejected row counts and the version written, as the consumer recorded per micro-batch."""
    return (
        _consume_to_store(spark, source)
        .batches()
        .select("batch_id", "good_rows", "bad_rows", "delta_version")
    )


def consume_resume_from_checkpoint(spark: SparkSession, source: Source) -> DataFrame:
    """Resume from the store's saved offsets, process the backlog, and return each new message's destination."""
    tables = resolve_tables(spark, source)
    store = tables.trial_store(RECORDS, HISTORY, DEAD_LETTERS, OFFSETS)
    initial_snapshot = store.pinned()
    with Replay(tables.messages, col("msg_offset")) as feed:
        start = get_resume_point(store, feed.checkpoint)
        feed.run(
            Consumer(store, already_stored=start.already_stored),
            filter_from_offsets(feed.stream, start.offsets),
        )

    stored_df = store.written_since(initial_snapshot, RECORDS).withColumn(
        "destination", lit("dataset")
    )
    rejected_df = store.written_since(initial_snapshot, DEAD_LETTERS).withColumn(
        "destination", lit("dead_letters")
    )
    return stored_df.select(
        *POSITION, "run_id", "destination", "delta_version"
    ).unionByName(
        rejected_df.select(*POSITION, "original_record.run_id", "destination"),
        allowMissingColumns=True,
    )


def evolve_dataset_schema(
    spark: SparkSession,
    source: Source,
    fields: str = "corner:text,temp_c:number,converged:boolean",
) -> DataFrame:
    """Add fields to the schema, consume the messages not yet stored, and return old and new rows as one table."""
    tables = resolve_tables(spark, source)
    store = tables.trial_store(RECORDS, HISTORY)
    txn = store.begin()
    txn.skip_versions_to(store.read(RECORDS).agg(F.max("delta_version")).first()[0])
    txn.commit()
    old_version = when(
        col("delta_version") <= lit(store.latest_version()), col("delta_version")
    )

    store.add_fields(dict(field.partition(":")[::2] for field in fields.split(",")))
    replay(
        Consumer(
            store, already_stored=materialize(pack_positions(store.read(RECORDS)))
        ),
        tables.messages,
    )
    output_cols = [*RECORD_FIELDS, *store.added_fields(), *POSITION, "delta_version"]
    return store.snapshot().select(*output_cols, old_version.alias("old_version"))


def latest_results_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest result per cell, metric and tool, loaded from the dataset and then upserted from the topic."""
    tables = resolve_tables(spark, source)
    job = summaries.LatestResults(spark, scratch_path(spark, "latest"))
    job.load(tables.records)
    replay(job, tables.messages)
    return job.read()


def stream_drop_resends(spark: SparkSession, source: Source) -> DataFrame:
    """Return the topic's valid records, dropping duplicates caused by producer retries."""
    job = filters.DeduplicationFilter(spark, scratch_path(spark, "records"))
    replay(job, resolve_tables(spark, source).messages)
    return job.read()


def stream_reject_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return throughput and reject counts per tool in five-minute windows, flagging reject rates above 10%."""
    job = summaries.RejectRates(spark, scratch_path(spark, "rates"))
    replay(job, resolve_tables(spark, source).messages)
    return job.read()


def stream_metric_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return statistics per metric over one-hour simulation-time windows that slide every 15 minutes."""
    job = summaries.MetricWindows(spark, scratch_path(spark, "windows"))
    replay(job, resolve_tables(spark, source).messages)
    return job.read()


def stream_run_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each run's messages by arrival time. A gap of more than one minute ends a session."""
    job = summaries.RunSessions(spark, scratch_path(spark, "sessions"))
    replay(job, resolve_tables(spark, source).messages)
    return job.read()


def stream_spec_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return an alert for each incoming result outside its cell's spec limits."""
    tables = resolve_tables(spark, source)
    job = filters.SpecAlerts(spark, scratch_path(spark, "alerts"), tables.spec_limits)
    replay(job, tables.messages)
    return job.read()


def stream_version_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Build a per-cell summary incrementally from the dataset's appends, without rereading old versions."""
    job = summaries.CellSummary(spark, scratch_path(spark, "cells"))
    replay(
        job,
        resolve_tables(spark, source).records.select(*job.INPUT),
        col("delta_version"),
    )
    return job.read()


def stream_late_record_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly simulation-time windows and their late record counts, using a one-day grace period."""
    job = LateRecordRouter(spark, scratch_path(spark, "windows"))
    replay(job, resolve_tables(spark, source).messages, unix_micros("broker_time"))
    return job.read()
