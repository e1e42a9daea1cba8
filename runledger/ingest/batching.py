"""Compute, for all messages at once, the micro-batches that a consumer with a fixed trigger interval would form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from runledger.functions.text import code_version_or_unknown
from runledger.functions.times import SECOND, utc_date, window_start
from runledger.ingest.parsing import parse_messages
from runledger.ingest.validation import CHECKED_FIELDS, is_valid
from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import running_totals
from runledger.plans.scratch import materialize
from runledger.store.lineage_rows import run_aggregates

TRIGGER_SECONDS = 15


def batch_window(trigger_seconds: int = TRIGGER_SECONDS) -> Column:
    """Return the start of the trigger interval in which a message reached the broker."""
    return window_start(col("broker_time"), trigger_seconds * SECOND)


def _parse_and_validate(messages: DataFrame, trigger_seconds: int) -> DataFrame:
    records = parse_messages(messages, [*CHECKED_FIELDS, "git_sha"])
    return records.withColumns(
        {"window_start": batch_window(trigger_seconds), "is_valid": is_valid()}
    )


def aggregate_runs(validated: DataFrame) -> DataFrame:
    """Aggregate records by `window_start` and run. A batch's invalid records are counted under a null `run_id`."""
    masked_cols = {
        name: when(col("is_valid"), col(name)) for name in ("run_id", "git_sha")
    }
    return materialize(
        validated.withColumns(masked_cols)
        .groupBy("window_start", "run_id")
        .agg(*run_aggregates())
    )


def number_batches(run_stats: DataFrame) -> DataFrame:
    """Return one row per batch with its counts, its ID and, if it has valid rows, its dataset and code versions."""
    has_valid_rows = col("good_rows") > 0
    batches = run_stats.groupBy("window_start").agg(
        F.sum("run_row_count").alias("total_rows"),
        F.sum(when(col("run_id").isNotNull(), col("run_row_count")).otherwise(0)).alias(
            "good_rows"
        ),
        F.min("run_git_sha").alias("git_sha"),
    )
    increments = {
        "batch_id": lit(1),
        "delta_version": has_valid_rows.cast("int"),
        "earlier_rows": col("good_rows"),
    }
    return running_totals(
        batches, ["window_start"], utc_date(col("window_start")), increments
    ).withColumns(
        {
            "batch_id": col("batch_id") - 1,
            "delta_version": when(has_valid_rows, col("delta_version") - 1),
            "earlier_rows": col("earlier_rows") - col("good_rows"),
            "bad_rows": col("total_rows") - col("good_rows"),
            "git_sha": when(has_valid_rows, code_version_or_unknown("git_sha")),
        }
    )


def join_runs_to_batches(run_stats: DataFrame, batches: DataFrame) -> DataFrame:
    """Join per-run statistics to batch statistics on `window_start`."""
    runs = run_stats.filter(col("run_id").isNotNull())
    return null_safe_join(runs, batches, ["window_start"]).withColumnRenamed(
        "good_rows", "row_count"
    )


def batch_commits(
    messages: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Return each batch's valid and invalid row counts, and the dataset and code versions it would be assigned."""
    batches = number_batches(
        aggregate_runs(_parse_and_validate(messages, trigger_seconds))
    )
    return batches.select(
        "batch_id",
        "window_start",
        "total_rows",
        "good_rows",
        "bad_rows",
        "delta_version",
        "git_sha",
    )


def batch_lineage(
    messages: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Return the lineage that the messages would produce: one row per batch and run with valid records."""
    run_stats = aggregate_runs(_parse_and_validate(messages, trigger_seconds))
    return join_runs_to_batches(run_stats, number_batches(run_stats)).select(
        "batch_id",
        "run_id",
        "delta_version",
        "row_count",
        "git_sha",
        "run_row_count",
        "run_git_sha",
    )


def batch_code_versions(
    messages: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Return the code versions of each batch's valid records. `is_recorded` flags the one recorded in lineage."""
    recorded_sha = F.min("git_sha").over(Window.partitionBy("window_start"))
    return (
        _parse_and_validate(messages, trigger_seconds)
        .filter("is_valid")
        .groupBy("window_start", "git_sha")
        .agg(count("*").alias("records"), count_distinct("run_id").alias("runs"))
        .withColumn("is_recorded", coalesce(col("git_sha") == recorded_sha, lit(False)))
    )
