"""Predefined reports and dry runs of the ingest steps over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runledger.ingest import (
    batching,
    dead_letters,
    export,
    parsing,
    stamping,
    validation,
)
from runledger.ingest.backfill import backfill
from runledger.plans.scratch import scratch_path
from runledger.schema import POSITION, RECORD_FIELDS
from runledger.store.tables import Source, resolve_tables


def parse_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's position and its nine parsed record fields."""
    return parsing.parse_messages(
        resolve_tables(spark, source).messages_to_parse
    ).select(*POSITION, *RECORD_FIELDS)


def validate_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each message against the standard rules, listing errors in rule order."""
    records = parsing.parse_messages(
        resolve_tables(spark, source).messages_to_parse, validation.CHECKED_FIELDS
    )
    return validation.validate(records).select(
        *POSITION, "is_valid", "error_count", "error"
    )


def validate_with_custom_rules(
    spark: SparkSession, source: Source, lower: float = -50.0, upper: float = 70.0
) -> DataFrame:
    """Count rejections per rule with a narrower value range and a required metric, code version and timestamp."""
    extra_rules = [
        validation.required("metric"),
        validation.traceable_code(),
        validation.readable_time(),
    ]
    fields = [*validation.CHECKED_FIELDS, "metric", "git_sha", "timestamp"]
    records = parsing.parse_messages(
        resolve_tables(spark, source).messages_to_parse, fields
    )
    return validation.rule_impact(
        records, validation.standard_rules(lower, upper) + extra_rules
    )


def file_publish_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each landed file is watched, along with its record count and first malformed line."""
    return stamping.file_publish_counts(resolve_tables(spark, source).landed_files)


def unparsable_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List malformed lines in landed files by file and line number, so they can be fixed before ingestion."""
    return stamping.unparsable_lines(resolve_tables(spark, source).landed_files)


def batch_commits(
    spark: SparkSession, source: Source, seconds: int = batching.TRIGGER_SECONDS
) -> DataFrame:
    """Return valid and invalid counts, dataset version and code version for each trigger interval of the topic."""
    return batching.batch_commits(
        resolve_tables(spark, source).messages_to_parse, seconds
    )


def batch_lineage(
    spark: SparkSession, source: Source, seconds: int = batching.TRIGGER_SECONDS
) -> DataFrame:
    """Build lineage from the raw topic, with one row per trigger interval and run."""
    return batching.batch_lineage(
        resolve_tables(spark, source).messages_to_parse, seconds
    )


def batch_code_versions(
    spark: SparkSession, source: Source, seconds: int = batching.TRIGGER_SECONDS
) -> DataFrame:
    """List the code versions in each trigger interval to show what recording only one per batch misattributes."""
    return batching.batch_code_versions(
        resolve_tables(spark, source).messages_to_parse, seconds
    )


def backfill_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill a scratch store from the whole topic in one batch job and return its snapshot."""
    tables = resolve_tables(spark, source)
    store = tables.trial_store()
    backfill(store, tables.messages)
    return store.snapshot().select(*RECORD_FIELDS, *POSITION, "delta_version")


def export_json_lines(
    spark: SparkSession, source: Source, destination: str = ""
) -> DataFrame:
    """Write the dataset as JSON Lines to `destination` or a scratch path, and return the messages."""
    return export.export_json_lines(
        resolve_tables(spark, source).records,
        destination or scratch_path(spark, "export"),
    )


def dead_letter_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each dead letter as a JSON message for the dead-letter topic."""
    messages = dead_letters.as_messages(resolve_tables(spark, source).dead_letters)
    return messages.select(*POSITION, col("payload").cast("string").alias("message"))
