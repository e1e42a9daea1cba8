"""Built-in data quality reports over a folder of tables.

Delivery reports read every record ever appended, because a withdrawn record does not count as data loss.
"""

from pyspark.sql import DataFrame, SparkSession

from runledger.quality import audit, followup, profiles, rejects, repeats, timing
from runledger.schema import POSITION
from runledger.store.tables import Source, resolve_tables


def lineage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find versions and runs with missing, orphaned, duplicate or incorrect lineage."""
    tables = resolve_tables(spark, source)
    return audit.lineage_audit(tables.appended, tables.lineage)


def replayed_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Find versions that duplicate earlier ones because a batch was replayed."""
    return repeats.replayed_versions(resolve_tables(spark, source).appended)


def republished_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of runs published from the same file, whether complete or partially written."""
    return repeats.republished_runs(resolve_tables(spark, source).records)


def run_id_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find run IDs shared by more than one file."""
    return repeats.run_id_collisions(resolve_tables(spark, source).records)


def dead_letter_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected messages by day and reason."""
    return rejects.dead_letter_reasons(resolve_tables(spark, source).dead_letters)


def reject_rate_by_release(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reject rate for each tool and tool version."""
    tables = resolve_tables(spark, source)
    return rejects.reject_rate_by_release(tables.appended, tables.dead_letters)


def reject_rate_by_code_version(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reject rate for each code version, to help find a commit that broke publishing."""
    tables = resolve_tables(spark, source)
    return rejects.reject_rate_by_code_version(tables.appended, tables.dead_letters)


def field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the dataset's string fields."""
    return profiles.field_profile(resolve_tables(spark, source).records)


def payload_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List the keys and JSON types seen on the topic, including those that the schema drops."""
    return profiles.payload_schema_drift(
        resolve_tables(spark, source).messages_to_parse
    )


def typed_event_times(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each record's timestamps and classify it as on time, late, future or unreadable."""
    return timing.typed_event_times(resolve_tables(spark, source).records)


def ingest_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Report the daily latency between publishing a record and committing it to the dataset."""
    tables = resolve_tables(spark, source)
    return timing.ingest_latency(tables.appended, tables.history)


def failed_result_followup(spark: SparkSession, source: Source) -> DataFrame:
    """Match each result rejected for its value to the next stored result, if any, for its cell, metric and tool."""
    tables = resolve_tables(spark, source)
    return followup.failed_result_followup(tables.dead_letters, tables.records)
