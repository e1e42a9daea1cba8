"""Dry runs of the maintenance jobs. Each uses a scratch store seeded from the source tables, which stay unchanged."""

from pyspark.sql import DataFrame, SparkSession

from runledger.ingest.validation import standard_rules
from runledger.maintenance.dedupe import deduplicate_records
from runledger.maintenance.lineage_upkeep import repair_lineage, sync_lineage
from runledger.maintenance.redrive import redrive
from runledger.maintenance.retraction import affected_runs, retract_release
from runledger.plans.scratch import scratch_path, write_table
from runledger.schema import (
    DEAD_LETTERS,
    HISTORY,
    LINEAGE,
    LINEAGE_LOG,
    POSITION,
    RECORDS,
    VERSION_RUN,
)
from runledger.store.tables import Source, resolve_tables


def lineage_index_sync(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the independently written lineage index and log into one row per version and run."""
    tables = resolve_tables(spark, source)
    merged = sync_lineage(tables.trial_store(LINEAGE), tables.read(LINEAGE_LOG))
    return merged.select(
        *VERSION_RUN,
        "id",
        "batch_id",
        "git_sha",
        "row_count",
        "processed_at",
        "found_in"
    )


def lineage_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inserts, updates and deletes that reconcile lineage with the dataset."""
    return repair_lineage(resolve_tables(spark, source).trial_store(RECORDS, LINEAGE))


def dedupe_dataset(
    spark: SparkSession, source: Source, destination: str = ""
) -> DataFrame:
    """Write the deduplicated dataset to `destination` or a scratch path, and read it back."""
    return write_table(
        deduplicate_records(resolve_tables(spark, source).records),
        destination or scratch_path(spark, "records"),
    )


def dead_letter_redrive(
    spark: SparkSession, source: Source, lower: float = -1000.0, upper: float = 1000.0
) -> DataFrame:
    """Revalidate each dead letter against wider value bounds and return its outcome."""
    store = resolve_tables(spark, source).trial_store(RECORDS, HISTORY, DEAD_LETTERS)
    outcomes = redrive(store, standard_rules(lower, upper))
    return outcomes.select(
        *POSITION, "cell_name", "run_id", "value", "outcome", "delta_version"
    )


def retract_tool_release(
    spark: SparkSession,
    source: Source,
    tool: str = "Quorvane",
    tool_version: str = "7.4",
) -> DataFrame:
    """Return the runs that lose results when a faulty tool release is retracted."""
    store = resolve_tables(spark, source).trial_store(RECORDS, HISTORY)
    return affected_runs(store, retract_release(store, tool, tool_version))
