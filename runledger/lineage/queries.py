"""Predefined provenance reports over a directory of tables. Parameter defaults are example values."""

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.times import parse_time
from runledger.lineage import code_versions, history, lookups, tracing, validity
from runledger.plans.scratch import scratch_path, write_table
from runledger.schema import LINEAGE, RECORD_FIELDS, RECORDS, STORAGE_SORT_KEYS
from runledger.store.spans import single_version_range
from runledger.store.tables import Source, resolve_tables


def lineage_by_run(
    spark: SparkSession, source: Source, run_id: str = "run_7c41e9b2"
) -> DataFrame:
    """Return the dataset versions that a run contributed to, with the code version for each."""
    return lookups.lookup_by_run(
        resolve_tables(spark, source).lineage_around(run_id), run_id
    )


def lineage_by_version(
    spark: SparkSession, source: Source, version: int = 0
) -> DataFrame:
    """Return the runs that contributed to a dataset version."""
    return lookups.lookup_by_version(
        resolve_tables(spark, source).read(LINEAGE, single_version_range(version)),
        version,
    )


def lineage_latest(
    spark: SparkSession, source: Source, limit: int = lookups.LATEST_ROWS
) -> DataFrame:
    """Return the most recently recorded lineage rows."""
    return lookups.latest(resolve_tables(spark, source).lineage, limit)


def lineage_bulk_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the dataset versions of each run with rejected records, flagging runs that have none."""
    tables = resolve_tables(spark, source)
    return lookups.lookup_by_runs(
        tables.lineage,
        tables.dead_letters.select("original_record.run_id").filter("run_id != ''"),
    )


def dataset_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report the dataset's size, its current version and the number of records without a commit."""
    tables = resolve_tables(spark, source)
    return history.dataset_check(tables.records, tables.history)


def dataset_sample(
    spark: SparkSession, source: Source, rows: int = history.SAMPLE_ROWS
) -> DataFrame:
    """Return the first records of the dataset, with their provenance."""
    return history.dataset_sample(resolve_tables(spark, source).records, rows)


def snapshot_as_of_version(
    spark: SparkSession,
    source: Source,
    version: int | None = None,
    before: str = "2026-04-01",
) -> DataFrame:
    """Return the snapshot as of `version` or, if no version is given, just before the `before` timestamp."""
    tables = resolve_tables(spark, source)
    snapshot = (
        tables.snapshot_before(parse_time(before))
        if version is None
        else tables.snapshot(version)
    )
    return snapshot.select(*RECORD_FIELDS, *STORAGE_SORT_KEYS)


def version_history(spark: SparkSession, source: Source) -> DataFrame:
    """List each dataset version with its commit time, operation and size."""
    tables = resolve_tables(spark, source)
    return history.version_history(tables.appended, tables.history)


def snapshot_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Fingerprint each snapshot to verify that a copied, compacted or imported dataset is unchanged."""
    return history.snapshot_fingerprints(resolve_tables(spark, source).appended)


def version_diff(
    spark: SparkSession, source: Source, since: str = "2026-04-01"
) -> DataFrame:
    """Return the cells and metrics that gained records since a timestamp, with their old and new means."""
    tables = resolve_tables(spark, source)
    old = history.latest_version(tables.history, parse_time(since))
    new = history.latest_version(tables.history)
    return history.version_diff(tables.appended, old, new)


def point_in_time_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-metric statistics as of the end of each month."""
    tables = resolve_tables(spark, source)
    return history.month_end_metrics(tables.appended, tables.history)


def result_validity_history(
    spark: SparkSession, source: Source, destination: str = ""
) -> DataFrame:
    """Write each value's validity period to `destination` or a scratch path, and read the table back."""
    periods = validity.validity_periods(resolve_tables(spark, source).appended)
    return write_table(periods, destination or scratch_path(spark, "periods"))


def provenance_trace(
    spark: SparkSession, source: Source, version: int | None = None
) -> DataFrame:
    """Trace one or all dataset versions to their runs, tools, tool versions and code versions."""
    return tracing.provenance_trace(
        resolve_tables(spark, source).read(RECORDS, single_version_range(version)),
        version,
    )


def record_provenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's batch, commit time and code author date, and whether its provenance is complete."""
    tables = resolve_tables(spark, source)
    return tracing.record_provenance(
        tables.records, tables.history, tables.lineage, tables.code_commits
    )


def run_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each run with its stored and rejected message counts and its dataset version range."""
    tables = resolve_tables(spark, source)
    return tracing.run_catalog(tables.records, tables.dead_letters)


def rollback_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the smallest sets of versions that can be rolled back or reprocessed without splitting a run."""
    return tracing.rollback_groups(resolve_tables(spark, source).lineage)


def code_version_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the data produced by each commit, including SHAs not in the commit history."""
    tables = resolve_tables(spark, source)
    return code_versions.code_version_usage(tables.records, tables.code_commits)


def commit_impact(
    spark: SparkSession, source: Source, git_sha: str = "e5b70c4"
) -> DataFrame:
    """Return the runs and versions published by code that contains a faulty commit."""
    tables = resolve_tables(spark, source)
    return code_versions.commit_impact(tables.records, tables.code_commits, git_sha)


def infer_unknown_code_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Infer a likely code version for each run published without one."""
    return code_versions.infer_unknown_code_versions(
        resolve_tables(spark, source).records
    )
