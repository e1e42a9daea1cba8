"""Lineage table lookups. An unknown run or version returns no rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, row_number, struct

from runledger.operators.joins import null_safe_join
from runledger.schema import VERSION_RUN

LATEST_ROWS = 20

_RESULT_COLUMNS = ("run_id", "git_sha", "delta_version", "row_count", "processed_at")
_DETAIL_COLUMNS = ("git_sha", "row_count", "processed_at")


def lookup_by_run(lineage: DataFrame, run_id: str) -> DataFrame:
    """Return the dataset versions that a run contributed to, with the code version for each."""
    return lineage.filter(col("run_id") == run_id).select(*_RESULT_COLUMNS)


def lookup_by_version(lineage: DataFrame, version: int) -> DataFrame:
    """Return the runs that contributed to a dataset version."""
    return lineage.filter(col("delta_version") == version).select(*_RESULT_COLUMNS)


def latest(lineage: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the `limit` most recently recorded rows, ranked by `recency` (1 is the newest)."""
    latest_rows = lineage.orderBy(desc("id")).limit(limit)
    recency = row_number().over(Window.orderBy(desc("id"))).cast("bigint")
    return latest_rows.select(recency.alias("recency"), *_RESULT_COLUMNS)


def get_earliest_rows(lineage: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the earliest recorded row for each version and run."""
    earliest = min_by(struct(*columns), "id").alias("first")
    return lineage.groupBy(*VERSION_RUN).agg(earliest).select(*VERSION_RUN, "first.*")


def lookup_by_runs(lineage: DataFrame, runs: DataFrame) -> DataFrame:
    """Look up each `run_id` in `runs`, returning one row per matching version or one row with `found` false.

    Matched and unmatched runs are computed separately to avoid skew: an outer join would send all versions of a
    long run to one task.
    """
    run_ids = runs.select("run_id").distinct()
    matched = get_earliest_rows(
        null_safe_join(lineage, run_ids, ["run_id"], "semi"), *_DETAIL_COLUMNS
    )
    unmatched = run_ids.join(lineage.select("run_id").distinct(), "run_id", "anti")
    found = col("delta_version").isNotNull().alias("found")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "run_id", "delta_version", found, *_DETAIL_COLUMNS
    )


def summarise_runs(lineage: DataFrame) -> DataFrame:
    """Return the record count, code version and dataset version range of each run."""
    return lineage.groupBy("run_id").agg(
        F.sum("run_row_count").alias("run_rows"),
        F.min("run_git_sha").alias("run_git_sha"),
        F.min("delta_version").alias("first_version"),
        F.max("delta_version").alias("last_version"),
    )
