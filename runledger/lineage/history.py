"""Dataset version history, version diffs and point-in-time queries."""

from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from runledger.functions.aggregates import (
    final_statistics,
    merged_statistics,
    partial_statistics,
    row_count,
    sums,
)
from runledger.functions.times import utc_date
from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import search_sorted, integer_block, running_totals
from runledger.plans.scratch import materialize
from runledger.schema import CELL_METRIC, POSITION, RECORD_FIELDS
from runledger.store.dataset import is_in_snapshot

SAMPLE_ROWS = 5


def latest_version(history: DataFrame, before: datetime | None = None) -> Column:
    """Return a scalar subquery for the highest version, optionally committed before a time. Null if none exists."""
    if before is not None:
        history = history.filter(col("committed_at") < before)
    return history.agg(F.max("delta_version")).scalar()


def dataset_sample(records: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first `limit` records by position, with their provenance."""
    sample = records.orderBy(*POSITION, "delta_version").limit(limit)
    return sample.select("cell_name", "tool", "metric", "value", "run_id", "git_sha")


def list_commits(history: DataFrame) -> DataFrame:
    """Return the version, timestamp and operation of each commit, newest first."""
    return history.select("delta_version", "committed_at", "operation").orderBy(
        desc("delta_version")
    )


def dataset_check(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the dataset's size, its latest commit and the number of records without a commit."""
    is_orphan = col("has_commit").isNull()
    commits = history.select("delta_version", lit(True).alias("has_commit"))
    counts = null_safe_join(
        records.groupBy("delta_version", "run_id").count(),
        commits,
        ["delta_version"],
        "left",
    ).agg(
        zeroifnull(F.sum("count")).alias("total_records"),
        count_distinct("run_id").alias("runs"),
        zeroifnull(F.sum(when(is_orphan, col("count")))).alias(
            "records_without_commit"
        ),
    )
    latest = [
        max_by(name, "delta_version").alias(f"latest_{name}")
        for name in ("committed_at", "operation")
    ]
    state = history.agg(
        struct(
            row_count("versions"),
            F.max("delta_version").alias("latest_version"),
            *latest,
        )
    )
    summary = counts.withColumn("state", state.scalar())
    return summary.select("total_records", "runs", "state.*", "records_without_commit")


def with_cumulative_rows(versions: DataFrame, output_column: str) -> DataFrame:
    """Add a running total of `rows_added` in version order. Expects one row per version."""
    totals = {output_column: col("rows_added")}
    return running_totals(
        materialize(versions), ["delta_version"], integer_block("delta_version"), totals
    )


def version_history(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return each version's commit time, operation, added rows and runs, and cumulative rows appended."""
    runs_added = count_distinct("run_id").alias("runs_added")
    added = records.groupBy("delta_version").agg(row_count("rows_added"), runs_added)
    versions = history.select("delta_version", "committed_at", "operation").join(
        added, "delta_version", "full"
    )
    return (
        with_cumulative_rows(
            versions.fillna(0, ["rows_added", "runs_added"]), "total_rows"
        )
        .filter(col("committed_at").isNotNull())
        .withColumn("is_latest", col("delta_version") == latest_version(history))
    )


def version_diff(
    appended: DataFrame, old_version: Column, new_version: Column
) -> DataFrame:
    """Return the cells and metrics that gained records between two snapshots, with their old and new means."""
    withdrawn_in = col("withdrawn_in")
    is_old = col("is_old").eqNullSafe(True)
    is_new = col("is_new")
    is_added = is_new & ~is_old
    return (
        appended.withColumn("is_old", is_in_snapshot(old_version, withdrawn_in))
        .withColumn("is_new", is_in_snapshot(new_version, withdrawn_in))
        .groupBy(*CELL_METRIC)
        .agg(
            count_if(is_old).alias("old_rows"),
            count_if(is_added).alias("added_rows"),
            count_distinct(when(is_added, col("run_id"))).alias("added_runs"),
            avg(when(is_old, col("value"))).alias("old_mean"),
            avg(when(is_new, col("value"))).alias("new_mean"),
        )
        .filter(col("added_rows") > 0)
    )


def month_end_metrics(appended: DataFrame, history: DataFrame) -> DataFrame:
    """Compute per-metric statistics as of the end of each month that has a commit.

    The dataset is scanned once instead of once per month: records are pre-aggregated by the range of months in
    which they were visible, and only those partial aggregates are exploded to one row per month.
    """
    month = trunc(utc_date(col("committed_at")), "month").alias("month_start")
    month_ends = sorted(history.groupBy(month).agg(F.max("delta_version")).collect())
    month_starts = lit([start for start, _ in month_ends]).cast("array<date>")
    versions = lit(list(accumulate((version for _, version in month_ends), max))).cast(
        "array<bigint>"
    )

    def find_month_index(version: Column) -> Column:
        return when(version.isNull(), len(month_ends)).otherwise(
            search_sorted(versions, len(month_ends), version - 1)
        )

    month_range = {
        "shown": find_month_index(col("delta_version")),
        "gone": find_month_index(col("withdrawn_in")),
    }
    return (
        appended.withColumns(month_range)
        .groupBy(*month_range, "metric")
        .agg(*partial_statistics())
        .withColumn(
            "month", explode(array_remove(sequence("shown", "gone"), col("gone")))
        )
        .groupBy("month", "metric")
        .agg(*merged_statistics())
        .withColumns(
            {
                "month_start": month_starts[col("month")],
                "as_of_version": versions[col("month")],
            }
        )
        .select("month_start", "metric", "as_of_version", *final_statistics())
    )


def snapshot_fingerprints(appended: DataFrame) -> DataFrame:
    """Compute the snapshot row count and content `fingerprint` for each version that added or withdrew rows.

    The fingerprint is derived from a sum of row hashes, so it is independent of row order and file layout and can
    be computed for all versions in one pass. It detects accidental corruption, not deliberate tampering.
    """
    row_hash = xxhash64(*POSITION, *RECORD_FIELDS, *map(isnull, RECORD_FIELDS)).cast(
        "decimal(28,0)"
    )
    ranges = appended.groupBy("delta_version", "withdrawn_in").agg(
        row_count("rows"), F.sum(row_hash).alias("hashes")
    )
    withdrawn = ranges.filter(isnotnull("withdrawn_in")).select(
        "withdrawn_in", -col("rows"), -col("hashes")
    )
    changes = (
        ranges.drop("withdrawn_in")
        .union(withdrawn)
        .groupBy("delta_version")
        .agg(*sums("rows", "hashes"))
    )

    totals = {"snapshot_rows": col("rows"), "snapshot_hashes": col("hashes")}
    snapshots = running_totals(
        materialize(changes), ["delta_version"], integer_block("delta_version"), totals
    )
    return snapshots.select(
        "delta_version",
        "snapshot_rows",
        md5(concat_ws(":", *totals)).alias("fingerprint"),
    )
