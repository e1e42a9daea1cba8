"""Trace records, runs and versions back to the tools and code that produced them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lit, when

from runledger.functions.aggregates import row_count, sums, version_range
from runledger.functions.text import is_non_empty
from runledger.lineage.lookups import get_earliest_rows
from runledger.operators.components import connected_components
from runledger.operators.hot_groups import salted_lookup
from runledger.operators.joins import null_safe_join
from runledger.operators.positions import count_positions
from runledger.schema import POSITION, STORAGE_SORT_KEYS, VERSION_RUN


def provenance_trace(records: DataFrame, version: int | None = None) -> DataFrame:
    """Break down one or all dataset versions by run, tool version and code version, with record counts and shares."""
    if version is not None:
        records = records.filter(col("delta_version") == version)
    source_counts = records.groupBy(
        *VERSION_RUN, "tool", "tool_version", "git_sha"
    ).agg(row_count())
    with_totals = null_safe_join(
        source_counts, records.groupBy("delta_version").count(), ["delta_version"]
    )
    return with_totals.withColumn("version_share", col("records") / col("count")).drop(
        "count"
    )


def record_provenance(
    records: DataFrame, history: DataFrame, lineage: DataFrame, code_commits: DataFrame
) -> DataFrame:
    """Return each record's commit time, batch and code author date, and whether its provenance is complete."""
    enriched = records.select(*STORAGE_SORT_KEYS, "run_id", "tool_version", "git_sha")
    author_dates = code_commits.select(
        "git_sha", col("authored_at").alias("code_authored_at")
    )
    lookup_tables = {
        ("delta_version",): history.select("delta_version", "committed_at"),
        VERSION_RUN: get_earliest_rows(lineage, "batch_id"),
        ("git_sha",): author_dates,
    }
    for join_keys, table in lookup_tables.items():
        enriched = salted_lookup(enriched, table, join_keys, "left", probe=records)
    all_matched = (
        isnotnull("committed_at")
        & isnotnull("batch_id")
        & isnotnull("code_authored_at")
    )
    return enriched.withColumn(
        "fully_traced", all_matched & is_non_empty("tool_version")
    )


def run_catalog(records: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Summarize each run's stored and rejected message counts and the cells and versions it covers."""
    stored = count_positions(records, ["run_id"], "stored_messages")
    coverage = (
        records.select("run_id", "cell_name", "delta_version")
        .distinct()
        .groupBy("run_id")
        .agg(
            count_distinct("cell_name").alias("cells"),
            count_distinct("delta_version").alias("versions"),
            *version_range(),
        )
    )
    rejected_positions = dead_letters.select("original_record.run_id", *POSITION)
    rejected = count_positions(rejected_positions, ["run_id"], "rejected_messages")
    status = when(col("rejected_messages") == 0, "complete").when(
        col("stored_messages") == 0, "rejected"
    )
    return (
        stored.join(coverage, "run_id")
        .join(rejected, "run_id", "full")
        .filter(is_non_empty("run_id"))
        .select("run_id", "stored_messages", "rejected_messages", *coverage.columns[1:])
        .fillna(0, ["stored_messages", "rejected_messages", "cells", "versions"])
        .withColumn("status", status.otherwise("partial"))
    )


def rollback_groups(lineage: DataFrame) -> DataFrame:
    """Assign each version to the smallest group of versions that can be rolled back without splitting a run.

    Each version has an edge only to the first version of each of its runs, which avoids generating all pairs.
    """
    pairs = lineage.select(*VERSION_RUN).distinct()
    first_versions = lineage.groupBy("run_id").agg(
        F.min("delta_version").alias("first_version")
    )
    edges = (
        null_safe_join(pairs, first_versions, ["run_id"])
        .select("delta_version", "first_version")
        .toDF("a", "b")
    )
    groups = connected_components(edges).toDF("delta_version", "group_id")

    run_starts = first_versions.select(
        col("first_version").alias("delta_version"), lit(1).alias("group_runs")
    )
    versions = lineage.select("delta_version").unionByName(
        run_starts, allowMissingColumns=True
    )
    versions = null_safe_join(
        versions.groupBy("delta_version").agg(*sums("group_runs")),
        groups,
        ["delta_version"],
        "left",
    )
    versions = versions.withColumn("group_id", coalesce("group_id", "delta_version"))
    group_sizes = versions.groupBy("group_id").agg(
        row_count("group_versions"), *sums("group_runs")
    )
    return null_safe_join(versions.drop("group_runs"), group_sizes, ["group_id"])
