"""Lineage by publisher code version: trace each commit's output and infer missing Git SHAs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)

from runledger.functions.aggregates import row_count, sums, version_range
from runledger.functions.text import is_known_code_version, code_version_or_unknown
from runledger.functions.times import parse_iso_timestamp
from runledger.operators.as_of import as_of_join
from runledger.operators.joins import null_safe_join
from runledger.operators.reachability import shortest_distances
from runledger.plans.scratch import materialize
from runledger.schema import VERSION_RUN


def code_version_usage(records: DataFrame, code_commits: DataFrame) -> DataFrame:
    """Summarize output per code version, including commits with no records and SHAs not in the commit history."""
    code_version = code_version_or_unknown(nullif("git_sha", lit(""))).alias("git_sha")
    usage = (
        records.groupBy(code_version, *VERSION_RUN)
        .agg(row_count())
        .groupBy("git_sha")
        .agg(
            *sums("records"),
            count_distinct("run_id").alias("runs"),
            count_distinct("delta_version").alias("versions"),
            *version_range(),
        )
    )
    commits = code_commits.select(
        "git_sha", lit(True).alias("in_history"), "authored_at"
    )
    return commits.join(usage, "git_sha", "full").fillna(
        {"in_history": False, "records": 0, "runs": 0, "versions": 0}
    )


def commit_impact(
    records: DataFrame, code_commits: DataFrame, git_sha: str
) -> DataFrame:
    """Return the runs published by a commit or its descendants, with the shortest commit-graph distance to it."""
    edges = code_commits.select(
        explode("parent_shas").alias("source"), col("git_sha").alias("target")
    )
    affected = shortest_distances(edges, git_sha).select(
        col("node").alias("git_sha"), col("distance").cast("int")
    )
    run_stats = records.groupBy("run_id", "git_sha").agg(row_count(), *version_range())
    affected_runs = null_safe_join(run_stats, affected, ["git_sha"])
    return affected_runs.select(
        "run_id", "git_sha", "distance", "records", "first_version", "last_version"
    )


def infer_unknown_code_versions(records: DataFrame) -> DataFrame:
    """For each run with no known code version, infer it from the latest known SHA as of the run's start."""
    micros = unix_micros(parse_iso_timestamp(col("ingested_at")))
    is_known = is_known_code_version(col("git_sha"))
    runs_without_sha = materialize(
        records.groupBy("run_id")
        .agg(
            bool_or(is_known).alias("is_stamped"),
            F.min(when(~is_known, micros)).alias("time"),
        )
        .filter(~col("is_stamped"))
    )
    known_shas = records.filter(is_known).select(micros.alias("time"), "git_sha")
    return as_of_join(runs_without_sha, known_shas, "time", "git_sha").select(
        "run_id",
        timestamp_micros("time").alias("started_at"),
        col("match.git_sha").alias("inferred_git_sha"),
        (col("time") - col("match.time")).alias("gap_micros"),
    )
