"""Detection of duplicate data and run ID collisions in the dataset."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest

from runledger.functions.aggregates import row_count, version_range
from runledger.functions.text import record_digest
from runledger.operators.joins import null_safe_join
from runledger.operators.overlap import find_overlapping_sets
from runledger.operators.positions import duplicate_candidates, pack_positions
from runledger.plans.scratch import materialize
from runledger.schema import POSITION, SOURCE_FIELDS, STORAGE_SORT_KEYS

_VERSION_PAIR = ("delta_version", "original_version")


def replayed_versions(records: DataFrame) -> DataFrame:
    """Find versions that duplicate an earlier version's positions, as when a batch is replayed after a crash."""
    candidates = duplicate_candidates(
        records.select(*STORAGE_SORT_KEYS, "run_id"), pack_positions(records)
    )
    originals = candidates.groupBy(*POSITION).agg(
        F.min("delta_version").alias("original_version"), row_count("copies")
    )
    duplicates = materialize(
        null_safe_join(
            candidates, originals.filter(col("copies") > 1).drop("copies"), POSITION
        )
    )
    row_counts = records.groupBy("delta_version").agg(row_count("version_rows"))

    version_pairs = (
        duplicates.filter(col("delta_version") > col("original_version"))
        .groupBy(*_VERSION_PAIR)
        .agg(row_count("replayed_rows"), count_distinct("run_id").alias("runs"))
    )
    pair_stats = null_safe_join(version_pairs, row_counts, ["delta_version"])
    pair_stats = null_safe_join(
        pair_stats,
        row_counts.toDF("original_version", "original_rows"),
        ["original_version"],
    )
    is_full_replay = (col("version_rows") == col("original_rows")) & col(
        "version_rows"
    ).eqNullSafe(col("common"))
    with_overlap = null_safe_join(
        pair_stats,
        _count_common_positions(version_pairs, duplicates),
        _VERSION_PAIR,
        "left",
    )
    return with_overlap.withColumn("is_full_replay", is_full_replay).drop(
        "original_rows", "common"
    )


def _count_common_positions(
    version_pairs: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Count the positions each replay shares with its latest original version, the only one it can fully match.

    The count can exceed `replayed_rows` if that original itself duplicates an earlier version.
    """
    latest_originals = version_pairs.groupBy("delta_version").agg(
        F.max("original_version").alias("original_version")
    )
    positions = duplicates.select(*STORAGE_SORT_KEYS)
    candidates = null_safe_join(positions, latest_originals, ["delta_version"])
    matched = null_safe_join(
        candidates,
        positions.toDF("original_version", *POSITION),
        ["original_version", *POSITION],
        "semi",
    )
    return matched.groupBy(*_VERSION_PAIR).agg(row_count("common"))


def republished_runs(
    records: DataFrame,
    min_shared: int = 2,
    min_overlap_ratio: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find pairs of runs published from the same file: most of the smaller run's measurements appear in the other."""
    measurements = records.select(
        col("run_id").alias("owner"), record_digest(SOURCE_FIELDS).alias("item")
    )
    pairs = find_overlapping_sets(measurements, min_shared, min_overlap_ratio)
    pairs = pairs.toDF("run_a", "run_b", "size_a", "size_b", "shared_count")
    return pairs.withColumn(
        "is_identical", greatest("size_a", "size_b") == col("shared_count")
    )


def run_id_collisions(records: DataFrame) -> DataFrame:
    """Find run IDs with multiple code versions. A file has only one code version, so these IDs span several files."""
    return (
        records.filter(col("git_sha").isNotNull())
        .groupBy("run_id", "git_sha")
        .agg(row_count(), *version_range())
        .withColumn("code_versions", count("*").over(Window.partitionBy("run_id")))
        .filter(col("code_versions") > 1)
    )
