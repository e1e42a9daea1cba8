"""Approximate analytics for very large datasets: mergeable sketches and sampling for manual audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from runledger.functions.aggregates import row_count
from runledger.functions.text import is_non_empty
from runledger.functions.times import utc_date
from runledger.ingest.parsing import parse_messages
from runledger.operators.frequent import frequent_values
from runledger.operators.hot_groups import salted_lookup
from runledger.operators.joins import null_safe_join
from runledger.schema import STORAGE_SORT_KEYS

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def approx_metric_quantiles(records: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate p01, p50 and p99 per metric and tool, with a rank error of at most group size / `accuracy`."""
    estimates = percentile_approx("value", list(_QUANTILES.values()), accuracy).alias(
        "estimates"
    )
    quantile_cols = [
        col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        records.groupBy("metric", "tool")
        .agg(row_count(), estimates)
        .select("metric", "tool", "records", *quantile_cols)
    )


def approx_runs_over_time(
    records: DataFrame, history: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct run and cell counts by commit date.

    Each day uses HyperLogLog sketches with 2**precision registers (about 0.8% error by default). The cumulative
    union processes only these sketches, one row per day.
    """
    distinct_cols = {"runs": "run_id", "cells": "cell_name"}
    hashed = records.withColumns(
        {name: xxhash64(field) for name, field in distinct_cols.items()}
    )
    commit_days = history.select(
        "delta_version", utc_date(col("committed_at")).alias("commit_day")
    )
    sketches = (
        salted_lookup(hashed, commit_days, ["delta_version"])
        .groupBy("commit_day")
        .agg(
            row_count(),
            *[hll_sketch_agg(name, precision).alias(name) for name in distinct_cols],
        )
    )
    cumulative_window = Window.orderBy("commit_day")
    return sketches.select(
        "commit_day",
        "records",
        *[hll_sketch_estimate(name).alias(f"day_{name}") for name in distinct_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"total_{name}"
            )
            for name in distinct_cols
        ],
    )


def approx_heavy_cells(
    messages: DataFrame, min_share: float = 0.004, max_error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter cells. `min_share` and `max_error` are fractions of all messages that have a cell name."""
    cell_messages = parse_messages(messages, ["cell_name"]).filter(
        is_non_empty("cell_name")
    )
    return frequent_values(cell_messages, "cell_name", min_share, max_error).toDF(
        "cell_name", "estimated_messages", "total_messages"
    )


def audit_sample(records: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sample `draws` records per tool release. The result is deterministic for a seed, regardless of table layout.

    Records are ranked by a hash of their storage sort keys. Spark keeps only each task's lowest hashes per release
    before the shuffle, so large releases do not cause skew.
    """
    release_keys = ("tool", "tool_version")
    sample_window = Window.partitionBy(*release_keys).orderBy(
        xxhash64(lit(seed), *STORAGE_SORT_KEYS), *STORAGE_SORT_KEYS
    )
    sampled = records.withColumn("draw_no", row_number().over(sample_window)).filter(
        col("draw_no") <= draws
    )
    with_counts = null_safe_join(
        sampled,
        records.groupBy(*release_keys).agg(row_count("group_rows")),
        release_keys,
    )
    return with_counts.select(
        *release_keys, "draw_no", "group_rows", *STORAGE_SORT_KEYS, "run_id", "value"
    )
