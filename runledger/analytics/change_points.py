"""Change point detection: find the strongest mean shift for each cell and metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    least,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    zeroifnull,
)

from runledger.functions.aggregates import row_count
from runledger.functions.text import is_non_empty
from runledger.ingest.parsing import with_event_time
from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import range_blocks, running_totals
from runledger.plans.scratch import materialize, release_materialized
from runledger.schema import CELL_METRIC, STORAGE_SORT_KEYS

MIN_ROWS = 10
_PROVENANCE = ("run_id", "tool", "tool_version", "git_sha")
_TIE_TOLERANCE = 1e-9


def change_points(records: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Find the time split per cell and metric that maximizes the variance explained by the two segment means.

    Each segment needs at least `min_rows` rows, and ties go to the earliest split. Provenance comes from the first
    record stored for that timestamp. Candidate splits are scored from running totals, which are computed blockwise.
    """
    keys = list(CELL_METRIC)
    n = col("n")
    mean = col("mean")
    timestamped = with_event_time(records.filter(is_non_empty("metric")))
    timestamp_stats = materialize(
        timestamped.groupBy(*keys, unix_micros("event_time").alias("time")).agg(
            row_count("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.min(struct(*STORAGE_SORT_KEYS, *_PROVENANCE)).alias("first"),
        )
    )
    series_stats = timestamp_stats.groupBy(*keys).agg(
        F.sum(n).alias("rows"),
        (F.sum(n * mean) / F.sum(n)).alias("level"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    # Centre on the series mean before summing, so a small shift in a large value is not lost to rounding error.
    joined = null_safe_join(
        timestamp_stats,
        materialize(series_stats.filter(col("varies") & (col("rows") >= 2 * min_rows))),
        keys,
    )
    residual = mean - col("level")
    total_sum_sq = joined.groupBy(*keys).agg(
        F.sum(n * (col("variance") + residual * residual)).alias("spread")
    )
    block_id = range_blocks(timestamp_stats, [*keys, "time"]).number
    cumulative = running_totals(
        joined,
        ["time"],
        block_id,
        {"rows_so_far": n, "lift_so_far": n * residual},
        keys,
    )

    n_before = col("rows_so_far") - n
    residual_sum_before = col("lift_so_far") - n * residual
    n_after = col("rows") - n_before
    explained_sum_sq = (
        residual_sum_before * residual_sum_before * (1 / n_before + 1 / n_after)
    )
    splits = materialize(
        null_safe_join(
            cumulative.filter(least(n_before, n_after) >= max(min_rows, 1)),
            total_sum_sq,
            keys,
        ).select(
            *keys,
            timestamp_micros("time").alias("change_time"),
            n_before.alias("before_rows"),
            n_after.alias("after_rows"),
            (col("level") + residual_sum_before / n_before).alias("before_mean"),
            (col("level") - residual_sum_before / n_after).alias("after_mean"),
            zeroifnull(try_divide(explained_sum_sq, "spread")).alias("explained_share"),
            *[f"first.{name}" for name in _PROVENANCE],
        )
    )
    release_materialized(timestamp_stats)
    best_scores = splits.groupBy(*keys).agg(F.max("explained_share").alias("best"))
    best_splits = null_safe_join(splits, best_scores, keys).filter(
        col("explained_share") >= col("best") - _TIE_TOLERANCE
    )
    earliest_split = F.min(struct(*splits.drop(*keys).columns)).alias("split")
    return best_splits.groupBy(*keys).agg(earliest_split).select(*keys, "split.*")
