"""Sigma clipping: per-group statistics after iteratively removing outliers far from the mean."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    element_at,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from runledger.operators.grouping import aggregate_by
from runledger.operators.hot_groups import HOT_GROUP_THRESHOLD, apply_by_group_size
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize
from runledger.plans.sizes import broadcast_if_small


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    max_passes: int,
    group_limit: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Return per group: `records`, `kept`, the `passes` that removed values, and the clipped `mean` and `stddev`.

    Each pass permanently removes values more than `sigmas` sample standard deviations from the current mean.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could drop a whole group"
        )
    return apply_by_group_size(
        df.filter(col(value_col).isNotNull()).select(
            *keys, col(value_col).alias("_value")
        ),
        keys,
        small=lambda groups: _clip_arrays(groups, keys, sigmas, max_passes),
        hot=lambda groups: _clip_by_aggregation(groups, keys, sigmas, max_passes),
        group_limit=group_limit,
    )


def _is_within_sigmas(
    value: Column, mean: Column, stddev: Column, sigmas: float
) -> Column:
    return F.abs(value - mean) <= sigmas * stddev


def _clip_arrays(
    small_groups: DataFrame, keys: Sequence[str], sigmas: float, max_passes: int
) -> DataFrame:
    """Run all passes on a sorted array of each group's values, using a single shuffle."""

    def compute_stats(values: Column, passes: Column) -> Column:
        def update_moments(acc: Column, x: Column) -> Column:
            # Welford's algorithm gives a standard deviation of exactly zero when all values are equal.
            mean = acc["mean"] + (x - acc["mean"]) / (acc["n"] + 1)
            return build_moments(
                acc["n"] + 1, mean, acc["squares"] + (x - acc["mean"]) * (x - mean)
            )

        def finish(acc: Column) -> Column:
            stddev = sqrt(try_divide(acc["squares"], acc["n"] - 1)).alias("stddev")
            return struct(
                values.alias("values"),
                passes.alias("passes"),
                acc["mean"].alias("mean"),
                stddev,
            )

        return aggregate(
            values, build_moments(lit(0), lit(0.0), lit(0.0)), update_moments, finish
        )

    def build_moments(n: Column, mean: Column, sum_squares: Column) -> Column:
        return struct(n.alias("n"), mean.alias("mean"), sum_squares.alias("squares"))

    def clip(state: Column, pass_number: Column) -> Column:
        def is_inlier(x: Column) -> Column:
            return _is_within_sigmas(x, state["mean"], state["stddev"], sigmas)

        values = state["values"]
        has_outliers = ~is_inlier(element_at(values, 1)) | ~is_inlier(
            element_at(values, -1)
        )
        return when(
            has_outliers, compute_stats(F.filter(values, is_inlier), pass_number)
        ).otherwise(state)

    pass_numbers = lit(list(range(1, max_passes + 1))).cast("array<int>")
    sorted_values = sort_array(collect_list("_value")).alias("_sorted")
    return (
        aggregate_by(small_groups, keys, count("*").alias("records"), sorted_values)
        .withColumn(
            "_left",
            aggregate(pass_numbers, compute_stats(col("_sorted"), lit(0)), clip),
        )
        .withColumn("kept", size("_left.values").cast("bigint"))
        .select(*keys, "records", "kept", "_left.passes", "_left.mean", "_left.stddev")
    )


def _clip_by_aggregation(
    df: DataFrame, keys: Sequence[str], sigmas: float, max_passes: int
) -> DataFrame:
    """Run one aggregation per pass. Retained values always form a range, so each group's state is a single row."""
    aggregates = [
        count("*").alias("kept"),
        avg("_value").alias("mean"),
        stddev_samp("_value").alias("stddev"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]

    def is_inlier(name: str) -> Column:
        return _is_within_sigmas(col(name), col("mean"), col("stddev"), sigmas)

    has_outliers = (col("_low") < col("_high")) & ~(
        is_inlier("_low") & is_inlier("_high")
    )
    df = materialize(df)
    state = (
        df.groupBy(*keys)
        .agg(*aggregates)
        .withColumns({"records": col("kept"), "passes": lit(0)})
    )
    converged = []
    for pass_number in range(1, max_passes + 1):
        state = materialize(state)
        if state.filter(has_outliers).isEmpty():
            break
        converged.append(state.filter(~has_outliers))
        state = (
            null_safe_join(df, broadcast_if_small(state.filter(has_outliers)), keys)
            .filter(
                col("_value").between(col("_low"), col("_high")) & is_inlier("_value")
            )
            .groupBy(*keys, "records")
            .agg(*aggregates)
            .withColumn("passes", lit(pass_number))
        )
    return reduce(DataFrame.unionByName, converged, state).drop("_low", "_high")
