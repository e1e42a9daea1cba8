"""Exact per-group medians and percentiles in bounded memory, regardless of group size.

Small groups are sorted as arrays. Hot groups are never collected or sorted in full: histograms, partially aggregated
before the shuffle, narrow the range containing each target rank until few enough values remain.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from runledger.functions.numbers import floor_div
from runledger.operators.grouping import aggregate_by
from runledger.operators.hot_groups import HOT_GROUP_THRESHOLD, apply_by_group_size
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize, replace_materialized
from runledger.plans.sizes import broadcast_if_small

_HISTOGRAM_BINS = 4096

# Maps a group's size to a 1-based index into its sorted values.
Rank = Callable[[Column], Column]


def percentile_rank(percent: int) -> Rank:
    """Return a function giving the lowest rank with at least `percent` percent of the values at or before it."""
    return lambda size: greatest(
        floor_div(size.cast("bigint") * percent + 99, 100), lit(1)
    )


_MEDIAN_RANKS = {
    "_lower": percentile_rank(50),
    "_upper": lambda size: floor_div(size, 2) + 1,
}


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    group_limit: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Return one row per group with its size (`records`) and the value at each of `ranks`. Values must be finite."""

    def aggregate_small_groups(groups_df: DataFrame) -> DataFrame:
        rank_values = [
            _value_at_rank(col("_sorted"), rank).alias(name)
            for name, rank in ranks.items()
        ]
        return _collect_sorted_values(groups_df, keys).select(
            *keys, F.size("_sorted").cast("bigint").alias("records"), *rank_values
        )

    def aggregate_hot_groups(groups_df: DataFrame) -> DataFrame:
        return _histogram_select(materialize(groups_df), keys, ranks, group_limit)

    return apply_by_group_size(
        _values(df, keys, value_col),
        keys,
        aggregate_small_groups,
        aggregate_hot_groups,
        group_limit,
    )


def distributed_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    group_limit: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Return `records` and the exact `median` for groups of any size, averaging the middle two values for even counts.

    `df` is read several times, so it should be cheap or materialized.
    """
    middle_values = _histogram_select(
        _values(df, keys, value_col), keys, _MEDIAN_RANKS, group_limit
    )
    return middle_values.withColumn("median", (col("_lower") + col("_upper")) / 2).drop(
        *_MEDIAN_RANKS
    )


def median_absolute_deviations(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    group_limit: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Return one row per group with `records`, `median` and `deviation`, the median absolute deviation (MAD)."""

    def aggregate_small_groups(groups_df: DataFrame) -> DataFrame:
        return (
            _collect_sorted_values(groups_df, keys)
            .withColumns(
                {
                    "records": F.size("_sorted").cast("bigint"),
                    "median": sorted_array_median("_sorted"),
                }
            )
            .withColumn(
                "_spread",
                sort_array(transform("_sorted", lambda x: F.abs(x - col("median")))),
            )
            .select(
                *keys,
                "records",
                "median",
                sorted_array_median("_spread").alias("deviation")
            )
        )

    def aggregate_hot_groups(groups_df: DataFrame) -> DataFrame:
        groups_df = materialize(groups_df)
        medians = materialize(
            distributed_medians(groups_df, keys, "_value", group_limit)
        )
        joined_df = null_safe_join(groups_df, broadcast_if_small(medians), keys)
        abs_deviations = joined_df.withColumn(
            "_value", F.abs(col("_value") - col("median"))
        )
        median_deviations = distributed_medians(
            abs_deviations, keys, "_value", group_limit
        ).select(*keys, col("median").alias("deviation"))
        return null_safe_join(medians, median_deviations, keys)

    return apply_by_group_size(
        _values(df, keys, value_col),
        keys,
        aggregate_small_groups,
        aggregate_hot_groups,
        group_limit,
    )


def sorted_array_median(array_col: str) -> Column:
    """Return the median of each sorted array in `array_col`."""
    lower, upper = (
        _value_at_rank(col(array_col), rank) for rank in _MEDIAN_RANKS.values()
    )
    return (lower + upper) / 2


def _values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.filter(col(value_col).isNotNull()).select(
        *keys, col(value_col).alias("_value")
    )


def _collect_sorted_values(small_groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate_by(
        small_groups, keys, sort_array(collect_list("_value")).alias("_sorted")
    )


def _value_at_rank(values: Column, rank: Rank) -> Column:
    return element_at(values, rank(F.size(values)).cast("int"))


def _histogram_select(
    df: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank], group_limit: int
) -> DataFrame:
    """Compute order statistics by iterative histogram refinement.

    Each search tracks a value range, its row count, and the target rank within that range.
    """
    target_ranks = [
        struct(
            lit(name).alias("_name"), rank(col("_count")).cast("bigint").alias("_rank")
        )
        for name, rank in ranks.items()
    ]
    search_keys = [*keys, "records", "_name", "_rank"]
    group_stats = (
        df.groupBy(*keys).agg(*_range_aggregates()).withColumn("records", col("_count"))
    )
    searches = materialize(group_stats.select("*", inline(array(*target_ranks))))

    is_unresolved = col("_low") < col("_high")
    needs_narrowing = is_unresolved & (col("_count") > group_limit)
    while not searches.filter(needs_narrowing).isEmpty():
        narrowed = _narrow_search_range(
            _filter_to_search_range(df, searches.filter(needs_narrowing), keys),
            search_keys,
        )
        searches = replace_materialized(
            searches, searches.filter(~needs_narrowing).unionByName(narrowed)
        )

    sorted_values = _collect_sorted_values(
        _filter_to_search_range(df, searches.filter(is_unresolved), keys), search_keys
    )
    selected_values = sorted_values.select(
        *search_keys, element_at("_sorted", col("_rank").cast("int")).alias("_found")
    )
    results = selected_values.union(
        searches.filter(~is_unresolved).select(*search_keys, "_low")
    )
    pivot_exprs = [
        F.min(when(col("_name") == name, col("_found"))).alias(name) for name in ranks
    ]
    return results.groupBy(*keys, "records").agg(*pivot_exprs)


def _filter_to_search_range(
    df: DataFrame, searches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined_df = null_safe_join(df, broadcast_if_small(searches), keys)
    return joined_df.filter(col("_value").between(col("_low"), col("_high")))


def _narrow_search_range(
    in_range_df: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Narrow each search to the histogram bin containing its target rank. The range endpoints never share a bin."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    bin_index = when(value == high, _HISTOGRAM_BINS).otherwise(
        floor((value - low) / (high - low) * _HISTOGRAM_BINS)
    )
    histogram = in_range_df.groupBy(*search_keys, bin_index.alias("_bin")).agg(
        *_range_aggregates()
    )
    preceding_count = F.sum("_count").over(
        Window.partitionBy(*search_keys).orderBy("_bin")
    ) - col("_count")
    relative_ranks = histogram.withColumn("_rank", col("_rank") - preceding_count)
    return relative_ranks.filter(col("_rank").between(1, col("_count"))).drop("_bin")


def _range_aggregates() -> list[Column]:
    return [
        count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]
