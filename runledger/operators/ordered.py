"""Running totals, row numbers and ranks over ordered data that is too large for one task.

A window function processes each partition in a single task. These operators instead split the sort order into blocks
of bounded size. The window is applied within each block, and only one summary row per block is combined across blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)

from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize

ROWS_PER_BLOCK = 500_000
_MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 20


class Blocks(NamedTuple):
    number: Column
    count: int


def integer_block(col_name: str, bits: int = 16) -> Column:
    """Return the block ID for a counter such as a version or offset. Each block spans 2**bits consecutive values."""
    return shiftright(col_name, bits)


def search_sorted(sorted_array: Column, max_length: int, key: Column) -> Column:
    """Count the elements <= `key` by binary search. `sorted_array` must have at most `max_length` elements."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, index + step) <= key, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(max_length.bit_length() or 1))]
    return F.aggregate(lit(steps), lit(0), advance)


def range_blocks(
    df: DataFrame, order_by: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> Blocks:
    """Range-partition the sort order into blocks of roughly equal size, numbered from 0. Scans `df` twice.

    Boundaries come from a bounded sample and are embedded in the plan as a literal, so a retried task assigns
    each row to the same block. An unrepresentative sample can skew block sizes but never affects correctness.
    """
    num_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        _MAX_BLOCKS, max(parallelism, math.ceil(num_rows / rows_per_block))
    )
    sort_key = struct(*order_by)
    sample_df = df.select(sort_key.alias("key")).sample(
        min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(num_rows, 1)), seed=0
    )
    sorted_keys = sample_df.agg(sort_array(collect_list("key")).alias("keys"))
    stride = ceil(size("keys") / num_blocks)
    boundaries_df = sorted_keys.select(
        to_json(F.filter("keys", lambda _, index: (index > 0) & (index % stride == 0)))
    )
    boundaries = sort_array(
        from_json(lit(boundaries_df.first()[0]), sorted_keys.schema["keys"].dataType)
    )
    return Blocks(search_sorted(boundaries, num_blocks, sort_key), num_blocks)


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    block_id: Column,
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums of `totals` within each `by` group, including the current row and its ties.

    `block_id` must be non-decreasing along `order_by`. `df` is read twice, so it should be cheap or materialized.
    """
    return _running_aggregate(
        df,
        order_by,
        block_id,
        totals,
        by,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def running_maxima(
    df: DataFrame,
    order_by: Sequence[str],
    block_id: Column,
    maxima: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative maxima, ignoring nulls. Otherwise behaves like `running_totals`."""
    return _running_aggregate(df, order_by, block_id, maxima, by, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    order_by: Sequence[str],
    block_id: Column,
    values: Mapping[str, Column],
    by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*by, "_block"]
    prefix_cols = {name: f"_carried_{name}" for name in values}
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = Window.partitionBy(*block_keys).orderBy(*order_by)

    blocked_df = df.withColumn("_block", block_id)
    prefix_df = (
        blocked_df.groupBy(*block_keys)
        .agg(
            *[
                aggregate(value).alias(prefix_cols[name])
                for name, value in values.items()
            ]
        )
        .withColumns(
            {
                name: aggregate(col(name)).over(preceding_blocks)
                for name in prefix_cols.values()
            }
        )
    )
    local_df = blocked_df.withColumns(
        {name: aggregate(value).over(within_block) for name, value in values.items()}
    )
    combined = {name: combine(col(prefix_cols[name]), col(name)) for name in values}
    return (
        null_safe_join(local_df, prefix_df, block_keys)
        .withColumns(combined)
        .drop("_block", *prefix_cols.values())
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in ascending order. `order_by` must have no ties."""
    df = materialize(df)
    return running_totals(
        df, order_by, range_blocks(df, order_by).number, {output_col: lit(1)}
    )


def value_ranks(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null value per `by` group with its `rank`: 1 plus the count of rows with lower values."""
    value_counts = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    )
    block_id = range_blocks(value_counts, [*by, value_col]).number
    cumulative_counts = running_totals(
        value_counts, [value_col], block_id, {"reached": col("count")}, by
    )
    return cumulative_counts.select(
        *by, value_col, (col("reached") - col("count") + 1).alias("rank")
    )
