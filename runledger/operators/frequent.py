"""Single-pass, fixed-memory detection of frequent values using Spark's mergeable frequent-items sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# The error of a sketch that tracks n values is at most _ERROR_FACTOR * total / n.
_ERROR_FACTOR = 3.5

# Per-task sketches are first merged into this many groups so that no single task has to read them all.
_MERGE_GROUPS = 512


def frequent_values(
    df: DataFrame, value_col: str, share: float, error: float
) -> DataFrame:
    """Return the non-null values that make up at least `share` of `value_col`, with `estimate` and `total` counts.

    Estimates never undercount, and overcount by at most `error` times the total, so values with a frequency as low
    as `share` minus `error` may also be returned. The total is exact.
    """
    if not 0 < 2 * error <= share:
        raise ValueError("error must be positive and at most half of share")
    max_results = math.ceil(1 / (share - error))
    max_items_tracked = lit(max(max_results, math.ceil(_ERROR_FACTOR / error)))
    sketch = call_function(
        "approx_top_k_accumulate", col(value_col), max_items_tracked
    ).alias("sketch")
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    ).alias("sketch")
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch, count("*").alias("total"))
        .groupBy(lit(True))
        .agg(merged_sketch, F.sum("total").alias("total"))
        .select(inline(top_items), "total")
        .toDF(value_col, "estimate", "total")
        .filter(col("estimate") / col("total") >= share)
    )
