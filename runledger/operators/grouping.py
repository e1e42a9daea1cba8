"""Grouping for sort-based aggregations: collected lists, and min or max over strings or structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Equivalent to `df.groupBy(*keys).agg(*aggregates)`, but faster for keys with a common prefix, such as names.

    Sorting is fast when the first eight bytes of the sort key determine the order, so a hash of all keys is prepended.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )
