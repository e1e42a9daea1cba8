"""Null-safe joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with `lookup_df` on `keys`, treating null keys as equal.

    `how` is inner, left, semi or anti. No join hint is added: Spark broadcasts `lookup_df` if it is small enough.
    Otherwise, adaptive query execution splits skewed partitions across tasks. This requires that the join share its
    shuffles with no other operator. That holds here even next to a groupBy on the same keys, because null-safe
    join keys hash differently from plain ones.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
