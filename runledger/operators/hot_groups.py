"""Skew handling: detect groups that are too large for one task and process them separately.

Group sizes are estimated from a small sample to avoid a full shuffle. The sample only selects the strategy: every
row is processed, and results do not depend on the sample.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize
from runledger.plans.sizes import broadcast_if_small, is_broadcast_by_spark

# Maximum number of values a task may collect for one group (under a megabyte).
HOT_GROUP_THRESHOLD = 100_000
_SAMPLES_AT_THRESHOLD = 100
_MAX_SALTED_KEYS = 1000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Transform,
    hot: Transform,
    group_limit: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Apply `small` to rows in small groups and `hot` to all other rows, then union the results.

    Both transforms must produce the same result. `small` may collect a group in memory; `hot` must not.
    """
    hot_keys = materialize(find_hot_keys(df, keys, group_limit).select(*keys))
    if hot_keys.isEmpty():
        return small(df)
    hot_keys = broadcast_if_small(hot_keys)
    return small(null_safe_join(df, hot_keys, keys, "anti")).unionByName(
        hot(null_safe_join(df, hot_keys, keys, "semi"))
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a salted `null_safe_join` on unaggregated rows that have a `msg_offset` and may contain many duplicates.

    Adaptive query execution detects skew by compressed size, so it misses skew caused by identical rows. If
    `lookup_df` is too large to broadcast, rows with the hottest keys are therefore salted by offset, and the matching
    rows of `lookup_df` are replicated for each salt value. Any other key has less than 0.1% of the rows. Pass `probe`
    to detect hot keys from a DataFrame that is cheaper to read than `df`.
    """
    if is_broadcast_by_spark(lookup_df):
        return null_safe_join(df, lookup_df, keys, how)
    hot_keys = find_hot_keys(
        df if probe is None else probe, keys, HOT_GROUP_THRESHOLD
    ).orderBy(desc("_size"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_hot_key = least(
        ceil(10 * col("_size") / HOT_GROUP_THRESHOLD), lit(4 * num_partitions)
    ).alias("_lanes")
    salted_keys = broadcast(
        materialize(hot_keys.limit(_MAX_SALTED_KEYS).select(*keys, salts_per_hot_key))
    )

    num_salts = coalesce("_lanes", lit(1))
    salted_df = null_safe_join(df, salted_keys, keys, "left").withColumn(
        "_lane", pmod(xxhash64("msg_offset"), num_salts) + 1
    )
    replicated_df = null_safe_join(lookup_df, salted_keys, keys, "left").withColumn(
        "_lane", explode(sequence(lit(1), num_salts))
    )
    return null_safe_join(
        salted_df.drop("_lanes"), replicated_df.drop("_lanes"), [*keys, "_lane"], how
    ).drop("_lane")


def uniform_salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_salts: int
) -> DataFrame:
    """Streaming variant of `salted_lookup`. A stream cannot be sampled for hot keys, so all keys are salted equally."""
    if is_broadcast_by_spark(lookup_df):
        return null_safe_join(df, lookup_df, keys)
    salted_df = df.withColumn("_lane", pmod(F.hash("msg_offset"), lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_lane"]).drop("_lane")


def find_hot_keys(df: DataFrame, keys: Sequence[str], group_limit: int) -> DataFrame:
    """Return the keys whose estimated `_size` exceeds half of `group_limit`.

    A group of twice the limit is missed with probability 1e-35.
    """
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / group_limit)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("_size"))
    )
    return sizes.filter(col("_size") > group_limit / 2)
