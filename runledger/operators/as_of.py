"""An as-of join with unbounded lookback and no limit on the number of rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import range_blocks, running_maxima
from runledger.plans.scratch import materialize


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    time_col: str,
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `match`, the time and value of the latest event with the same `by` keys at or before each row, or null.

    Ties on time resolve to the smallest value. The distinct times from both sides are unioned into one timeline,
    and the latest event is forward-filled along it block by block. `df` is read twice.
    """
    join_keys = [*by, time_col]
    lookup_times = df.select(*join_keys, lit(True).alias("is_asked"))
    timeline = materialize(
        events.select(*join_keys, value_col)
        .unionByName(lookup_times, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min(value_col).alias(value_col), bool_or("is_asked").alias("is_asked"))
    ).filter(col(time_col).isNotNull())
    event = when(col(value_col).isNotNull(), struct(time_col, value_col))
    filled = running_maxima(
        timeline,
        [time_col],
        range_blocks(timeline, join_keys).number,
        {"match": event},
        by,
    )
    return null_safe_join(
        df, filled.filter("is_asked").select(*join_keys, "match"), join_keys, "left"
    )
