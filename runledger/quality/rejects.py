"""Rejection reasons, and reject rates by tool release and code version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count_distinct,
    explode,
    lit,
    nullif,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
)

from runledger.functions.aggregates import row_count, sums
from runledger.operators.positions import count_positions
from runledger.plans.scratch import materialize
from runledger.schema import POSITION

_RELEASE_KEYS = ("tool", "tool_version")


def dead_letter_reasons(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters, distinct messages and runs by day and reason. Out-of-range errors share one reason."""

    def normalize_error(error: Column) -> Column:
        is_range_error = error.startswith("value ") & error.endswith(
            " out of expected range"
        )
        return when(is_range_error, "value out of range").otherwise(error)

    reasons = array_distinct(
        transform(array_remove(split("error", ", "), ""), normalize_error)
    )
    return (
        dead_letters.withColumn("reason", explode(reasons))
        .groupBy(substring("failed_at", 1, 10).alias("failed_day"), "reason")
        .agg(
            row_count("letters"),
            count_distinct(*POSITION).alias("messages"),
            count_distinct(nullif("original_record.run_id", lit(""))).alias("runs"),
        )
    )


def reject_rate_by_release(records: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Compute the reject rate over distinct messages for each tool version, alongside the tool's overall rate."""
    message_count = col("accepted") + col("rejected")
    tool_window = Window.partitionBy("tool")
    tool_rate = F.sum("rejected").over(tool_window) / F.sum(message_count).over(
        tool_window
    )
    return _reject_rates(records, dead_letters, _RELEASE_KEYS).withColumn(
        "tool_reject_rate", tool_rate
    )


def reject_rate_by_code_version(
    records: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Compute the reject rate over distinct messages for each non-null `git_sha`.

    `z_score` is the number of standard errors above the baseline rate of all messages with a `git_sha`.
    """
    rates = materialize(
        _reject_rates(records, dead_letters, ["git_sha"]).filter(
            col("git_sha").isNotNull()
        )
    )
    message_count = col("accepted") + col("rejected")
    baseline = col("usual_rate")
    z_score = try_divide(
        col("reject_rate") - baseline, sqrt(baseline * (1 - baseline) / message_count)
    )
    overall_rate = rates.agg(F.sum("rejected") / F.sum(message_count)).scalar()
    return (
        rates.withColumn("usual_rate", overall_rate)
        .withColumn("z_score", z_score)
        .drop("usual_rate")
    )


def _reject_rates(
    records: DataFrame, dead_letters: DataFrame, keys: Sequence[str]
) -> DataFrame:
    rejected = dead_letters.select("original_record.*", *POSITION)
    return (
        count_positions(records, keys, "accepted")
        .unionByName(
            count_positions(rejected, keys, "rejected"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*sums("accepted", "rejected"))
        .withColumn(
            "reject_rate", col("rejected") / (col("accepted") + col("rejected"))
        )
    )
