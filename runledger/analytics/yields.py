"""Yield analysis: the fraction of results within the spec limits for their cell and metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    least,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from runledger.functions.aggregates import row_count, sums, value_range, version_range
from runledger.operators.grouping import aggregate_by
from runledger.operators.hot_groups import salted_lookup
from runledger.plans.scratch import materialize
from runledger.schema import CELL_METRIC, STORAGE_SORT_KEYS

_SPEC_COLUMNS = (*CELL_METRIC, "lower_limit", "upper_limit")


def is_below_lower_limit() -> Column:
    """Check whether the value is below the lower limit. Limits are inclusive, and a null limit is unbounded."""
    return coalesce(col("value") < col("lower_limit"), lit(False))


def is_above_upper_limit() -> Column:
    return coalesce(col("value") > col("upper_limit"), lit(False))


def is_out_of_spec() -> Column:
    return is_below_lower_limit() | is_above_upper_limit()


def _test_counts() -> list[Column]:
    return [row_count("tested"), count_if(~is_out_of_spec()).alias("passed")]


def _yield_rate() -> Column:
    return try_divide("passed", "tested").alias("yield_rate")


def yield_by_cell(records: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Compute yield and process capability (`cpk`) for every specification, including those never simulated."""
    stddev = when(F.min("value") < F.max("value"), stddev_samp("value"))
    stats = (
        salted_lookup(records, spec_limits, CELL_METRIC)
        .groupBy(*CELL_METRIC)
        .agg(*_test_counts(), avg("value").alias("mean"), stddev.alias("spread"))
    )
    margin = least(col("upper_limit") - col("mean"), col("mean") - col("lower_limit"))
    return (
        spec_limits.join(stats, list(CELL_METRIC), "left")
        .fillna(0, ["tested", "passed"])
        .select(
            *CELL_METRIC,
            "tested",
            "passed",
            _yield_rate(),
            try_divide(margin, 3 * col("spread")).alias("cpk"),
        )
    )


def yield_rollup(records: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Roll up yield by tool, tool version and metric. `depth` is the number of columns a row is grouped by."""
    rollup_cols = ("tool", "tool_version", "metric")
    return (
        salted_lookup(records, spec_limits, CELL_METRIC)
        .groupBy(*rollup_cols)
        .agg(*_test_counts())
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            *sums("tested", "passed"),
        )
        .filter(col("tested") > 0)
        .select("depth", *rollup_cols, "tested", "passed", _yield_rate())
    )


def yield_excursion_trace(
    records: DataFrame, spec_limits: DataFrame, min_failed: int = 3, min_z: float = 3.0
) -> DataFrame:
    """Find runs that fail significantly above their cells' baseline rates, with tool release and code version."""
    with_limits = salted_lookup(records, spec_limits, CELL_METRIC)
    failure_rates = with_limits.groupBy(*_SPEC_COLUMNS).agg(
        avg(is_out_of_spec().cast("int")).alias("p")
    )
    p_fail = col("p")
    z_score = try_divide(
        count_if(is_out_of_spec()) - F.sum(p_fail), sqrt(F.sum(p_fail * (1 - p_fail)))
    )
    return (
        salted_lookup(records, materialize(failure_rates), CELL_METRIC)
        .groupBy("run_id", "tool", "tool_version", "git_sha")
        .agg(
            row_count("tested"),
            count_if(is_out_of_spec()).alias("failed"),
            F.sum(p_fail).alias("expected_failed"),
            z_score.alias("z_score"),
            *version_range(is_out_of_spec()),
        )
        .filter((col("failed") >= min_failed) & (col("z_score") > min_z))
    )


def spec_coverage(records: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Find simulated cells and metrics without usable spec limits, along with their observed value range.

    `gap` gives the reason: no specification, no limits, or swapped limits.
    """
    lower = col("lower_limit")
    upper = col("upper_limit")
    gap = (
        when(col("is_specified").isNull(), "no specification")
        .when(lower.isNull() & upper.isNull(), "no limits")
        .when(lower > upper, "swapped limits")
    )
    stats = records.groupBy(*CELL_METRIC).agg(row_count(), *value_range())
    with_limits = stats.join(
        spec_limits.withColumn("is_specified", lit(True)), list(CELL_METRIC), "left"
    )
    return with_limits.filter(gap.isNotNull()).select(
        *CELL_METRIC, gap.alias("gap"), "records", "min_value", "max_value"
    )


def cell_signoff(records: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Check whether the latest stored result for each of a cell's specifications is within limits.

    `status` is fail if any is out of spec, otherwise incomplete if any was never simulated, otherwise pass.
    `failing_metric` and `failing_run_id` identify the most recent failure.
    """
    latest = aggregate_by(
        records,
        CELL_METRIC,
        F.max(struct(*STORAGE_SORT_KEYS, "value", "run_id")).alias("latest"),
    )
    failure = when(is_out_of_spec(), col("latest").withField("metric", col("metric")))
    status = when(col("failing") > 0, "fail").when(
        col("simulated") < col("specified"), "incomplete"
    )
    return (
        spec_limits.join(latest, list(CELL_METRIC), "left")
        .withColumn("value", col("latest.value"))
        .groupBy("cell_name")
        .agg(
            row_count("specified"),
            count("value").alias("simulated"),
            count_if(is_out_of_spec()).alias("failing"),
            F.max(failure)["metric"].alias("failing_metric"),
            F.max(failure)["run_id"].alias("failing_run_id"),
        )
        .withColumn("status", status.otherwise("pass"))
    )
