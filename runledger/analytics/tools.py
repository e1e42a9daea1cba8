"""Comparisons between tools, and between releases of a tool, on the cells they have in common."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    first,
    lead,
    regexp_extract,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
)

from runledger.functions.aggregates import row_count, sums
from runledger.functions.text import is_non_empty
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize
from runledger.plans.sizes import broadcast_if_small

_RELEASE_KEYS = ("tool", "tool_version")
_RELEASE_VERSION_PATTERN = r"\A([0-9]{1,9})\.([0-9]{1,9})\z"


def rank_releases(df: DataFrame) -> DataFrame:
    """Rank each tool's major.minor releases (7.9 < 7.10), adding previous version, latest version and releases behind."""
    version_parts = [
        regexp_extract("tool_version", _RELEASE_VERSION_PATTERN, group).cast("int")
        for group in (1, 2)
    ]
    newest_first = Window.partitionBy("tool").orderBy(
        *[part.desc() for part in version_parts], desc("tool_version")
    )
    releases = materialize(df.select(*_RELEASE_KEYS).distinct())
    return releases.filter(
        is_non_empty("tool") & col("tool_version").rlike(_RELEASE_VERSION_PATTERN)
    ).withColumns(
        {
            "previous_version": lead("tool_version").over(newest_first),
            "tool_release": first("tool_version").over(newest_first),
            "releases_behind": (row_number().over(newest_first) - 1).cast("bigint"),
        }
    )


def stale_results(records: DataFrame) -> DataFrame:
    """Find cells whose results from a tool all come from releases older than its latest."""
    releases = broadcast_if_small(rank_releases(records))
    stale_cells = (
        null_safe_join(records, releases, _RELEASE_KEYS)
        .groupBy("cell_name", "tool")
        .agg(F.min("releases_behind").alias("releases_behind"), row_count())
        .filter(col("releases_behind") > 0)
    )
    with_versions = null_safe_join(
        stale_cells,
        releases.withColumnRenamed("tool_version", "cell_release"),
        ["tool", "releases_behind"],
    )
    return with_versions.select(
        "cell_name",
        "tool",
        "cell_release",
        "tool_release",
        "releases_behind",
        "records",
    )


def release_shift(records: DataFrame, min_cells: int = 2) -> DataFrame:
    """Compute each metric's mean shift between consecutive releases, over cells simulated with both."""
    metric_records = records.filter(is_non_empty("metric"))
    means = metric_records.groupBy(*_RELEASE_KEYS, "metric", "cell_name").agg(
        avg("value").alias("mean")
    )
    # The window frame holds the cell's mean for the previous release, or is empty if that release did not simulate it.
    previous_release_window = (
        Window.partitionBy("cell_name", "tool", "metric")
        .orderBy("releases_behind")
        .rangeBetween(1, 1)
    )
    return (
        null_safe_join(
            means, broadcast_if_small(rank_releases(metric_records)), _RELEASE_KEYS
        )
        .withColumn(
            "difference", col("mean") - F.max("mean").over(previous_release_window)
        )
        .groupBy(*_RELEASE_KEYS, "metric", "previous_version")
        .agg(
            count("difference").alias("cells"),
            avg("difference").alias("mean_shift"),
            try_divide(stddev_samp("difference"), sqrt(count("difference"))).alias(
                "standard_error"
            ),
        )
        .filter(col("cells") >= min_cells)
    )


def cross_tool_agreement(records: DataFrame) -> DataFrame:
    """Compare means for each metric and tool pair, over the cells that both tools simulated.

    The self-join never uses raw records: each cell and metric is first aggregated to one mean per tool.
    """
    valid_records = records.filter(is_non_empty("tool") & is_non_empty("metric"))
    means = valid_records.groupBy("metric", "cell_name", "tool").agg(avg("value"))
    pairs = null_safe_join(
        means.toDF("metric", "cell_name", "tool_a", "a"),
        means.toDF("metric", "cell_name", "tool_b", "b"),
        ["cell_name", "metric"],
    )
    difference = col("a") - col("b")
    return (
        pairs.filter(col("tool_a") < col("tool_b"))
        .groupBy("metric", "tool_a", "tool_b")
        .agg(
            row_count("cells"),
            avg(difference).alias("mean_difference"),
            sqrt(avg(difference * difference)).alias("rms_difference"),
            F.max(F.abs(difference)).alias("max_difference"),
        )
    )


def tool_repeatability(records: DataFrame) -> DataFrame:
    """Measure run-to-run variation per tool and metric, for the same cell and release.

    A `setup` is a cell and release with at least two runs. `run_stddev` is the pooled standard deviation of their run
    means: the smallest difference distinguishable from noise when comparing individual runs.
    """
    setups = (
        records.filter(is_non_empty("tool") & is_non_empty("metric"))
        .groupBy("cell_name", "metric", *_RELEASE_KEYS, "run_id")
        .agg(avg("value").alias("mean"))
        .groupBy("cell_name", "metric", *_RELEASE_KEYS)
        .agg(row_count("runs"), var_samp("mean").alias("variance"))
        .filter(col("runs") > 1)
    )
    pooled_stddev = sqrt(
        F.sum((col("runs") - 1) * col("variance")) / F.sum(col("runs") - 1)
    )
    return setups.groupBy("tool", "metric").agg(
        row_count("setups"), *sums("runs"), pooled_stddev.alias("run_stddev")
    )
