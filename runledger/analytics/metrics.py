"""Result statistics per cell and metric."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count_distinct,
    covar_pop,
    floor,
    lag,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    stddev_pop,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from runledger.functions.aggregates import row_count, stable_mean, value_range
from runledger.functions.text import is_non_empty
from runledger.functions.times import utc_date
from runledger.ingest.parsing import with_event_time
from runledger.operators.clipping import sigma_clip
from runledger.operators.grouping import aggregate_by
from runledger.operators.hot_groups import (
    HOT_GROUP_THRESHOLD,
    apply_by_group_size,
    salted_lookup,
)
from runledger.operators.joins import null_safe_join
from runledger.operators.quantiles import (
    distributed_medians,
    median_absolute_deviations,
    sorted_array_median,
)
from runledger.plans.scratch import materialize
from runledger.schema import CELL_METRIC, STORAGE_SORT_KEYS

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745

_REVISION_SUFFIX_PATTERN = r"_v([0-9]{1,9})\z"


def metric_summary(
    records: DataFrame, group_limit: int = HOT_GROUP_THRESHOLD
) -> DataFrame:
    """Compute record and run counts, range, mean, standard deviation and exact median per cell and metric."""
    value_aggs = [
        *value_range(),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
    ]

    def summarize_small_groups(small_groups: DataFrame) -> DataFrame:
        run_count = size(collect_set("run_id")).cast("bigint").alias("runs")
        sorted_values = sort_array(collect_list("value")).alias("values")
        summary = aggregate_by(
            small_groups,
            CELL_METRIC,
            row_count(),
            run_count,
            *value_aggs,
            sorted_values
        )
        return summary.withColumn("median_value", sorted_array_median("values")).drop(
            "values"
        )

    def summarize_hot_groups(hot_groups: DataFrame) -> DataFrame:
        hot_groups = materialize(hot_groups.select(*CELL_METRIC, "run_id", "value"))
        summary = hot_groups.groupBy(*CELL_METRIC).agg(
            row_count(), count_distinct("run_id").alias("runs"), *value_aggs
        )
        medians = distributed_medians(
            hot_groups, CELL_METRIC, "value", group_limit
        ).drop("records")
        return null_safe_join(summary, medians, CELL_METRIC).withColumnRenamed(
            "median", "median_value"
        )

    return apply_by_group_size(
        records, CELL_METRIC, summarize_small_groups, summarize_hot_groups, group_limit
    )


def metric_histogram(records: DataFrame, width: float) -> DataFrame:
    """Count records per metric and bin, with the cumulative share up to each bin's upper edge."""
    if width <= 0:
        raise ValueError("the bin width must be positive")
    metric_window = Window.partitionBy("metric")
    cumulative_share = F.sum("records").over(
        metric_window.orderBy("bin_start")
    ) / F.sum("records").over(metric_window)
    bins = records.groupBy(
        "metric", (floor(col("value") / width) * float(width)).alias("bin_start")
    )
    return bins.agg(row_count()).withColumn("cumulative_share", cumulative_share)


def metric_trend(records: DataFrame) -> DataFrame:
    """Compute the daily mean and trailing seven-day mean per cell and metric, by simulation date."""
    trailing_week = (
        Window.partitionBy(*CELL_METRIC)
        .orderBy(unix_date("event_day"))
        .rangeBetween(-6, 0)
    )
    return (
        with_event_time(records)
        .groupBy(*CELL_METRIC, utc_date(col("event_time")).alias("event_day"))
        .agg(row_count(), F.sum("value").alias("sum_value"))
        .withColumn("day_mean", col("sum_value") / col("records"))
        .withColumn("week_records", F.sum("records").over(trailing_week))
        .withColumn(
            "week_mean", F.sum("sum_value").over(trailing_week) / col("week_records")
        )
        .drop("sum_value")
    )


def with_peer_scores(records: DataFrame, min_peers: int = 10) -> DataFrame:
    """Add `group_median` and `score`, the modified z-score based on the median absolute deviation (MAD).

    Peers are records with the same cell and metric. The score is null if the metric is missing, the group has
    fewer than `min_peers` records, or its MAD is zero.
    """
    peer_stats = median_absolute_deviations(
        records.filter(is_non_empty("metric")), CELL_METRIC, "value"
    )
    peer_stats = materialize(
        peer_stats.filter((col("records") >= min_peers) & (col("deviation") > 0))
    )
    score = _MAD_SCALE_FACTOR * (col("value") - col("median")) / col("deviation")
    joined = salted_lookup(records, peer_stats, CELL_METRIC, "left")
    return joined.select(
        *records.columns, col("median").alias("group_median"), score.alias("score")
    )


def outlier_trace(records: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return valid results whose absolute modified z-score exceeds `threshold`, with their provenance."""
    projected = records.select(
        *STORAGE_SORT_KEYS,
        *CELL_METRIC,
        "value",
        "run_id",
        "tool",
        "tool_version",
        "git_sha"
    )
    return with_peer_scores(projected).filter(F.abs("score") > threshold)


def sigma_clipped_stats(
    records: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    group_limit: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute a baseline mean and standard deviation per cell and metric after sigma clipping outliers."""
    clipped = sigma_clip(records, CELL_METRIC, "value", sigmas, max_passes, group_limit)
    renames = {
        "kept": "kept_records",
        "passes": "rounds",
        "mean": "clipped_mean",
        "stddev": "clipped_stddev",
    }
    return clipped.withColumnsRenamed(renames)


def metric_correlation(records: DataFrame, min_runs: int = 10) -> DataFrame:
    """Compute the Pearson correlation of each metric pair per cell, over the runs that measured both.

    The self-join never uses raw records. Each run is first aggregated to one mean per metric, and metrics with
    fewer than `min_runs` runs for the cell are dropped, leaving only a few metrics to pair per run.
    """
    means = (
        records.filter(is_non_empty("metric"))
        .groupBy(*CELL_METRIC, "run_id")
        .agg(stable_mean("value").alias("mean"))
    )
    means = materialize(means)
    eligible_metrics = (
        means.groupBy(*CELL_METRIC)
        .count()
        .filter(col("count") >= min_runs)
        .drop("count")
    )
    means = null_safe_join(means, materialize(eligible_metrics), CELL_METRIC, "semi")

    pairs = null_safe_join(
        means.toDF("cell_name", "metric_a", "run_id", "a"),
        means.toDF("cell_name", "metric_b", "run_id", "b"),
        ["cell_name", "run_id"],
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        pairs.filter(col("metric_a") < col("metric_b"))
        .groupBy("cell_name", "metric_a", "metric_b")
        .agg(row_count("runs"), when(both_vary, correlation).alias("correlation"))
        .filter(col("runs") >= min_runs)
    )


def cell_revision_change(records: DataFrame) -> DataFrame:
    """Compute the change in each metric's mean between successive design revisions (cell names like `ring_v3`)."""
    design = regexp_replace("cell_name", _REVISION_SUFFIX_PATTERN, "").alias("design")
    revision = (
        regexp_extract("cell_name", _REVISION_SUFFIX_PATTERN, 1)
        .cast("bigint")
        .alias("revision")
    )
    revision_window = Window.partitionBy("design", "metric").orderBy("revision")
    return (
        records.filter(
            is_non_empty("metric") & col("cell_name").rlike(_REVISION_SUFFIX_PATTERN)
        )
        .groupBy(*CELL_METRIC)
        .agg(row_count(), F.sum("value").alias("sum_value"))
        .groupBy(design, "metric", revision)
        .agg(
            F.sum("records").alias("records"),
            (F.sum("sum_value") / F.sum("records")).alias("mean_value"),
        )
        .withColumn("previous_revision", lag("revision").over(revision_window))
        .withColumn(
            "mean_change", col("mean_value") - lag("mean_value").over(revision_window)
        )
    )
