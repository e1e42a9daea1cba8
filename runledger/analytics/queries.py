"""Predefined analytics queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics import change_points, estimates, metrics, ppa, tools, yields
from runledger.store.tables import Source, resolve_tables


def metric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, range, mean, standard deviation and exact median per cell and metric."""
    return metrics.metric_summary(resolve_tables(spark, source).records)


def metric_histogram(
    spark: SparkSession, source: Source, width: float = 0.5
) -> DataFrame:
    """Build a histogram of each metric, with the cumulative share per bin."""
    return metrics.metric_histogram(resolve_tables(spark, source).records, width)


def metric_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily mean and trailing seven-day mean per cell and metric, by simulation date."""
    return metrics.metric_trend(resolve_tables(spark, source).records)


def outlier_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid results that are outliers for their cell and metric, with their provenance."""
    return metrics.outlier_trace(resolve_tables(spark, source).records)


def sigma_clipped_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and standard deviation per cell and metric after iterative three-sigma clipping."""
    return metrics.sigma_clipped_stats(resolve_tables(spark, source).records)


def metric_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations between each cell's metrics across runs."""
    return metrics.metric_correlation(resolve_tables(spark, source).records)


def cell_revision_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in each metric between successive design revisions."""
    return metrics.cell_revision_change(resolve_tables(spark, source).records)


def yield_by_cell(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yield and process capability for each cell and metric with a specification."""
    tables = resolve_tables(spark, source)
    return yields.yield_by_cell(tables.records, tables.spec_limits)


def yield_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yield by tool, tool version and metric, with subtotals and a grand total."""
    tables = resolve_tables(spark, source)
    return yields.yield_rollup(tables.records, tables.spec_limits)


def yield_excursion_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Trace unexpected yield loss to its run, tool version and code version."""
    tables = resolve_tables(spark, source)
    return yields.yield_excursion_trace(tables.records, tables.spec_limits)


def spec_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find simulated cells and metrics that lack usable spec limits for yield analysis."""
    tables = resolve_tables(spark, source)
    return yields.spec_coverage(tables.records, tables.spec_limits)


def cell_signoff(spark: SparkSession, source: Source) -> DataFrame:
    """Check each cell's latest results against all its specifications and report the failing run, if any."""
    tables = resolve_tables(spark, source)
    return yields.cell_signoff(tables.records, tables.spec_limits)


def ppa_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cell's power, performance and area, with its rank on each dimension."""
    return ppa.ppa_scorecard(resolve_tables(spark, source).records)


def ppa_pareto_front(spark: SparkSession, source: Source) -> DataFrame:
    """Return the Pareto-optimal cells by power, performance and area."""
    return ppa.ppa_pareto_front(resolve_tables(spark, source).records)


def stale_results(spark: SparkSession, source: Source) -> DataFrame:
    """Find cells that need re-simulation because all their results from a tool come from older releases."""
    return tools.stale_results(resolve_tables(spark, source).records)


def release_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the shift in results between consecutive tool releases on the same cells."""
    return tools.release_shift(resolve_tables(spark, source).records)


def cross_tool_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between tools that simulated the same cells."""
    return tools.cross_tool_agreement(resolve_tables(spark, source).records)


def tool_repeatability(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each tool's run-to-run variation for the same cell and release."""
    return tools.tool_repeatability(resolve_tables(spark, source).records)


def approx_metric_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail quantiles per metric and tool, for setting spec limits."""
    return estimates.approx_metric_quantiles(resolve_tables(spark, source).records)


def approx_runs_over_time(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily and cumulative distinct run and cell counts."""
    tables = resolve_tables(spark, source)
    return estimates.approx_runs_over_time(tables.records, tables.history)


def approx_heavy_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy-hitter cells by message volume, using bounded memory."""
    return estimates.approx_heavy_cells(resolve_tables(spark, source).messages_to_parse)


def audit_sample(
    spark: SparkSession, source: Source, draws: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample per tool release, for verification by re-simulation."""
    return estimates.audit_sample(resolve_tables(spark, source).records, draws, seed)


def metric_change_points(
    spark: SparkSession, source: Source, min_rows: int = change_points.MIN_ROWS
) -> DataFrame:
    """Detect the strongest change point per cell and metric, with its run, tool and code version."""
    return change_points.change_points(resolve_tables(spark, source).records, min_rows)
