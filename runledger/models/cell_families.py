"""Clustering of cells by power, performance and area (PPA)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from runledger.analytics.ppa import PPA_METRICS, filter_ppa_records, pivot_ppa_metrics
from runledger.functions.aggregates import stable_mean
from runledger.operators.kmeans import cluster_points
from runledger.plans.scratch import materialize
from runledger.schema import CELL_METRIC


def cell_clusters(records: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Cluster the cells that have all three PPA metrics on the z-scores of their mean values."""
    means = (
        filter_ppa_records(records)
        .groupBy(*CELL_METRIC)
        .agg(stable_mean("value").alias("mean"))
    )
    cells = materialize(
        means.groupBy("cell_name").agg(*pivot_ppa_metrics("mean")).dropna()
    )
    stats = cells.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in PPA_METRICS
        ]
    )
    z_scores = {
        f"{name}_z": (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(PPA_METRICS, stats.first())
    }
    return cluster_points(
        cells.withColumns(z_scores).drop(*PPA_METRICS),
        "cell_name",
        list(z_scores),
        clusters,
        seed,
    )
