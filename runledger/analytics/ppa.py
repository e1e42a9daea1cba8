"""Power, performance and area (PPA) per cell. Lower is better for power and area, higher for performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runledger.functions.aggregates import sums
from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import value_ranks
from runledger.operators.pareto import COST_COLUMNS, pareto_front
from runledger.operators.quantiles import order_statistics, percentile_rank
from runledger.plans.scratch import materialize

# Maps each PPA dimension to its metric name.
PPA_METRICS = {
    "power": "heater_power_mw",
    "performance": "cutoff_ghz",
    "area": "footprint_kum2",
}


def filter_ppa_records(records: DataFrame) -> DataFrame:
    return records.filter(col("metric").isin(*PPA_METRICS.values()))


def pivot_ppa_metrics(column: str, suffix: str = "") -> list[Column]:
    """Build aggregate expressions that pivot a cell's per-metric rows into one column per PPA dimension."""
    return [
        F.max(when(col("metric") == PPA_METRICS[name], col(column))).alias(
            name + suffix
        )
        for name in PPA_METRICS
    ]


def _compute_ppa_medians(records: DataFrame) -> DataFrame:
    return order_statistics(
        filter_ppa_records(records),
        ["cell_name", "metric"],
        "value",
        {"figure": percentile_rank(50)},
    )


def ppa_scorecard(records: DataFrame) -> DataFrame:
    """Compute each cell's median power, performance and area, and rank all cells on each dimension."""
    median = col("figure")
    cost = when(col("metric") == PPA_METRICS["performance"], -median).otherwise(median)
    medians = materialize(_compute_ppa_medians(records)).withColumn("cost", cost)
    ranked = null_safe_join(
        medians, value_ranks(medians, "cost", ["metric"]), ["metric", "cost"]
    )
    return ranked.groupBy("cell_name").agg(
        *sums("records"),
        *pivot_ppa_metrics("figure"),
        *pivot_ppa_metrics("rank", "_rank")
    )


def ppa_pareto_front(records: DataFrame) -> DataFrame:
    """Return the Pareto-optimal cells by median power, performance and area."""
    cells = materialize(
        _compute_ppa_medians(records)
        .groupBy("cell_name")
        .agg(*pivot_ppa_metrics("figure"))
        .dropna()
    )
    costs = cells.withColumns(
        dict(zip(COST_COLUMNS, [col("power"), col("area"), -col("performance")]))
    )
    return null_safe_join(costs, pareto_front(costs), COST_COLUMNS, "semi").select(
        "cell_name", *PPA_METRICS
    )
