"""Pareto front over three cost dimensions, computed without an all-pairs comparison or collecting the front."""

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, sequence

from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import range_blocks
from runledger.plans.scratch import materialize

COST_COLUMNS = ["x", "y", "z"]
_GRID_KEYS = ["x_block", "y_block"]


def pareto_front(points: DataFrame, points_per_block: int = 100_000) -> DataFrame:
    """Return the distinct non-dominated points (`x`, `y`, `z`), minimizing all three costs.

    Each task first drops locally dominated points. The rest are assigned to a grid of x and y blocks. A point can
    only be dominated by one in the same x block, the same y block, or a lower block on both axes. Two per-block
    sweeps handle the first two cases, and one minimum z per grid cell handles the third.
    """
    points = points.select(*COST_COLUMNS)
    points = materialize(points.mapInPandas(_sweep_batches, points.schema).distinct())
    x_blocks = range_blocks(points, ["x", "y", "z"], points_per_block)
    y_blocks = range_blocks(points, ["y", "x", "z"], points_per_block)
    grid_points = points.withColumns(
        {"x_block": x_blocks.number, "y_block": y_blocks.number}
    )

    best_z = col("best_z")
    front = null_safe_join(
        grid_points, _best_in_lower_cells(grid_points, y_blocks.count), _GRID_KEYS
    )
    front = front.where(best_z.isNull() | (col("z") < best_z)).drop("best_z")
    for block_col in _GRID_KEYS:
        front = front.groupBy(block_col).applyInPandas(_sweep, front.schema)
    return front.select(*COST_COLUMNS)


def _best_in_lower_cells(grid_points: DataFrame, num_y_blocks: int) -> DataFrame:
    """Return `best_z` for each non-empty grid cell: the minimum z over cells with both a lower x and y block."""
    cells = grid_points.groupBy(*_GRID_KEYS).agg(F.min("z").alias("z"))
    y_window = Window.partitionBy("x_block").orderBy("y_block")
    covered_y_blocks = sequence(
        col("y_block") + 1, lead("y_block", 1, num_y_blocks).over(y_window)
    )
    running_minima = cells.select(
        "x_block",
        F.min("z").over(y_window).alias("z"),
        covered_y_blocks.alias("covered"),
    )
    lower_x_window = (
        Window.partitionBy("y_block")
        .orderBy("x_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        running_minima.select("x_block", explode("covered").alias("y_block"), "z")
        .unionByName(cells.drop("z"), allowMissingColumns=True)
        .withColumn("best_z", F.min("z").over(lower_x_window))
        .where(col("z").isNull())
        .drop("z")
    )


def _sweep_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return map(_sweep, batches)


def _sweep(points: pd.DataFrame) -> pd.DataFrame:
    """Compute the Pareto front of an in-memory set by sweeping along x and maintaining the 2D front of (y, z)."""
    points = points.sort_values(COST_COLUMNS)
    front_y, front_z, pareto_indices = [], [], []
    for index, (y, z) in enumerate(zip(points["y"].tolist(), points["z"].tolist())):
        start = end = bisect.bisect_right(front_y, y)
        if start and front_z[start - 1] <= z:
            continue
        while end < len(front_z) and front_z[end] >= z:
            end += 1
        front_y[start:end], front_z[start:end] = [y], [z]
        pareto_indices.append(index)
    return points.iloc[pareto_indices]
