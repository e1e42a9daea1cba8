"""Estimation of each tool's systematic bias per metric, controlling for the mix of cells it simulates.

The model is value = cell baseline + tool bias, fitted by least squares with an L2 (ridge) penalty on the
biases. Given the biases, a cell's optimal baseline is a mean, so the baselines can be eliminated. For each metric
this leaves one linear equation per tool t, where n is the row count and c ranges over cells:

    bias[t] + sum over c of n[c,t] * (bias[t] - the row-weighted mean bias in c) = excess[t]

`excess` is the sum of the deviations of the tool's values from their cell means.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, zeroifnull

from runledger.functions.aggregates import row_count
from runledger.functions.text import is_non_empty
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import (
    materialize,
    release_materialized,
    replace_materialized,
)
from runledger.schema import CELL_METRIC

_TOLERANCE = 1e-8
_TOOL_KEYS = ("metric", "tool")


def tool_bias_fit(records: DataFrame) -> DataFrame:
    """Return one row per metric and tool, with its `records` and `cells` counts and its fitted `bias`.

    Uses the conjugate gradient method, which avoids building tool pairs or collecting a metric's data in one place.
    """
    valid_records = records.filter(is_non_empty("tool") & is_non_empty("metric"))
    totals = valid_records.groupBy(*CELL_METRIC, "tool").agg(
        row_count("n"), F.sum("value").alias("total")
    )
    weight = col("n") / _cell_sum(col("n"))
    cells = materialize(
        totals.withColumns(
            {"weight": weight, "excess": col("total") - weight * _cell_sum("total")}
        )
    )
    tools = materialize(
        cells.groupBy(*_TOOL_KEYS).agg(
            F.sum("n").alias("records"),
            row_count("cells"),
            F.sum("excess").alias("excess"),
            (1 + F.sum(col("n") * (1 - col("weight")))).alias("diagonal"),
        )
    )
    solution = _solve_conjugate_gradient(cells, tools)
    release_materialized(cells)
    return solution.select(*_TOOL_KEYS, "records", "cells", "bias")


def _cell_sum(column: Column | str) -> Column:
    return F.sum(column).over(Window.partitionBy(*CELL_METRIC))


def _solve_conjugate_gradient(cells: DataFrame, tools: DataFrame) -> DataFrame:
    """Solve all metrics at once with a Jacobi preconditioner. The residual norm bounds the error of each bias."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioned = residual / col("diagonal")

    def with_metric_sums(df: DataFrame, **terms: Column) -> DataFrame:
        sums = df.groupBy("metric").agg(
            *[F.sum(term).alias(name) for name, term in terms.items()]
        )
        return null_safe_join(df, sums, ["metric"])

    state = tools.withColumnRenamed("excess", "residual").withColumns(
        {"bias": lit(0.0), "direction": preconditioned}
    )
    # The penalty makes the system positive definite, so the residual converges geometrically.
    while (state.agg(sqrt(F.sum(residual * residual))).first()[0] or 0) > _TOLERANCE:
        cell_terms = (
            null_safe_join(cells, state.select(*_TOOL_KEYS, "direction"), _TOOL_KEYS)
            .withColumn(
                "pull", col("n") * (direction - _cell_sum(col("weight") * direction))
            )
            .groupBy(*_TOOL_KEYS)
            .agg(F.sum("pull").alias("pull"))
        )
        with_matvec = materialize(
            state.join(cell_terms, list(_TOOL_KEYS)).withColumn(
                "image", direction + col("pull")
            )
        )
        step_size = zeroifnull(try_divide("energy", "curvature"))
        updated = with_metric_sums(
            with_matvec, energy=residual * preconditioned, curvature=direction * matvec
        ).withColumns(
            {
                "bias": col("bias") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        next_state = with_metric_sums(
            updated, new_energy=residual * preconditioned
        ).withColumn(
            "direction",
            preconditioned + zeroifnull(try_divide("new_energy", "energy")) * direction,
        )
        state = replace_materialized(state, next_state.select(*state.columns))
        release_materialized(with_matvec)
    return state
