"""Single-source shortest path distances in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from runledger.operators.joins import null_safe_join
from runledger.plans.literals import literal_dataframe
from runledger.plans.scratch import (
    materialize,
    release_materialized,
    replace_materialized,
)
from runledger.schema import LONG, TEXT, columns

_SHORTCUTS_PER_LINK = 1024
_DISTANCE_SCHEMA = columns(node=TEXT, distance=LONG)


def shortest_distances(edges: DataFrame, start_node: str) -> DataFrame:
    """Given edges (`source`, `target`), return each `node` reachable from `start_node` with its shortest `distance`.

    Code histories are deep, which is the worst case for one join per level. This breadth-first search therefore
    advances `stride` levels per iteration using `paths`, all shortest paths of up to `stride` edges. The stride
    doubles as long as the row count of the required self-join stays within a fixed multiple of the edge count,
    which holds for chains but not for high-degree nodes.
    """
    paths = materialize(
        edges.select("source", "target", lit(1).alias("length")).dropna().distinct()
    )
    stride = 1
    max_join_rows = _SHORTCUTS_PER_LINK * paths.count()
    can_double = True
    visited = literal_dataframe(
        edges.sparkSession, [{"node": start_node, "distance": 0}], _DISTANCE_SCHEMA
    )
    depth = 0
    while not (frontier := visited.filter(col("distance") == depth)).isEmpty():
        outgoing_paths = null_safe_join(
            paths, frontier.select(col("node").alias("source")), ["source"], "semi"
        )
        discovered = outgoing_paths.select(
            col("target").alias("node"), (col("length") + depth).alias("distance")
        )
        visited = replace_materialized(
            visited,
            visited.union(discovered)
            .groupBy("node")
            .agg(F.min("distance").alias("distance")),
        )
        depth += stride

        longest_paths = (
            paths.filter(col("length") == stride)
            .select("source", "target")
            .toDF("origin", "source")
        )
        fan_out = null_safe_join(
            longest_paths, paths.groupBy("source").count(), ["source"]
        )
        can_double = (
            can_double
            and 0 < (fan_out.agg(F.sum("count")).first()[0] or 0) <= max_join_rows
        )
        if can_double:
            extended_paths = paths.union(
                null_safe_join(longest_paths, paths, ["source"]).select(
                    "origin", "target", col("length") + stride
                )
            )
            paths = replace_materialized(
                paths,
                extended_paths.groupBy("source", "target").agg(
                    F.min("length").alias("length")
                ),
            )
            stride *= 2
    release_materialized(paths)
    return visited
