"""Connected components of a graph with integer node IDs."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from runledger.operators.joins import null_safe_join
from runledger.operators.ordered import integer_block
from runledger.plans.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame, block_bits: int = 10) -> DataFrame:
    """Given edges (`a`, `b`), return each non-root `node` with its `component`, the lowest node ID connected to it.

    Most edges connect nearby IDs, so blocks of 2**block_bits nodes are first contracted locally, each within a single
    task. The remaining edges go through the large-star/small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), whose iteration count is logarithmic in the length of the longest chain.
    """
    edges = _links(edges, "a", "b").distinct()
    is_local = integer_block("high", block_bits) == integer_block("low", block_bits)
    edges = materialize(
        edges.withColumn("block", when(is_local, integer_block("low", block_bits)))
    )
    edges_by_block = edges.where(col("block").isNotNull()).groupBy("block")
    pointers = materialize(
        edges_by_block.applyInPandas(_contract_block, "high bigint, low bigint")
    )

    cross_edges = edges.where(col("block").isNull())
    if not cross_edges.isEmpty():
        stars = _contract_to_stars(
            _links(
                _follow_pointers(
                    _follow_pointers(cross_edges, "high", pointers), "low", pointers
                ),
                "high",
                "low",
            )
        )
        pointers = _follow_pointers(pointers, "low", stars).unionByName(stars)
    return pointers.select(col("high").alias("node"), col("low").alias("component"))


def _contract_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find within one block, linking each node directly to the lowest node in its component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in zip(edges["high"].tolist(), edges["low"].tolist()):
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return pd.DataFrame(
        [(node, find_root(node)) for node in parent if find_root(node) != node],
        columns=["high", "low"],
    )


def _links(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )


def _follow_pointers(df: DataFrame, node_col: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with the target of its pointer (high to low), if it has one."""
    targets = pointers.select(col("high").alias(node_col), col("low").alias("target"))
    return (
        null_safe_join(df, targets, [node_col], "left")
        .withColumn(node_col, coalesce("target", node_col))
        .drop("target")
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("low"))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        large_star = _follow_pointers(edges, "low", _lowest_neighbours(edges))
        min_neighbours = _lowest_neighbours(large_star)
        siblings = null_safe_join(
            large_star, min_neighbours.withColumnRenamed("low", "lowest"), ["high"]
        )
        edges = replace_materialized(
            edges,
            _links(siblings, "low", "lowest").unionByName(min_neighbours).distinct(),
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    needs_contraction = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(needs_contraction.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
