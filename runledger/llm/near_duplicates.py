"""Near-duplicate document clustering using bottom-k MinHash sketches, verified against full shingle sets.

1. Deduplicate documents with identical shingle sets, so any number of exact copies costs a single aggregation.
2. Add each sketch to the posting lists of its rarest values, using enough values that sufficiently similar sketches
   are guaranteed to share a list (prefix filtering). Values from common passages sort last and are rarely needed.
3. Merge posting lists with the same minimum document ID into a candidate group, and split groups into bounded-size
   blocks. Each task counts overlaps, estimates similarity and verifies matches, then returns a spanning forest rather
   than all pairs.
4. A group is resolved if it fits in one block or forms a single cluster. In the remaining groups, compare each document
   outside the largest cluster with all others, block by block. No posting list is truncated and no match is lost.
"""

import math
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from runledger.llm import texts
from runledger.llm.sketches import SimilarityMatcher, SimilarityConfig, shingle_sets
from runledger.operators.components import connected_components
from runledger.operators.hot_groups import find_hot_keys
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import (
    materialize,
    materialize_result,
    release_materialized,
)
from runledger.plans.sizes import broadcast_if_small

BLOCK_DOCUMENTS = 512
# A document with this many shingles counts as two short documents towards block capacity.
_LONG_DOCUMENT_THRESHOLD = 4096
_GUEST_STRIDE = 8
_LONG_POSTING_LIST_THRESHOLD = 4000
_MAX_LONG_POSTING_LISTS = 250_000


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum ID in the connected component, and `kept` is true for that document. Full texts are
    compared, and the similarity threshold is inclusive. Rows with null text, no words or a null ID never match and are
    always kept; a null ID gives a null `component_id`. Duplicate rows are preserved, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    return materialize_result(
        docs.sparkSession, lambda: _build_clusters(docs, config, block_documents)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `cluster_near_duplicates` marks as kept, preserving all columns.

    Rows are also deduplicated by `doc_id`, except that all rows with a null ID are retained.
    """
    clusters = cluster_near_duplicates(docs, config).dropna()
    retained = docs.join(
        broadcast_if_small(clusters.filter(~col("kept")).select("doc_id")),
        "doc_id",
        "anti",
    )
    duplicate_ids = materialize(
        clusters.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if not duplicate_ids.isEmpty():
        duplicate_ids = broadcast_if_small(duplicate_ids)
        deduplicated = retained.join(duplicate_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id"]
        )
        retained = retained.join(duplicate_ids, "doc_id", "anti").union(deduplicated)
    return retained.select([f"`{name}`" for name in docs.columns])


def _build_clusters(
    docs: DataFrame, config: SimilarityConfig, block_documents: int
) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, config))
    comparable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    canonical_ids = comparable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    doc_nodes = materialize(
        null_safe_join(sketches.drop("sketch"), canonical_ids, ["digest"], "left").drop(
            "digest"
        )
    )
    duplicate_ids = broadcast_if_small(
        doc_nodes.filter(col("doc_id") != col("node")).select("doc_id")
    )
    members = materialize(
        _build_candidate_groups(
            comparable.join(duplicate_ids, "doc_id", "anti"), config
        )
    )
    release_materialized(sketches)

    components = _CandidateLinker(
        materialize(_fetch_member_texts(members, docs)), config, block_documents
    ).components(members)
    component = when(
        col("doc_id").isNotNull(), coalesce("component", "node", "doc_id")
    ).alias("component_id")
    clusters = null_safe_join(doc_nodes, components, ["node"], "left").select(
        "doc_id", "n_shingles", component
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return texts.list_array(
        texts.group_offsets([len(values) for values in arrays]), np.concatenate(arrays)
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(batch, config.shingle_words)
        return texts.struct_array(
            n_shingles=pa.array(map(len, doc_shingles), pa.int64()),
            digest=pa.array(
                [blake2b(values, digest_size=16).digest() for values in doc_shingles]
            ),
            sketch=_to_list_array(
                [values[: config.sketch_size] for values in doc_shingles]
            ),
        )

    summary = texts.map_texts(
        sketch_batch, "n_shingles long, digest binary, sketch array<long>"
    )
    return docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*")


def _with_document_frequency(postings: DataFrame) -> DataFrame:
    """Add each value's document frequency (posting list length) as `holders`.

    Frequencies only define a consistent ordering of values, so sampled estimates suffice for hot keys. Those keys are
    salted with `doc_id` to spread their rows across tasks and avoid skew.
    """
    hot_keys = (
        find_hot_keys(postings, ["value"], _LONG_POSTING_LIST_THRESHOLD)
        .orderBy(desc("_size"))
        .limit(_MAX_LONG_POSTING_LISTS)
    )
    with_sizes = postings.join(broadcast(materialize(hot_keys)), "value", "left")
    salt = when(col("_size").isNotNull(), col("doc_id"))
    return with_sizes.withColumn(
        "holders", coalesce("_size", count("*").over(Window.partitionBy("value", salt)))
    )


def _build_candidate_groups(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `pivot`, `doc_id` and `n_shingles` rows such that every candidate pair shares a `pivot` (group key)."""
    postings = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    shared_postings = _with_document_frequency(postings).filter(col("holders") > 1)
    by_frequency = shared_postings.groupBy("doc_id", "n_shingles").agg(
        sort_array(collect_list(struct("holders", "value"))).alias("shared")
    )
    # Prefix filter: a match has at least `min_overlap` of the n shared values, so one of the first n - min_overlap + 1.
    min_overlap = least(
        lit(config.min_agreement), ceil(col("n_shingles") * config.percent / 100)
    )
    prefix = F.slice(
        "shared.value",
        1,
        greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int"),
    )
    prefix_index = materialize(
        by_frequency.select(
            "doc_id", "n_shingles", explode(array_distinct(prefix)).alias("value")
        )
    )
    pivots = prefix_index.groupBy("value").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("holders")
    )
    return (
        null_safe_join(prefix_index, pivots.filter("holders > 1"), ["value"])
        .select("pivot", "doc_id", "n_shingles")
        .distinct()
    )


class _CandidateLinker:
    """Partitions candidate groups into bounded-size tiles and links similar documents within each tile."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig, block_documents: int):
        self._docs, self._similarity = docs, config
        self._room = (
            1 + col("n_shingles") / _LONG_DOCUMENT_THRESHOLD
        ) / block_documents

    def components(self, members: DataFrame) -> DataFrame:
        """Return `node` and `component` for each member connected to a document with a lower ID."""
        group_sizes = materialize(
            members.groupBy("pivot").agg(F.sum(self._room).alias("room"))
        )
        total_size, max_size = (
            size or 0 for size in group_sizes.agg(F.sum("room"), F.max("room")).first()
        )
        edges = self._links(
            self._blocks(null_safe_join(members, group_sizes, ["pivot"]), total_size)
        )
        components = materialize(connected_components(edges))
        if max_size <= 1:
            return components

        split_members = null_safe_join(
            members, group_sizes.filter(col("room") > 1), ["pivot"], "semi"
        )
        labelled = null_safe_join(
            split_members,
            components.withColumnRenamed("node", "doc_id"),
            ["doc_id"],
            "left",
        )
        unresolved = _filter_multi_cluster_groups(
            labelled.withColumn("component", coalesce("component", "doc_id"))
        )
        if (
            unresolved.isEmpty()
            or (
                unresolved := _filter_multi_cluster_groups(
                    self._without_loners(unresolved)
                )
            ).isEmpty()
        ):
            return components
        return connected_components(
            self._links(self._stray_tiles(unresolved)).union(components)
        )

    @staticmethod
    def _blocks(members: DataFrame, total_size: float) -> DataFrame:
        """Assign members to tiles. Small groups share tiles; large ones replicate a sample to connect their blocks."""
        num_tiles = max(
            2 * math.ceil(total_size),
            members.sparkSession.sparkContext.defaultParallelism,
        )
        primary, replica = (_block(ceil("room"), seed) for seed in (0, 1))
        block_ids = array_distinct(
            array(
                primary,
                when(_block(lit(_GUEST_STRIDE), 2) == 0, replica).otherwise(primary),
            )
        )
        doc_blocks = members.select(
            "pivot", "doc_id", explode(block_ids).alias("block")
        )
        assignments = doc_blocks.select(
            pmod(xxhash64("pivot", "block"), lit(num_tiles)).alias("tile"), "doc_id"
        ).distinct()
        return assignments.withColumns(
            {"component": col("doc_id"), "side": col("doc_id")}
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents with too many unshared shingles to reach the similarity threshold with any other member."""
        shingle_size = self._similarity.shingle_words
        shingles = texts.map_texts(
            lambda batch: _to_list_array(shingle_sets(batch, shingle_size)),
            "array<long>",
        )
        doc_shingles = _fetch_member_texts(members, self._docs).select(
            "doc_id", shingles.alias("shingles")
        )
        by_shingle = doc_shingles.select(
            "doc_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        ).filter("doc_id = last")
        with_counts = null_safe_join(
            members, unshared.groupBy("doc_id").count(), ["doc_id"], "left"
        )
        with_sizes = null_safe_join(
            with_counts,
            members.groupBy("pivot").agg(F.min("n_shingles").alias("smallest")),
            ["pivot"],
        )
        num_unshared = zeroifnull("count")
        max_overlap = col("n_shingles") - num_unshared
        min_union = greatest("n_shingles", col("smallest") + num_unshared)
        return with_sizes.filter(
            100 * max_overlap >= self._similarity.percent * min_union
        ).drop("count", "smallest")

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each block outside a group's largest cluster with itself and every later block."""
        cluster_sizes = members.groupBy("pivot", "component").agg(
            F.sum(self._room).alias("room")
        )
        layouts = cluster_sizes.groupBy("pivot").agg(
            max_by("component", "room").alias("largest"),
            ceil(F.sum("room") - F.max("room")).alias("stray_blocks"),
            ceil(F.max("room")).alias("other_blocks"),
        )
        minor_blocks, main_blocks, block, paired_block = map(
            col, ("stray_blocks", "other_blocks", "block", "partner")
        )
        in_minor_cluster = col("component") != col("largest")
        assignments = (
            null_safe_join(members, materialize(layouts), ["pivot"])
            .withColumn(
                "block",
                when(in_minor_cluster, _block(minor_blocks, 0)).otherwise(
                    minor_blocks + _block(main_blocks, 0)
                ),
            )
            .withColumn(
                "partner",
                explode(
                    sequence(
                        lit(0),
                        minor_blocks
                        + when(in_minor_cluster, main_blocks).otherwise(0)
                        - 1,
                    )
                ),
            )
        )
        tile = concat_ws(
            "/", "pivot", least(block, paired_block), greatest(block, paired_block)
        )
        side = when(block == paired_block, col("doc_id")).otherwise(block)
        return assignments.select(
            tile.alias("tile"), "doc_id", "component", side.alias("side")
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Return edges between the components of similar documents with the same `tile` and a different `side`."""
        assigned_docs = self._docs.join(
            broadcast_if_small(materialize(assignments)), "doc_id"
        )
        # Set the partition count explicitly: duplicates compress so well that AQE would otherwise coalesce partitions.
        num_partitions = int(
            assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tiles = assigned_docs.repartition(num_partitions, "tile").groupBy("tile")
        return tiles.applyInArrow(_make_tile_linker(self._similarity), "a long, b long")


def _fetch_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    member_ids = broadcast_if_small(members.select("doc_id"))
    return docs.join(member_ids, "doc_id", "semi").withColumn(
        "text", texts.sanitize_text()
    )


def _block(num_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("doc_id", "pivot", lit(seed)), num_blocks)


def _filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
    members = materialize(members)
    mixed_groups = (
        members.groupBy("pivot")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return materialize(null_safe_join(members, mixed_groups, ["pivot"], "semi"))


def _make_tile_linker(config: SimilarityConfig) -> Callable[[pa.Table], pa.Table]:
    def find_edges(tile: pa.Table) -> pa.Table:
        chunks = texts.iter_slices(tile["text"].combine_chunks())
        doc_shingles = [
            values
            for chunk in chunks
            for values in shingle_sets(chunk, config.shingle_words)
        ]
        edges = SimilarityMatcher(doc_shingles, config).spanning_links(
            tile["component"].to_numpy(), tile["side"].to_numpy()
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    return find_edges
