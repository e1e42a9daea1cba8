"""Merkle tree fingerprints for documents. Equal roots identify duplicates, and differing subtrees locate edits.

The root is the BLAKE2 hash of the section digests, and each section digest is the hash of its paragraph digests.
Paragraphs end at line breaks. Sections end at blank lines or, since many texts have none, at boundaries chosen by
paragraph digest (content-defined chunking), so an edit only shifts nearby boundaries. Sentence checksums locate edits
within a paragraph.
"""

from collections.abc import Iterable
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from runledger.llm import texts
from runledger.operators.joins import null_safe_join

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 4

_LEVELS = ("sections", "paragraphs", "sentences")
_TREE_SCHEMA = "root string, " + ", ".join(
    f"{level} array<struct<digest: long, end: long>>" for level in _LEVELS
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_SENTENCE_ENDS = (". ", "! ", "? ", "。")
_BLANK_LINES = ("\n\n", "\n\r\n")


def merkle_tree(text_col: str = "text") -> Column:
    """Build the Merkle tree of the full text, treating null as an empty string.

    `root` is hex-encoded. Each lower level is an array of nodes with a 64-bit `digest` and an `end` code point offset.
    """
    return texts.map_texts(_build_trees, _TREE_SCHEMA, text_col)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees, returning `likeness` and the spans `removed` from the old text and `added` to the new one.

    `likeness` is the fraction of both texts' code points covered by shared subtrees, regardless of position, and is 1
    for two empty texts. Spans are half-open code point ranges. A null tree is treated as the tree of an empty string.
    """
    return arrow_udf(
        _diff_trees, f"likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}"
    ).asNondeterministic()(old, new)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the `tree` and `fingerprint` (root hash) columns.

    Texts are not truncated, and null is treated as empty. Duplicate rows and other columns are preserved. Empty input
    returns an empty DataFrame.
    """
    return docs.withColumn("tree", merkle_tree()).withColumn(
        "fingerprint", col("tree.root")
    )


def find_exact_duplicates(fingerprinted: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with that fingerprint's count (`copies`) and min ID (`first_id`)."""
    fingerprints = fingerprinted.select("doc_id", "fingerprint")
    groups = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return null_safe_join(fingerprints, groups, ["fingerprint"])


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two fingerprinted corpus snapshots, returning each changed `doc_id` with the `compare_trees` fields.

    A document missing from one snapshot is reported as fully added or removed. Rows with a null ID are dropped.
    """
    snapshots = {"old": old, "new": new}
    before, after = (
        df.select("doc_id", col("tree").alias(name)).dropna()
        for name, df in snapshots.items()
    )
    changed = before.join(after, "doc_id", "full").filter(
        ~col("old.root").eqNullSafe(col("new.root"))
    )
    return changed.select("doc_id", compare_trees("old", "new").alias("edits")).select(
        "doc_id", "edits.*"
    )


def _build_trees(batch: pa.Array) -> pa.Array:
    data, doc_offsets = texts.utf8_bytes(batch)
    is_boundary = _is_after_delimiter(data, doc_offsets, ["\n"])
    is_boundary[:-1] &= data != ord("\n")
    is_boundary[doc_offsets] = True
    paragraph_offsets = np.flatnonzero(is_boundary)
    sentence_offsets = np.flatnonzero(
        is_boundary | _is_after_delimiter(data, doc_offsets, _SENTENCE_ENDS)
    )
    paragraph_digests = _hash_segments(data, paragraph_offsets, b"paragraph")

    is_section_boundary = is_boundary & _is_after_delimiter(
        data, doc_offsets, _BLANK_LINES
    )
    is_section_boundary[doc_offsets] = is_section_boundary[
        paragraph_offsets[1:][paragraph_digests[:, 0] % PARAGRAPHS_PER_SECTION == 0]
    ] = True
    section_offsets = np.flatnonzero(is_section_boundary)
    section_digests = _hash_segments(
        paragraph_digests,
        np.searchsorted(paragraph_offsets, section_offsets),
        b"section",
    )
    roots = _hash_segments(
        section_digests, np.searchsorted(section_offsets, doc_offsets), b"document"
    )

    def build_level(offsets: np.ndarray, digests: np.ndarray) -> pa.Array:
        bounds = np.searchsorted(offsets, doc_offsets)
        ends = texts.count_code_points(
            data, np.repeat(doc_offsets[:-1], np.diff(bounds)), offsets[1:]
        )
        return texts.list_array(
            bounds, texts.struct_array(digest=digests.astype(np.int64), end=ends)
        )

    return texts.struct_array(
        root=pa.array([root.tobytes().hex() for root in roots]),
        sections=build_level(section_offsets, section_digests[:, 0]),
        paragraphs=build_level(paragraph_offsets, paragraph_digests[:, 0]),
        sentences=build_level(
            sentence_offsets,
            texts.hash_spans(data, sentence_offsets[:-1], np.diff(sentence_offsets)),
        ),
    )


def _is_after_delimiter(
    data: np.ndarray, doc_offsets: np.ndarray, delimiters: Iterable[str]
) -> np.ndarray:
    """Return a mask of the byte offsets (0 to `len(data)` inclusive) that directly follow a delimiter within a text."""
    mask = np.zeros(len(data) + 1, bool)
    for delimiter in map(str.encode, delimiters):
        starts = np.flatnonzero(data == delimiter[0])
        starts = starts[
            starts + len(delimiter)
            <= doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
        ]
        for offset, byte in enumerate(delimiter):
            starts = starts[data[starts + offset] == byte]
        mask[starts + len(delimiter)] = True
    return mask


def _hash_segments(
    children: np.ndarray, offsets: np.ndarray, node_type: bytes
) -> np.ndarray:
    """Hash each segment between consecutive offsets, returning one digest per row."""
    hashes = (
        blake2b(children[a:b], digest_size=DIGEST_BYTES, person=node_type)
        for a, b in pairwise(offsets.tolist())
    )
    return np.frombuffer(b"".join(map(blake2b.digest, hashes)), "<i8").reshape(
        -1, DIGEST_BYTES // 8
    )


class _TreeLevel(NamedTuple):
    """Flattened nodes at one level of a batch of trees."""

    bounds: np.ndarray
    owners: np.ndarray
    digests: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, trees: pa.Array, level: str) -> Self:
        nodes = pc.struct_field(trees, level)
        counts = nodes.value_lengths().fill_null(0).to_numpy()
        digests, ends = (field.to_numpy() for field in nodes.flatten().flatten())
        starts = np.where(texts.positions_in_group(counts) == 0, 0, np.roll(ends, 1))
        return cls(
            texts.group_offsets(counts),
            texts.group_ids(counts),
            digests.view(np.uint64),
            starts,
            ends,
        )

    def parents_in(self, parent_level: Self) -> np.ndarray:
        return np.searchsorted(
            (parent_level.owners << 32) + parent_level.ends,
            (self.owners << 32) + self.ends,
        )

    def keys(self, mask: np.ndarray) -> np.ndarray:
        """Return match keys for the selected nodes, pairing the n-th occurrence of a digest in corresponding trees."""
        keys = texts.mix64(texts.extend_hashes(self.digests[mask], self.owners[mask]))
        order = np.argsort(keys, kind="stable")
        keys[order] += texts.positions_in_group(
            np.unique(keys, return_counts=True)[1]
        ).astype(np.uint64)
        return keys

    def lengths(self, mask: np.ndarray | bool = True) -> np.ndarray:
        return texts.reduce_segments((self.ends - self.starts) * mask, self.bounds)

    def spans(self, mask: np.ndarray) -> pa.Array:
        runs = texts.runs(mask, self.bounds, mask)
        spans = texts.struct_array(
            start=self.starts[runs.starts], end=self.ends[runs.ends - 1]
        )
        return texts.list_array(runs.bounds, spans)


def _diff_trees(olds: pa.Array, news: pa.Array) -> pa.Array:
    """Diff each pair of trees level by level, descending only into unmatched subtrees."""
    old, new = (_TreeLevel.of(trees, _LEVELS[0]) for trees in (olds, news))
    removed = np.ones(len(old.ends), bool)
    added = np.ones(len(new.ends), bool)
    for level in _LEVELS:
        old_parents = old
        new_parents = new
        old = _TreeLevel.of(olds, level)
        new = _TreeLevel.of(news, level)
        removed = removed[old.parents_in(old_parents)]
        added = added[new.parents_in(new_parents)]
        old_keys = old.keys(removed)
        new_keys = new.keys(added)
        removed[removed.copy()] = np.isin(
            old_keys, new_keys, assume_unique=True, invert=True
        )
        added[added.copy()] = np.isin(
            new_keys, old_keys, assume_unique=True, invert=True
        )
    change_ratio = (old.lengths(removed) + new.lengths(added)) / np.maximum(
        old.lengths() + new.lengths(), 1
    )
    return texts.struct_array(
        likeness=1 - change_ratio, removed=old.spans(removed), added=new.spans(added)
    )
