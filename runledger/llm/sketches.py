"""Shingle sets, bottom-k sketches, and similarity matching of documents within a task.

Each set is stored as the sorted 64-bit hashes of its shingles, so its sketch is simply its first k values.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm import texts


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.

    With sketches of `sketch_size` values, the false negative probability at that threshold is at most `miss_odds`.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_odds: float = 1e-9

    @property
    def min_agreement(self) -> int:
        """Minimum number of their union's bottom-k hashes that two sets must share to get an exact comparison."""
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(k, n_shared)
            * threshold**n_shared
            * (1 - threshold) ** (k - n_shared)
            for n_shared in range(k)
        )
        return max(1, sum(cdf <= self.miss_odds for cdf in accumulate(pmf)))


def shingle_sets(batch: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the hashed shingle set of each text after ASCII lowercasing.

    A text with fewer than `shingle_size` words forms a single shingle; a text with no words has an empty set.
    """
    words = texts.words(pc.ascii_lower(batch))
    hashes = words.hashes()
    shingle_starts, shingles = texts.window_hashes(words, hashes, shingle_size)
    sets = np.split(shingles, np.searchsorted(shingle_starts, words.bounds[1:-1]))
    short_text_ids = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
    text_hashes = texts.hash_spans(
        hashes.view(np.uint8),
        8 * words.bounds[short_text_ids],
        8 * words.counts[short_text_ids],
    )
    for text_id, text_hash in zip(short_text_ids, text_hashes[:, None]):
        sets[text_id] = text_hash
    return [_distinct(values.view(np.int64)) for values in sets]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts, counts) + texts.positions_in_group(counts)


class SimilarityMatcher:
    """Finds similar sets in three stages: inverted index overlap, sketch estimate, then exact Jaccard similarity."""

    def __init__(self, sets: list[np.ndarray], config: SimilarityConfig):
        self._percent = config.percent
        self._k = config.sketch_size
        self._agreement = config.min_agreement
        self._values = np.concatenate(sets)
        self._sizes = np.array([len(values) for values in sets])
        self._starts, self._kept = texts.group_offsets(self._sizes)[:-1], np.minimum(
            self._sizes, self._k
        )
        sketch_values = self._values[_concat_ranges(self._starts, self._kept)]
        order = np.argsort(sketch_values)
        self._listed_values, self._listed_sets = (
            sketch_values[order],
            texts.group_ids(self._kept)[order],
        )

    def spanning_links(
        self, components: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield edges linking each component to the lowest component id reachable via similar sets on different sides.

        Visited sets are excluded from later searches, so n near duplicates take O(n) comparisons instead of O(n^2).
        """
        unvisited = np.ones(len(components), bool)
        for root in np.unique(components).tolist():
            stack = np.flatnonzero(unvisited & (components == root)).tolist()
            unvisited[stack] = False
            while stack and unvisited.any():
                current = stack.pop()
                if len(
                    matches := self.alike(
                        current, unvisited & (sides != sides[current])
                    )
                ):
                    yield from (
                        (root, component)
                        for component in set(components[matches].tolist())
                    )
                    merged_indices = np.flatnonzero(
                        np.isin(components, components[matches])
                    )
                    unvisited[merged_indices] = False
                    stack += merged_indices.tolist()

    def alike(self, query_idx: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets in `candidate_mask` that are similar to the set at `query_idx`."""
        query_size = self._sizes[query_idx]
        query_set = self._values[self._starts[query_idx] :][:query_size]
        starts, ends = (
            np.searchsorted(self._listed_values, query_set[: self._k], side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            self._listed_sets[_concat_ranges(starts, ends - starts)],
            minlength=len(candidate_mask),
        )
        candidates = np.flatnonzero(
            candidate_mask
            & (overlaps >= min(self._agreement, self._percent * query_size / 100))
        )
        sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(sizes, query_size)
            >= self._percent * np.maximum(sizes, query_size)
        ]
        if not len(candidates):
            return candidates
        candidates = candidates[self._may_be_alike(query_set[: self._k], candidates)]
        _, is_shared = self._locate(query_set, candidates, self._sizes[candidates])
        n_shared = texts.reduce_segments(
            is_shared, texts.group_offsets(self._sizes[candidates])
        )
        return candidates[
            100 * n_shared
            >= self._percent * (query_size + self._sizes[candidates] - n_shared)
        ]

    def _locate(
        self, query_set: np.ndarray, candidates: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return insertion points in `query_set` and 0/1 membership flags for the candidates' first `counts` hashes."""
        values = self._values[_concat_ranges(self._starts[candidates], counts)]
        positions = np.searchsorted(query_set, values)
        return positions, (query_set.take(positions, mode="clip") == values).astype(
            np.int64
        )

    def _may_be_alike(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that share enough sampled hashes with `sketch`.

        The k smallest hashes across two sketches are a random sample of the union of their sets.
        """
        counts = self._kept[candidates]
        offsets = texts.group_offsets(counts)
        positions, is_shared = self._locate(sketch, candidates, counts)
        shared_before = np.cumsum(is_shared) - is_shared
        ranks = (
            positions
            + texts.positions_in_group(counts)
            - (shared_before - np.repeat(shared_before[offsets[:-1]], counts))
        )
        n_shared = texts.reduce_segments(is_shared * (ranks < self._k), offsets)
        sample_sizes = np.minimum(
            len(sketch) + counts - texts.reduce_segments(is_shared, offsets), self._k
        )
        return n_shared >= np.minimum(
            self._agreement, self._percent * sample_sizes / 100
        )
