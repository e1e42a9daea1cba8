"""Cached tokenization: split texts at token boundaries, tokenize each distinct chunk once, and reassemble the IDs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm import texts

# Each lookup scans the whole cache, so use large slices to amortize the cost.
SLICE_BYTES = 2 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENTRY_SCHEMA = pa.schema({"chunk": pa.string(), "ids": TOKEN_IDS_TYPE})
_TABLE_BYTES = 24 << 20
_TABLE_PARTS = 256
_SEGMENT_BATCH_SIZE = 1 << 16

Segmenter = Callable[[list[str]], list[list[int]]]


def cut(
    data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> pa.ListArray:
    """Split each text into chunks, given the UTF-8 buffer and the byte offsets of the texts and split points."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_offsets] = is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return texts.list_array(np.searchsorted(offsets, text_offsets), chunks)


def segment_all(segment: Segmenter, chunks: pa.Array) -> pa.ListArray:
    parts = [
        pa.array(segment(part.to_pylist()), TOKEN_IDS_TYPE)
        for part in texts.iter_slices(chunks, _SEGMENT_BATCH_SIZE)
    ]
    return pa.concat_arrays([pa.array([], TOKEN_IDS_TYPE), *parts])


class ChunkCache:
    """A per-task cache mapping chunks to token IDs. New chunks are added up to a fixed size limit."""

    def __init__(self, segment: Segmenter, initial_entries: pa.Table | None = None):
        self._segment = segment
        self._table = (
            _ENTRY_SCHEMA.empty_table()
            if initial_entries is None
            else initial_entries.cast(_ENTRY_SCHEMA)
        )

    def encode(self, chunked: pa.ListArray) -> pa.ListArray:
        """Return the token IDs of each text, given its chunks."""
        dict_encoded = chunked.values.dictionary_encode()
        ids_per_chunk = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return texts.list_array(
            ids_per_chunk.offsets.to_numpy()[chunked.offsets.to_numpy()],
            ids_per_chunk.values,
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        # Scan the cache against the requested chunks: hashing the cache would use several times its size in memory.
        match_indices = pc.index_in(self._table["chunk"], distinct_chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        new_chunks = distinct_chunks.take(miss_indices)
        new_ids = segment_all(self._segment, new_chunks)
        ids = pa.concat_arrays(
            [*self._table["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )

        updated = pa.concat_tables(
            [self._table, pa.table([new_chunks, new_ids], schema=_ENTRY_SCHEMA)]
        )
        if len(miss_indices) and updated.nbytes <= _TABLE_BYTES:
            self._table = (
                updated
                if updated["chunk"].num_chunks <= _TABLE_PARTS
                else updated.combine_chunks()
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
