"""Vectorised text tokenization and hashing that operate directly on Arrow buffers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Batches are processed in slices, so task memory does not depend on the session's Arrow batch size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 8192

WHITE_SPACE = b" \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


_IS_WORD = ~byte_lookup_table(WHITE_SPACE)
_LETTER, _MARK = 1, 2
_TERM_KINDS = np.where(
    [code > 127 or chr(code).isalnum() for code in range(256)],
    _LETTER,
    _MARK * _IS_WORD,
)


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, column_name: str = "text"
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice at a time. No other column is sent to Python."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(texts)]
        )

    # Marked nondeterministic only to stop Spark from duplicating the UDF call into each filter on its result.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(
        sanitize_text(column_name)
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. A text over the limit gets its own slice."""
    offsets, start = _offsets(texts), 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        n_rows = min(max(rows_within_limit, 1), SLICE_ROWS)
        yield texts.slice(start, n_rows)
        start += n_rows
        # Otherwise the Arrow and NumPy allocators would hold on to their peak memory in every worker.
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _offsets(texts: pa.Array) -> np.ndarray:
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets. The last offset is the total length."""
    offsets = _offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def count_code_points(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the code points in each UTF-8 byte span."""
    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
    return (
        ends
        - starts
        - (
            np.searchsorted(continuation_positions, ends)
            - np.searchsorted(continuation_positions, starts)
        )
    )


class Tokens(NamedTuple):
    """Token spans `starts`:`ends` in `data`. Text i begins at byte offset `origins[i]` and token index `bounds[i]`."""

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that each token belongs to."""
        return group_ids(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def runs(data: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray) -> Tokens:
    """Split each text into maximal runs of bytes of the same class. Class 0 is a delimiter and is dropped."""
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    return Tokens(
        data,
        text_offsets,
        starts,
        boundaries[token_runs + 1],
        np.searchsorted(starts, text_offsets),
    )


def words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace."""
    data, text_offsets = utf8_bytes(texts)
    return runs(data, text_offsets, _IS_WORD.take(data))


def terms(texts: pa.Array, with_marks: bool) -> Tokens:
    """Tokenize texts into alphanumeric runs, plus punctuation runs if `with_marks` is set."""
    data, text_offsets = utf8_bytes(texts)
    classes = _TERM_KINDS.astype(np.uint8).take(data)
    # UTF-8 lead bytes for U+0080 to U+00BF and U+2000 to U+2FFF: quotes, dashes and symbols.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = _MARK
    return runs(data, text_offsets, classes if with_marks else classes == _LETTER)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each polynomial sequence hash by one element."""
    return hashes * _HASH_MULTIPLIER + next_values.astype(np.uint64, copy=False)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing its mixed 8-byte blocks, each keyed by its offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        extend_hashes(
            lengths.astype(np.uint64),
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_tail_blocks)
    block_offsets = 8 * (positions_in_group(n_tail_blocks) + 1)
    tail_blocks = (
        blocks[starts[span_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    hashes[long_spans] += reduce_segments(
        mix64(tail_blocks ^ mix64(block_offsets)), group_offsets(n_tail_blocks)
    )
    return hashes


def window_hashes(
    tokens: Tokens, hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window of `window_size` tokens within a single text."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:n_windows]
    for offset in range(1, window_size):
        windows = extend_hashes(windows, hashes[offset : offset + n_windows])
    text_ids = tokens.owners
    starts = np.flatnonzero(text_ids[:n_windows] == text_ids[window_size - 1 :])
    return starts, mix64(windows[starts])


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment of `values` delimited by `offsets`. Empty segments produce 0."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = operation.reduceat(values, offsets[non_empty])
    return result


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
