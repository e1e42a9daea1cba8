"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Each task packs its own pieces, longest first, into the fullest bin that has room. Nearly full bins are final.
Underfull bins are treated as items and repacked over several rounds, with fewer groups in each round. Those rounds
process only one narrow row per underfull bin, so they do not shuffle token ids.
"""

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, StructType

from runledger.llm import chunks, texts
from runledger.llm.byte_bpe import ByteBpe
from runledger.plans.scratch import materialize, materialize_result
from runledger.schema import BYTES, LONG, columns

_ID_BYTES = 4
_PIECE_SCHEMA = columns(
    doc_id=LONG, piece=IntegerType(), start=LONG, length=LONG, ids=BYTES
)
_PLACEMENT_SCHEMA = columns(sequence_id=LONG, offset=LONG, _load=LONG)
_MAX_BUFFERED_PIECES = 1 << 16
_MAX_BUFFERED_BYTES = 24 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Bin packing settings.

    A bin with at most `slack` free slots is nearly full. Each group in a merge round has about `group_bins` bins.
    """

    capacity: int = 1024
    slack: int = 8
    group_bins: int = 8192
    fan_in: int = 8


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    capacity: int = PackingConfig.capacity,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split documents that exceed `capacity` into pieces.

    The first piece holds the remainder. Returns `doc_id`, `piece` (zero-based index), `start` (token offset in the
    document), `length` and `ids` (token ids as little-endian uint32 bytes). A null or empty text yields one piece
    containing only `end_id`. A null `doc_id` stays null, duplicate rows yield duplicate pieces, empty input yields
    empty output, and other columns are dropped.
    """
    return _select_id_and_text(docs).mapInArrow(
        lambda batches: _tokenize_and_split_batches(
            batches, tokenizer, end_id, capacity
        ),
        _PIECE_SCHEMA,
    )


def pack(pieces: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Add or replace `sequence_id` and `offset` so that each sequence's pieces are contiguous from offset 0.

    Every row, including duplicates, is placed exactly once; ties keep their input order. A null or negative `length`
    counts as 0, and a piece that exceeds the capacity gets its own sequence. Other columns pass through. The placement
    is materialized before use, so recomputation after an executor failure cannot mix two different packings.
    """
    pieces = pieces.drop(*_PLACEMENT_SCHEMA.names)
    # `mapInArrow` does not accept every column name, so temporarily rename pass-through columns to their positions.
    renamed_df = pieces.toDF(
        *[
            name if name == "length" else str(index)
            for index, name in enumerate(pieces.columns)
        ]
    )
    schema = StructType([*renamed_df.schema, *_PLACEMENT_SCHEMA])
    packed_df = renamed_df.mapInArrow(
        lambda batches: _fill_bins(batches, config.capacity), schema
    )
    return _merge_underfull(
        packed_df.toDF(*pieces.columns, *_PLACEMENT_SCHEMA.names), config
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Fuse `tokenize_and_split` and `pack` so each task holds the token ids in one Python worker instead of two."""

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _fill_bins(
            _tokenize_and_split_batches(batches, tokenizer, end_id, config.capacity),
            config.capacity,
        )

    return _merge_underfull(
        _select_id_and_text(docs).mapInArrow(
            tokenize_and_pack, StructType([*_PIECE_SCHEMA, *_PLACEMENT_SCHEMA])
        ),
        config,
    )


def _merge_underfull(packed_df: DataFrame, config: PackingConfig) -> DataFrame:
    packed_df = materialize(packed_df)
    underfull_df = packed_df.filter(col("_load") < config.capacity - config.slack)
    bins_df = underfull_df.select(
        col("sequence_id").alias("bin"), col("_load").alias("load")
    ).distinct()
    moves_df = materialize_result(
        packed_df.sparkSession, lambda: _merge_bins(bins_df, config)
    )

    # A bin is only merged into one that is at least as full, so bins over half full can skip the join.
    is_movable = 2 * col("_load") <= config.capacity
    movable_df = packed_df.filter(is_movable).alias("piece")
    moves_df = moves_df.alias("move")
    updated_placement = {
        "sequence_id": coalesce("move.target", "piece.sequence_id"),
        "offset": col("piece.offset") + zeroifnull("move.shift"),
    }
    moved_df = movable_df.join(
        moves_df, col("piece.sequence_id") == col("move.bin"), "left"
    )
    moved_df = moved_df.select(
        [
            updated_placement.get(name, movable_df[f"`{name}`"]).alias(name)
            for name in packed_df.columns
        ]
    )
    return packed_df.filter(~is_movable).union(moved_df).drop("_load")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, `ids` as bytes, and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    output_columns = {
        "ids": ids,
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    return sequences_df.withColumns(output_columns).drop("pieces")


def best_fit(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items into bins using best-fit decreasing.

    Returns each item's bin id (the index of the bin's first item), its offset in the bin, and the bin's final load.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    open_bins: list[tuple[int, int]] = []
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_index = bisect.bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), texts.sanitize_text().alias("text"))


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    for batch in batches:
        start = 0
        for text_slice in texts.iter_slices(batch["text"], chunks.SLICE_BYTES):
            yield _build_piece_batch(
                batch["doc_id"].slice(start, len(text_slice)),
                encode(text_slice),
                end_id,
                capacity,
            )
            start += len(text_slice)


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = texts.group_ids(piece_counts)
    piece_indices = texts.positions_in_group(piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer((_ID_BYTES * texts.group_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
    }
    return pa.record_batch(
        columns
        | {
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
        }
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into tables until the row or byte limit is reached, since more pieces pack more tightly."""
    buffered, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffered = [*buffered, batch]
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= _MAX_BUFFERED_PIECES or num_bytes >= _MAX_BUFFERED_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows, num_bytes = [], 0, 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _fill_bins(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 33
    for table in _buffer_batches(batches):
        bin_ids, offsets, loads = best_fit(
            np.maximum(table["length"].fill_null(0).to_numpy(), 0), capacity
        )
        for name, values in zip(
            _PLACEMENT_SCHEMA.names, (next_id + bin_ids, offsets, loads)
        ):
            table = table.append_column(name, pa.array(values))
        next_id += len(table)
        yield from table.to_batches(max_chunksize=1024)


def _merge_bins(bins_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Merge bins recursively and return each moved `bin`, its final `target`, and the `shift` to add to its offsets."""

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        bin_ids = group["bin"].to_numpy()
        target_indices, shifts, loads = best_fit(
            group["load"].to_numpy(), config.capacity
        )
        # Carry the emptiest bins into the next round, capped so that group sizes stay the same. The rest are final.
        underfull = np.flatnonzero(
            (bin_ids == bin_ids[target_indices])
            & (loads < config.capacity - config.slack)
        )
        emptiest = underfull[
            np.argsort(loads[underfull], kind="stable")[
                : config.group_bins // config.fan_in
            ]
        ]
        in_next_round = np.isin(np.arange(len(bin_ids)), emptiest)
        return pa.table(
            {
                "bin": bin_ids,
                "target": bin_ids[target_indices],
                "shift": shifts,
                "load": loads,
                "goes_on": in_next_round,
            }
        )

    num_groups = max(1, math.ceil(bins_df.count() / config.group_bins))
    grouped = bins_df.withColumn(
        "group", pmod(xxhash64("bin", lit(num_groups)), lit(num_groups))
    ).groupBy("group")
    merged_df = materialize(
        grouped.applyInArrow(
            merge_group, "bin long, target long, shift long, load long, goes_on boolean"
        )
    )
    moves_df = merged_df.filter(col("bin") != col("target")).select(
        "bin", "target", "shift"
    )
    if num_groups == 1:
        return moves_df
    later_moves_df = materialize(
        _merge_bins(merged_df.filter("goes_on").select("bin", "load"), config)
    )
    chained_moves_df = moves_df.join(
        later_moves_df.toDF("target", "further", "more"), "target", "left"
    )
    return later_moves_df.union(
        chained_moves_df.select(
            "bin", coalesce("further", "target"), col("shift") + zeroifnull("more")
        )
    )
