"""SentencePiece encoding and decoding, with a lookup table of pretokenized chunks (space-prefixed words).

If no piece crosses a word boundary, a text's token ids are the concatenation of its words' ids. Spark counts the
distinct words in the corpus and segments the most frequent ones once. This size-bounded table is broadcast and looked
up during the scan; each task caches the rare words it encounters in its own copy. Document text is never shuffled.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc
from sentencepiece import SentencePieceProcessor

from runledger.llm import chunks, texts

WORD_BOUNDARY_MARKER = "▁"
_MAX_CACHED_CHUNK_BYTES = 32


class SentencePieceModel:
    """A SentencePiece model, loaded on the driver and serialised to the tasks that need it."""

    def __init__(self, path: str):
        self._proto = Path(path).read_bytes()
        processor = self.processor()
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        crosses_boundary = any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
            for piece in pieces
        )
        if (
            crosses_boundary
            or processor.normalize("a b")
            != f"{WORD_BOUNDARY_MARKER}a{WORD_BOUNDARY_MARKER}b"
        ):
            raise ValueError(
                f"{path} cannot encode word by word: its pieces do not keep to the starts of words"
            )

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def segmenter(self) -> chunks.Segmenter:
        processor = self.processor()
        # Strip each chunk's leading space, since the processor prepends its own word boundary marker.
        return lambda word_chunks: processor.encode(
            [chunk[1:] for chunk in word_chunks], num_threads=1
        )


def build_chunk_table(
    docs: DataFrame, model: SentencePieceModel, max_chunks: int = 1 << 18
) -> DataFrame:
    """Build a `chunk` to `ids` lookup table of up to `max_chunks` most repeated chunks, each at most 32 bytes."""

    def count_repeated_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in texts.iter_slices(
                batch.column(0), 4 * chunks.SLICE_BYTES
            ):
                word_chunks, counts = (
                    _pretokenize(batch_slice).values.value_counts().flatten()
                )
                is_short = pc.less_equal(
                    pc.binary_length(word_chunks), _MAX_CACHED_CHUNK_BYTES
                )
                yield pa.record_batch({"chunk": word_chunks, "uses": counts}).filter(
                    pc.and_(is_short, pc.greater(counts, 1))
                )

    counts_df = docs.select(texts.sanitize_text()).mapInArrow(
        count_repeated_chunks, "chunk string, uses long"
    )
    totals_df = counts_df.groupBy("chunk").agg(F.sum("uses").alias("uses"))
    top_chunks_df = totals_df.orderBy(desc("uses"), "chunk").limit(max_chunks)
    segment_udf = arrow_udf(
        lambda word_chunks: chunks.segment_all(model.segmenter(), word_chunks),
        "array<int>",
    )
    return top_chunks_df.select("chunk", segment_udf("chunk").alias("ids"))


def encode(
    docs: DataFrame, model: SentencePieceModel, max_shared_chunks: int = 1 << 18
) -> DataFrame:
    """Add or replace `ids` with the exact SentencePiece encoding of the full text, without BOS or EOS tokens.

    Null or empty text produces an empty array. Duplicate rows and other columns are preserved; empty input returns an
    empty DataFrame. The size of the broadcast table never affects the result.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, model, max_shared_chunks).toArrow()
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = chunks.ChunkCache(model.segmenter(), broadcast_table.value)
        for batch in batches:
            for batch_slice in texts.iter_slices(batch, chunks.SLICE_BYTES):
                yield cache.encode(_pretokenize(batch_slice))

    return docs.withColumn(
        "ids",
        arrow_udf(encode_batches, "array<int>").asNondeterministic()(
            texts.sanitize_text()
        ),
    )


def decode(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add or replace `decoded` by decoding `ids`. Null and out-of-range ids are skipped; an empty array gives ''."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        vocab_size = processor.get_piece_size()
        for batch in batches:
            flat_ids, offsets = (
                batch.values.fill_null(-1).to_numpy(),
                batch.offsets.to_pylist(),
            )
            ids_per_row = (
                flat_ids[start:end] for start, end in zip(offsets, offsets[1:])
            )
            valid_ids = (ids[(ids >= 0) & (ids < vocab_size)] for ids in ids_per_row)
            yield pa.array(
                [
                    processor.decode(ids.tolist()) if len(ids) else ""
                    for ids in valid_ids
                ],
                pa.string(),
            )

    return df.withColumn(
        "decoded", arrow_udf(decode_batches, "string").asNondeterministic()("ids")
    )


def _pretokenize(batch: pa.Array) -> pa.ListArray:
    """Prepend a space to each text and split before each run of spaces, except for a single trailing space."""
    data, text_offsets = texts.utf8_bytes(pc.binary_replace_slice(batch, 0, 0, " "))
    can_split = data == ord(" ")
    can_split[1:] &= data[:-1] != ord(" ")
    can_split[text_offsets[1:] - 1] = False
    split_positions = np.flatnonzero(can_split)
    # Don't split after a literal word boundary marker: it belongs to the run of spaces that follows it.
    after_marker = [
        data.take(split_positions - 3 + i, mode="clip") == byte
        for i, byte in enumerate(WORD_BOUNDARY_MARKER.encode())
    ]
    return chunks.cut(
        data, text_offsets, split_positions[~np.all(after_marker, axis=0)]
    )
