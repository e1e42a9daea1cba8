"""Tests for tokenization against the reference tokenizer libraries, and for sequence packing."""

import hashlib
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from runledger.llm import chunks, corpus, queries
from runledger.llm.byte_bpe import ByteBpe
from runledger.llm.packing import (
    PackingConfig,
    best_fit,
    tokenize_and_split,
    pack,
    pack_documents,
    assemble_sequences,
)
from runledger.llm.sentence_pieces import (
    SentencePieceModel,
    build_chunk_table,
    decode,
    encode,
)
from tests.comparison import get_physical_plan
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.llm.tables import documents, read_sample_table, with_conflicting_columns
from tests.rows import collect_dicts, make_dataframe, collect_tuples


@pytest.fixture(scope="module")
def pieces_model():
    return SentencePieceModel(corpus.tokenizer_path(corpus.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def bpe_path():
    return corpus.tokenizer_path(corpus.BPE_FILE)


@pytest.fixture(scope="module")
def jumbled(spark):
    """Build documents from random concatenations of edge-case texts."""
    rng = random.Random(0)
    fragments = [text for text in EDGE_CASE_TEXTS if text and len(text) < 50]
    return documents(spark, ["".join(rng.choices(fragments, k=4)) for _ in range(1500)])


def assert_packed_without_gaps(packed_rows, capacity):
    spans_by_sequence = defaultdict(list)
    for row in packed_rows:
        spans_by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(spans_by_sequence)


@pytest.mark.parametrize("shared_chunks", [0, 50])
def test_encode_and_decode_match_sentencepiece(
    awkward, jumbled, pieces_model, shared_chunks
):
    docs_df = awkward.unionByName(jumbled, allowMissingColumns=True)
    tokenizer = pieces_model.processor()
    rows = collect_dicts(
        decode(encode(docs_df, pieces_model, shared_chunks), pieces_model)
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row["ids"] == tokenizer.encode(row["text"] or "")
        assert row["decoded"] == (tokenizer.decode(row["ids"]) if row["ids"] else "")


def test_chunk_table_has_distinct_repeated_words_and_encode_avoids_shuffle(
    spark, pieces_model
):
    docs_df = documents(spark, ["to be or not to be", "to  be"]).coalesce(1)
    assert collect_tuples(build_chunk_table(docs_df, pieces_model), "chunk") == [
        (" be",),
        (" to",),
    ]
    assert "Exchange" not in get_physical_plan(encode(docs_df, pieces_model))


@pytest.mark.parametrize(
    "table_bytes", [0, 500, 1 << 20], ids=["no room", "filled up", "room for all"]
)
def test_chunks_are_recomputed_only_when_cache_is_full(monkeypatch, table_bytes):
    monkeypatch.setattr(chunks, "_TABLE_BYTES", table_bytes)
    cache_misses = []

    def segment(words):
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = chunks.ChunkCache(segment)
    for step in range(400):
        rows = [[f"w{step}", "w0", f"w{step // 2}", "w0"], [], [f"w{step // 3}"]]
        assert cache.encode(pa.array(rows)).to_pylist() == [
            list("".join(row).encode()) for row in rows
        ]
    assert (len(cache_misses) == 400) == (table_bytes == 1 << 20)


def test_decode_skips_null_and_out_of_range_ids(spark, pieces_model):
    [token_id] = pieces_model.processor().encode("word")
    ids_df = make_dataframe(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [None, token_id, -5, 10**6]]),
    )
    assert collect_tuples(decode(ids_df, pieces_model), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "word"),
    ]
    assert (
        decode(encode(documents(spark, []), pieces_model), pieces_model).collect() == []
    )


def test_corpus_round_trip_digests_match_sentencepiece(spark, sample_dir, pieces_model):
    tokenizer, expected = pieces_model.processor(), []
    for row in read_sample_table(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), tokenizer.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_tuples(queries.piece_round_trip(spark, sample_dir)) == sorted(
        expected
    )


def test_tokenize_and_split_matches_reference_with_remainder_in_first_piece(
    awkward, jumbled, bpe_path
):
    docs_df = awkward.unionByName(jumbled, allowMissingColumns=True)
    tokenizer = Tokenizer.from_file(bpe_path)
    expected = []
    for row in collect_dicts(docs_df):
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        starts = [0, *range((len(ids) - 1) % 32 + 1, len(ids), 32)]
        for piece_index, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    actual = [
        tuple(row.values())
        for row in collect_dicts(
            tokenize_and_split(docs_df, ByteBpe(bpe_path), end_id=2, capacity=32)
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_rejects_tokenizer_incompatible_with_per_word_encoding():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe(corpus.tokenizer_path("word_bpe_49k.json"))


def test_best_fit_selects_tightest_bin():
    bin_ids, offsets, loads = best_fit(np.array([1, 8, 5, 4]), 10)
    assert (list(bin_ids), list(offsets), list(loads)) == (
        [2, 1, 2, 2],
        [9, 0, 0, 5],
        [10, 8, 10, 10],
    )


def test_merges_underfull_bins_over_multiple_rounds(spark):
    pieces_df = spark.range(0, 48, 1, 24).selectExpr("id", "1 + id % 3 AS length")
    packed_rows = collect_dicts(
        pack(
            with_conflicting_columns(pieces_df),
            PackingConfig(capacity=100, slack=0, group_bins=6, fan_in=3),
        )
    )
    assert sorted(row["id"] for row in packed_rows) == list(range(48))
    assert assert_packed_without_gaps(packed_rows, 100) == 1
    assert {row["dotted.name"] for row in packed_rows} == {"theirs"}


def test_packing_handles_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    pieces_df = spark.range(0, 400, 1, 2).selectExpr("id", "1 + id % 7 AS length")
    packed_rows = collect_dicts(
        pack(
            pieces_df.mapInArrow(fail_first_attempt, pieces_df.schema),
            PackingConfig(capacity=16),
        )
    )
    assert (
        len(packed_rows) == 400 and assert_packed_without_gaps(packed_rows, 16) <= 102
    )


def test_packing_handles_edge_case_lengths_duplicates_and_empty_input(spark, bpe_path):
    packed_rows = collect_dicts(
        pack(
            make_dataframe(spark, "length long", zip([None, -3, 0, 50, 4, 4])).coalesce(
                1
            ),
            PackingConfig(capacity=8),
        )
    )
    (oversized_sequence_id,) = (
        row["sequence_id"] for row in packed_rows if row["length"] == 50
    )
    assert (
        len(packed_rows),
        [row["sequence_id"] for row in packed_rows].count(oversized_sequence_id),
    ) == (6, 1)
    assert (
        assemble_sequences(
            pack(tokenize_and_split(documents(spark, []), ByteBpe(bpe_path), end_id=2))
        ).collect()
        == []
    )


def test_packed_sequences_decode_to_source_documents(spark, bpe_path):
    texts = ["one two three", None, "four five", "six"]
    tokenizer = Tokenizer.from_file(bpe_path)
    packed_df = pack_documents(
        documents(spark, texts).coalesce(1),
        ByteBpe(bpe_path),
        2,
        PackingConfig(capacity=5),
    )
    rows = collect_dicts(assemble_sequences(packed_df))
    actual = [
        (
            tokenizer.decode(np.frombuffer(row["ids"], "<u4")),
            row["doc_ids"],
            row["offsets"],
        )
        for row in rows
    ]
    assert sorted(actual) == [
        ("four five#six#", [2, 3], [0, 3]),
        ("one two three##", [0, 1], [0, 4]),
    ]


def test_corpus_sequence_count_is_within_two_percent_of_lower_bound(
    spark, corpus_dir, bpe_path
):
    packed_rows = collect_dicts(queries.packed_pieces(spark, corpus_dir))
    tokenizer = Tokenizer.from_file(bpe_path)
    ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 2]
        for row in read_sample_table(corpus_dir, "documents")
    }
    assert (
        assert_packed_without_gaps(packed_rows, 1024)
        <= 1.02 * sum(map(len, ids_by_doc.values())) / 1024
    )
    assert sum(row["length"] for row in packed_rows) == sum(
        map(len, ids_by_doc.values())
    )
    for row in packed_rows:
        assert row["ids_crc32"] == zlib.crc32(
            np.array(ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]], "<u4")
        )
