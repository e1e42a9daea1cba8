"""Tests for batch tokenization, token hashing and training data sampling."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm import texts
from runledger.llm.training import (
    collect_ranked,
    collect_texts,
    sample_labelled_documents,
)
from tests.llm.plain import WORD
from tests.llm.tables import documents, labels

batches = st.lists(st.text("ab é\n\x00🙂", max_size=40), min_size=2, max_size=8)


def decode_tokens(tokens):
    return [
        bytes(tokens.data[start:end]).decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]


@settings(deadline=None, database=None)
@given(batches)
def test_words_match_regex_and_hashes_match_iff_words_are_equal(batch):
    words = texts.words(pa.array(batch).slice(1))
    assert list(zip(words.owners, decode_tokens(words))) == [
        (n, word) for n, text in enumerate(batch[1:]) for word in WORD.findall(text)
    ]
    assert (
        len(set(zip(decode_tokens(words), words.hashes())))
        == len(set(decode_tokens(words)))
        == len(set(words.hashes()))
    )


def test_terms_separates_words_from_unicode_punctuation():
    batch = pa.array(["“Größe”—«été»!!", "x2"])
    assert decode_tokens(texts.terms(batch, with_marks=False)) == ["Größe", "été", "x2"]
    assert decode_tokens(texts.terms(batch, with_marks=True)) == [
        "“",
        "Größe",
        "”—«",
        "été",
        "»!!",
        "x2",
    ]


def test_iter_slices_splits_by_byte_limit_and_preserves_all_rows():
    slices = texts.iter_slices(
        pa.array(["abc", "de", "", "a long text", "f"]), max_bytes=5
    )
    assert [batch.to_pylist() for batch in slices] == [
        ["abc", "de", ""],
        ["a long text"],
        ["f"],
    ]


def test_sampling_is_bounded_deterministic_and_supports_class_balancing(spark):
    docs_df = documents(spark, [f"{n:010}" for n in range(300)])
    labels_df = labels(spark, [1] * 3 + [None] * 7 + [0] * 290)
    sample = collect_ranked(sample_labelled_documents(docs_df, labels_df, 20))
    assert len(sample["text"]) == 20
    assert (
        collect_ranked(
            sample_labelled_documents(
                docs_df.union(docs_df), labels_df.repartition(3), 20
            )
        )
        == sample
    )
    assert (
        sum(
            collect_ranked(
                sample_labelled_documents(docs_df, labels_df, 20, balanced=True)
            )["label"].to_pylist()
        )
        == 3
    )
    assert (
        collect_texts(sample_labelled_documents(docs_df, labels_df, 20), max_bytes=55)[
            "text"
        ]
        == sample["text"][:5]
    )
