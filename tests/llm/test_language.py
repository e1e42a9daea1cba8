"""Tests for language identification using synthetic languages."""

from collections import Counter

import numpy as np
import pytest

from runledger.llm import queries
from runledger.llm.language import (
    FtrlParams,
    fit_language_model,
    identify_language,
    compute_idf,
)
from tests.llm.plain import generate_text
from tests.llm.tables import documents, read_sample_table, with_conflicting_columns
from tests.rows import collect_dicts, make_dataframe, collect_tuples

SYLLABLES = {
    "open": "ba ke lo mi nu ra se ti vo zu",
    "closed": "bak kel lom min nur ras",
    "east": "да ко ли му ше",
}


def make_labelled_documents(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string, lang string", rows_with_ids)
    )


@pytest.fixture(scope="module")
def training(spark):
    languages = ["open"] * 200 + ["closed"] * 60 + ["east"] * 4
    rows = [
        (generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    return make_labelled_documents(
        spark, [*rows, (None, "unwritten"), ("unlabelled", None), ("", "open")]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_documents=100)


def test_classifies_short_unseen_texts_including_minority_language(spark, model):
    languages = list(SYLLABLES) * 20
    docs_df = documents(
        spark,
        [
            generate_text(1000 + n, 5, SYLLABLES[lang]).upper()
            for n, lang in enumerate(languages)
        ],
    )
    _, predictions, scores = zip(
        *collect_tuples(
            identify_language(docs_df, model), "doc_id", "language", "language_score"
        )
    )
    assert list(predictions) == languages and np.mean(scores) > 0.9


def test_text_without_letters_is_undetermined(awkward, model):
    rows = collect_dicts(identify_language(awkward, model))
    assert len(rows) == awkward.count()
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["language"] in SYLLABLES
                and 1 / 3 - 1e-9 <= row["language_score"] <= 1
            )
        else:
            assert (row["language"], row["language_score"]) == ("und", 0)


def test_stronger_l1_penalty_increases_sparsity(training, model):
    sparse_model = fit_language_model(
        training, max_documents=100, penalties=FtrlParams(l1=2.0)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_idf_matches_python_reference(spark):
    texts = ["ab", "Abab", "", "é\nb"]
    padded = [f" {' '.join(text.lower().split())} " for text in texts]
    ngram_sets = [
        {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }
        for text in padded
    ]
    expected = sorted(
        1 + np.log(5 / (1 + count))
        for count in Counter(
            ngram for ngrams in ngram_sets for ngram in ngrams
        ).values()
    )
    actual = np.sort(compute_idf(documents(spark, texts)))
    assert np.allclose(actual[: len(expected) + 1], [*expected, 1 + np.log(5)])


def test_fit_handles_single_language_and_empty_training_set(spark):
    docs_df = documents(spark, ["word"])
    assert collect_tuples(
        identify_language(
            docs_df, fit_language_model(make_labelled_documents(spark, [("a", "en")]))
        )
    ) == [(0, "word", "en", 1.0)]
    assert collect_tuples(
        identify_language(
            docs_df, fit_language_model(make_labelled_documents(spark, []))
        )
    ) == [(0, "word", "und", 0.0)]


def test_empty_input_returns_no_rows(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(corpus_dir, "documents")
    }
    held_out_rows = collect_dicts(
        queries.document_languages(spark, corpus_dir).filter("held_out")
    )
    assert (
        np.mean(
            [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.98
    )
