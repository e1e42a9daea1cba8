"""Tests for the CRF toxicity tagger. All toxic words used here are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from runledger.llm import crf, queries
from runledger.llm.toxicity import fit_toxicity, tag_toxicity
from tests.llm.plain import generate_text
from tests.llm.tables import LONG_TEXT, documents, labels, read_sample_table
from tests.rows import collect_dicts, collect_tuples

TOXIC_WORDS = ["grunk", "snarfy", "blörp"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([*TOXIC_WORDS, f"zweeb{generate_text(rng.random(), 1)}"]),
        )
    return " ".join(words)


def marked(row):
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [generate_text(n, 60) if n % 6 else make_toxic_text(n) for n in range(600)],
    )
    return fit_toxicity(docs, labels(spark, [int(n % 6 == 0) for n in range(600)]))


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    chains = [
        np.random.default_rng(length).normal(0, 3, length) for length in (1, 7, 2, 1, 8)
    ]
    unary_marginals, pairwise_marginals = [], []
    for scores in chains:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        pairs = tags * np.pad(tags[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(tags @ scores + coupling * pairs.sum(axis=1))
        unary_marginals += list(weights @ tags / weights.sum())
        pairwise_marginals += list(weights @ pairs / weights.sum())
    is_first = np.concatenate([np.arange(len(scores)) == 0 for scores in chains])
    assert np.allclose(
        crf.marginals(np.concatenate(chains), coupling, is_first),
        [unary_marginals, pairwise_marginals],
    )


def test_learns_span_offsets_from_document_labels(spark, model):
    texts = [
        "İ🙂 bake “GRUNK”, lomi blörp. Zweebunheard kelo",
        generate_text(999, 80),
        f"{LONG_TEXT} snarfy grunk",
    ]
    toxic_doc, clean_doc, long_doc = collect_dicts(
        tag_toxicity(documents(spark, texts), model).orderBy("doc_id")
    )
    assert (marked(toxic_doc), marked(clean_doc), marked(long_doc)) == (
        ["GRUNK", "blörp. Zweebunheard"],
        [],
        ["snarfy grunk"],
    )
    assert (
        toxic_doc["toxicity"] > 0.9
        and clean_doc["toxicity"] < 0.1
        and long_doc["toxicity"] > 0.5
    )


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    endings = ["go away now", "go there now", "far away now"]
    texts = [f"{generate_text(n, 30)} {endings[n % 3]}" for n in range(300)]
    spans = [
        [{"start": len(text) - 11, "end": len(text) - 4}] * (n % 3 == 0)
        for n, text in enumerate(texts)
    ]
    model = fit_toxicity(
        documents(spark, texts),
        labels(spark, spans, "array<struct<start: int, end: int>>"),
    )
    tagged = collect_dicts(
        tag_toxicity(
            documents(spark, [f"bake {ending}" for ending in endings]), model
        ).orderBy("doc_id")
    )
    assert list(map(marked, tagged)) == [["go away"], [], []]


def test_edge_case_and_long_clean_texts_are_not_tagged(awkward, model):
    tagged = collect_dicts(tag_toxicity(awkward, model))
    assert len(tagged) == awkward.count()
    assert all(
        0 <= row["toxicity"] < 0.1
        and row["toxic_spans"] == []
        and row["score"] == "theirs"
        for row in tagged
    )


@pytest.mark.parametrize(
    "given",
    [[], [None], [0, 0], [1, 1]],
    ids=["empty", "unlabelled", "clean", "no cues"],
)
def test_tags_nothing_without_toxic_training_examples(spark, given):
    docs = documents(spark, [None, "text"][: len(given)])
    assert collect_tuples(
        tag_toxicity(docs, fit_toxicity(docs, labels(spark, given))), "toxic_spans"
    ) == [([],)] * len(given)


def test_scores_agree_with_held_out_labels(spark, corpus_dir):
    labels_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(corpus_dir, "labels")
    }
    held_out_rows = [
        row
        for row in collect_dicts(queries.toxicity_scores(spark, corpus_dir))
        if row["held_out"]
    ]
    assert (
        np.mean(
            [
                row["predicted"]
                for row in held_out_rows
                if labels_by_doc_id.get(row["doc_id"]) == 1
            ]
        )
        >= 0.6
    )
    assert (
        np.mean(
            [
                row["predicted"]
                for row in held_out_rows
                if labels_by_doc_id.get(row["doc_id"]) == 0
            ]
        )
        <= 0.05
    )
