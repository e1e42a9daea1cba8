"""Tests for the corpus pipeline using synthetic documents with injected low-quality text, duplicates and PII."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runledger.llm import corpus
from tests.llm.plain import generate_text
from tests.llm.tables import documents, labels
from tests.llm.test_quality import TEXT_CORRUPTIONS, make_labelled_examples
from tests.rows import collect_dicts, collect_tuples

EMAIL_ADDRESS = "somebody@mail.example.com"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the texts expected to be retained, keyed by ID."""
    example_texts, quality_labels = make_labelled_examples(range(240))
    texts = [
        *example_texts,
        example_texts[1],
        f"{example_texts[2]} more",
        f"{generate_text(500, 80)} {EMAIL_ADDRESS}",
    ]
    texts += [TEXT_CORRUPTIONS[1](generate_text(501, 80)), "short", None]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, quality_labels).toDF("doc_id", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir, {
        doc_id: texts[doc_id]
        for doc_id in [*np.flatnonzero(quality_labels).tolist(), 242]
    }


def test_outputs_clean_deduplicated_documents_with_pii_redacted(spark, planted):
    data_dir, expected = planted
    tokenizer = Tokenizer.from_file(corpus.tokenizer_path(corpus.BPE_FILE))
    pieces = collect_dicts(corpus_pipeline.run(spark, data_dir))
    actual = {
        row["doc_id"]: tokenizer.decode(np.frombuffer(row["ids"], "<u4")[:-1])
        for row in pieces
    }

    assert len(pieces) == len(expected)
    assert {doc_id for doc_id in expected if actual[doc_id] != expected[doc_id]} == {
        242
    }
    assert EMAIL_ADDRESS not in actual[242] and len(actual[242]) == len(expected[242])


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, planted, awkward, name, stage
):
    result_df = stage(spark, awkward, planted[0])
    assert stage(spark, awkward.limit(0), planted[0]).collect() == []
    if name == "packing":
        assert result_df.filter("piece = 0").count() == awkward.count()
    else:
        assert result_df.dtypes == awkward.dtypes
        assert set() < set(collect_tuples(result_df)) <= set(collect_tuples(awkward))


def test_classifier_stage_filters_low_quality_text_in_isolation(spark, planted):
    texts, quality_labels = make_labelled_examples(range(600, 630))
    filtered_df = corpus_pipeline.filter_by_classifier(
        spark, documents(spark, texts), planted[0]
    )
    assert collect_tuples(filtered_df, "doc_id") == list(
        zip(np.flatnonzero(quality_labels))
    )
