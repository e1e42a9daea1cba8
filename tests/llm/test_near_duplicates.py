"""Tests for near-duplicate detection against a brute-force pairwise reference."""

import random
from collections import Counter

import pytest

from runledger.llm import queries
from runledger.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from runledger.llm.sketches import SimilarityConfig
from runledger.sql_files import load_sql_statements
from tests.comparison import assert_matches_sql
from tests.llm.plain import find_duplicate_clusters, shingles
from tests.llm.tables import EDGE_CASE_DOCUMENT_TEXTS, LONG_TEXT, documents
from tests.rows import collect_dicts, collect_tuples


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts():
    rng = random.Random(1)
    texts = [
        apply_random_edits(
            make_numbered_words("family", 0, 200), rng.choice([0, 1, 2, 3, 6, 7]), rng
        )
        for _ in range(150)
    ]
    texts += [
        f"{make_numbered_words('passage', 0, 60)} {make_numbered_words(f'own{n}x', 0, rng.randint(8, 60))}"
        for n in range(120)
    ]
    texts += [make_numbered_words("chain", 12 * n, 12 * n + 100) for n in range(25)]
    for size in (3, 30, 300, 3000):
        texts += [
            make_numbered_words(f"at{size}x", 0, size + 4),
            make_numbered_words(f"at{size}x", 0, size * 4 // 3 + 4),
        ]
        texts += [
            make_numbered_words(f"below{size}x", 0, size + 4),
            make_numbered_words(f"below{size}x", 0, size * 4 // 3 + 5),
        ]
    texts += ["Few Words", "few\twords ", "words few", "É", "é"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_documents", [512, 12], ids=["one block", "many blocks"])
def test_clusters_match_pairwise_reference(spark, block_documents):
    texts = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), block_documents=block_documents
    )
    expected = find_duplicate_clusters(dict(enumerate(texts)))
    assert collect_tuples(clusters_df) == [
        (n, len(shingles(text)), expected[n], expected[n] == n)
        for n, text in enumerate(texts)
    ]


def test_finds_pairs_across_blocks_without_shared_rare_shingles(spark):
    rng = random.Random(2)
    passages = [make_numbered_words(f"passage{n}x", 0, 40) for n in range(12)]
    texts = [f" own{n} ".join(rng.sample(passages, 6)) for n in range(160)]
    expected = find_duplicate_clusters(dict(enumerate(texts)))
    assert 100 < len(set(expected.values())) < 155
    clusters_df = cluster_near_duplicates(documents(spark, texts), block_documents=8)
    assert dict(collect_tuples(clusters_df, "doc_id", "component_id")) == expected


def test_clusters_and_deduplicates_edge_case_rows(spark, awkward):
    near_duplicate_df = documents(spark, [f"{LONG_TEXT} and a new end"]).selectExpr(
        "doc_id - 5 AS doc_id", "text"
    )
    docs_df = awkward.unionByName(near_duplicate_df, allowMissingColumns=True)
    expected = find_duplicate_clusters(
        {-5: f"{LONG_TEXT} and a new end", **dict(enumerate(EDGE_CASE_DOCUMENT_TEXTS))}
    ) | {None: None}
    cluster_rows = collect_dicts(cluster_near_duplicates(docs_df))
    assert len(cluster_rows) == docs_df.count()
    assert {row["doc_id"]: row["component_id"] for row in cluster_rows} == expected

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")
    ) == Counter(set(expected.values()))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_min_agreement_allows_for_estimation_error():
    assert (
        0.45 < SimilarityConfig().min_agreement / SimilarityConfig().sketch_size < 0.55
    )
    assert SimilarityConfig(percent=100).min_agreement == SimilarityConfig().sketch_size


def test_corpus_clusters_match_sql_reference(spark, corpus_dir):
    statement = load_sql_statements("runledger.llm")["near_duplicates"]
    assert_matches_sql(
        queries.near_duplicates(spark, corpus_dir), statement, corpus_dir
    )
