"""Tests for the learned quality rules and quality classifier using clean and corrupted synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from runledger.llm import queries, texts
from runledger.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    build_word_vectors,
)
from runledger.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_rules,
    learn_rules,
)
from runledger.llm.training import fit_temperature
from runledger.sql_files import load_sql_statements
from tests.comparison import assert_matches_sql
from tests.llm.plain import generate_text, compute_text_statistics
from tests.llm.tables import documents, labels, read_sample_table
from tests.rows import collect_dicts, collect_tuples

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(np.repeat(text.split()[:12], 9)),
]


def make_labelled_examples(seeds, corruptions=TEXT_CORRUPTIONS):
    """Return synthetic texts and labels. Texts whose seed is a multiple of 3 are corrupted and labelled 0."""
    example_texts = [
        (
            generate_text(n, 80)
            if n % 3
            else corruptions[n // 3 % len(corruptions)](generate_text(n, 80))
        )
        for n in seeds
    ]
    return example_texts, [int(n % 3 > 0) for n in seeds]


def test_statistics_match_python_reference(awkward):
    rows = collect_dicts(apply_rules(awkward, DecisionList()))
    assert len(rows) == awkward.count()
    for row in rows:
        assert compute_text_statistics(row["text"]).items() <= row.items()
        assert (row["kept"], row["label"]) == (row["n_words"] > 1000, "theirs")


def test_base_rules_enforce_exact_thresholds(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join([*map(str, range(num_distinct)), *["again"] * num_repeated])

    result_df = apply_rules(
        documents(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
        ),
        DecisionList(),
    )
    assert [
        failed for _, failed in collect_tuples(result_df, "doc_id", "base_failed")
    ] == [True, False, False, True]


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        ((Condition("digit_share", ">", 0.5),), (Condition("word_length", "<=", 3),))
    )
    result_df = apply_rules(documents(spark, ["1 2", "a b", "longer words"]), rules)
    assert collect_tuples(result_df, "doc_id", "rejected_by") == [
        (0, "digit_share > 0.5"),
        (1, "word_length <= 3"),
        (2, None),
    ]


def test_learns_one_rule_per_corruption_despite_label_noise(spark):
    train_texts, train_labels = make_labelled_examples(range(300), TEXT_CORRUPTIONS[:2])
    train_labels[1], train_labels[2] = 0, None
    rules = learn_rules(documents(spark, train_texts), labels(spark, train_labels))
    held_out_texts, expected = make_labelled_examples(
        range(300, 390), TEXT_CORRUPTIONS[:2]
    )
    assert len(rules.rules) == 2
    assert [
        is_kept
        for _, is_kept in collect_tuples(
            apply_rules(documents(spark, held_out_texts), rules), "doc_id", "kept"
        )
    ] == expected


def test_learns_conjunction_when_no_single_feature_separates_classes(spark):
    transforms = [
        str,
        TEXT_CORRUPTIONS[0],
        TEXT_CORRUPTIONS[1],
        lambda text: TEXT_CORRUPTIONS[0](TEXT_CORRUPTIONS[1](text)),
    ]
    docs_df = documents(
        spark, [transforms[n % 4](generate_text(n, 80)) for n in range(200)]
    )
    (rule,) = learn_rules(
        docs_df, labels(spark, [int(n % 4 < 3) for n in range(200)])
    ).rules
    assert len(rule) == 2 and "capital_share" in {
        condition.measure for condition in rule
    }


def test_classifier_generalizes_to_held_out_texts_and_scores_edge_cases(spark, awkward):
    train_texts, train_labels = make_labelled_examples(range(450))
    model = fit_quality_model(
        documents(spark, train_texts), labels(spark, train_labels)
    )
    held_out_texts, expected = make_labelled_examples(range(450, 600))
    _, scores = zip(
        *collect_tuples(
            score_quality(documents(spark, held_out_texts), model), "doc_id", "quality"
        )
    )
    assert np.mean((np.array(scores) >= 0.5) == expected) >= 0.98

    scored_rows = collect_dicts(score_quality(awkward, model))
    score_by_text = {row["text"]: row["quality"] for row in scored_rows}
    assert len(scored_rows) == awkward.count() and all(
        0 <= row["quality"] <= 1 for row in scored_rows
    )
    assert score_by_text[None] == pytest.approx(score_by_text[""])
    assert max(scored_rows, key=lambda row: len(row["text"] or ""))["quality"] > 0.5


def test_distinguishes_gibberish_from_frequent_words_despite_hash_prefix_collisions(
    spark,
):
    def compute_hash_prefixes(words):
        return (
            texts.terms(pa.array(words), with_marks=True).hashes() >> np.uint64(49)
        ).tolist()

    train_texts, train_labels = make_labelled_examples(range(150))
    model = fit_quality_model(
        documents(spark, train_texts), labels(spark, train_labels)
    )
    # Generate enough synthetic gibberish to collide with the hash prefix of every frequent word.
    gibberish = [f"zq{n}" for n in range(400_000)]
    frequent_words = "ba ke lo mi nu ra se ti vo zu".split()
    gibberish_by_prefix = dict(zip(compute_hash_prefixes(gibberish), gibberish))
    docs_df = documents(
        spark,
        [
            " ".join(frequent_words),
            " ".join(
                gibberish_by_prefix[prefix]
                for prefix in compute_hash_prefixes(frequent_words)
            ),
        ],
    )
    (first_score,), (second_score,) = collect_tuples(
        score_quality(docs_df, model), "quality"
    )
    assert first_score != pytest.approx(second_score, rel=1e-12)


def test_frequent_words_get_dedicated_vectors_and_oov_words_get_fallbacks(spark):
    words = [f"w{n}" for n in range(40_000)]
    docs_df = documents(spark, [" ".join(words)] * 2 + [" ".join(words[:3])])
    assert build_word_vectors(docs_df).any(axis=1).sum() > 0.99 * len(words)
    small_vocab_model = fit_quality_model(docs_df, labels(spark, []), max_words=3)
    assert set(small_vocab_model.vocabulary) == set(
        texts.terms(pa.array(words[:3]), with_marks=True).hashes()
    )
    assert small_vocab_model.vectors[3:].any(axis=1).sum() > 20_000


def test_word_vectors_are_independent_of_partitioning(awkward):
    assert np.allclose(
        build_word_vectors(awkward.coalesce(1)),
        build_word_vectors(awkward.repartition(3)),
        atol=1e-6,
    )


@pytest.mark.parametrize(
    "given", [[], [None], [1, 1]], ids=["empty", "unlabelled", "one class"]
)
def test_rejects_nothing_without_negative_examples(spark, given):
    docs_df = documents(spark, [None, "text"][: len(given)])
    assert learn_rules(docs_df, labels(spark, given)) == DecisionList()
    scores = collect_tuples(
        score_quality(docs_df, fit_quality_model(docs_df, labels(spark, given))),
        "quality",
    )
    assert len(scores) == apply_rules(docs_df, DecisionList()).count() == len(given)
    assert all(score >= 0.5 for (score,) in scores)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    targets = (rng.random(5000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(
        np.stack([0 * logits, 4 * logits], axis=1), targets
    ) == pytest.approx(4, rel=0.1)


def test_classifier_and_rules_agree_with_held_out_labels(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(corpus_dir, "labels")
    }
    scored_rows = collect_dicts(queries.quality_scores(spark, corpus_dir))
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.95
    )

    rule_results_df = queries.quality_rule_results(spark, corpus_dir)
    statement = load_sql_statements("runledger.llm")["base_statistics"]
    assert_matches_sql(rule_results_df, statement, corpus_dir, ("kept", "rejected_by"))
    rule_predictions = dict(
        collect_tuples(rule_results_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    assert (
        np.mean(
            [
                rule_predictions[row["doc_id"]] == true_labels[row["doc_id"]]
                for row in held_out_rows
                if row["doc_id"] in rule_predictions
            ]
        )
        >= 0.95
    )
