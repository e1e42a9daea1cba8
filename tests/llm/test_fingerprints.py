"""Tests for Merkle tree fingerprints: exact duplicate detection by root hash and edit detection by subtree."""

from itertools import product

import pytest

from runledger.llm.fingerprints import (
    find_exact_duplicates,
    locate_edits,
    with_fingerprints,
)
from tests.llm.tables import LONG_TEXT, documents
from tests.rows import collect_dicts, collect_tuples


def edits(spark, old_texts, new_texts):
    return collect_dicts(
        locate_edits(
            *(
                with_fingerprints(documents(spark, texts))
                for texts in (old_texts, new_texts)
            )
        ).orderBy("doc_id")
    )


def cut(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def test_fingerprints_match_iff_texts_match_and_tree_levels_cover_text(awkward):
    rows = collect_dicts(with_fingerprints(awkward))
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert len(rows) == awkward.count()
    assert len(pairs) == len(dict(pairs)) == len({root_hash for _, root_hash in pairs})
    for row in rows:
        section_ends, paragraph_ends, sentence_ends = (
            {node["end"] for node in level} for level in list(row["tree"].values())[1:]
        )
        assert section_ends <= paragraph_ends <= sentence_ends and max(
            section_ends, default=0
        ) == len(row["text"] or "")


def test_tree_is_independent_of_previous_row(spark):
    texts = [
        text
        for pair in product(["a\n", "a\n\r", "a.", "a"], ["\nb", "\r\nb", " b"])
        for text in pair
    ]
    trees_df = with_fingerprints(documents(spark, texts).coalesce(1))
    assert trees_df.select("text", "tree").distinct().count() == len(set(texts))


def test_groups_exact_duplicates(spark):
    groups_df = find_exact_duplicates(
        with_fingerprints(documents(spark, ["a. b", None, "a.  b", "", "a. b"]))
    )
    assert collect_tuples(groups_df, "doc_id", "first_id", "copies") == [
        (0, 0, 2),
        (1, 1, 2),
        (2, 2, 1),
        (3, 1, 2),
        (4, 0, 2),
    ]


def test_locates_edits_at_sentence_granularity(spark):
    old_text = "Title é🙂\n\nOne. Two. Three.\nFour! Five?\n\nSix."
    new_text = "Title é🙂\n\nA new line\nOne. Second. Three.\nFour! Five?\n\nSix."
    (row,) = edits(spark, [old_text, "same"], [new_text, "same"])
    assert (cut(old_text, row["removed"]), cut(new_text, row["added"])) == (
        ["Two. "],
        ["A new line\n", "Second. "],
    )
    assert row["likeness"] == pytest.approx(
        2 * (len(old_text) - 5) / (len(old_text) + len(new_text))
    )


def test_insertion_in_long_text_yields_single_added_span(spark):
    offset = LONG_TEXT.index("\n", 500_000) + 1
    new_text = f"{LONG_TEXT[:offset]}Inserted.\n{LONG_TEXT[offset:]}"
    (row,) = edits(spark, [LONG_TEXT], [new_text])
    assert (row["removed"], row["added"]) == (
        [],
        [{"start": offset, "end": offset + 10}],
    )


def test_locate_edits_handles_moved_repeated_and_missing_text(spark):
    moved, repeated, emptied, inserted = edits(
        spark, ["a\nb\n", "x. ", "gone"], ["b\na\n", "x. x. x. ", None, "new"]
    )
    assert (moved["likeness"], moved["removed"], moved["added"]) == (1, [], [])
    assert (repeated["likeness"], repeated["added"]) == (0.5, [{"start": 3, "end": 9}])
    assert (emptied["likeness"], emptied["removed"]) == (0, [{"start": 0, "end": 4}])
    assert (inserted["likeness"], inserted["added"]) == (0, [{"start": 0, "end": 3}])
    assert edits(spark, [], []) == []
