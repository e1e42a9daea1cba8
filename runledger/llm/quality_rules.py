"""Interpretable quality rules, learned from labelled documents by sequential covering.

Rules are grown and pruned one at a time, as in Cohen, "Fast Effective Rule Induction" (1995), and applied as one
ordered CASE expression over text statistics.
"""

import operator
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from runledger.llm import texts
from runledger.llm.training import collect_ranked, sample_labelled_documents

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_marks": string.punctuation,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_CHARACTERS,
)

# Ratio features available to rules, as (numerator, denominator) statistics.
MEASURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
_COMPARISON_OPERATORS = {">": operator.gt, "<=": operator.le}
# Rejecting a good document costs as much as keeping this many bad ones, which a downstream filter can still catch.
_FALSE_POSITIVE_WEIGHT = 5


class Condition(NamedTuple):
    measure: str
    comparison: str
    threshold: float

    def test(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return _COMPARISON_OPERATORS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first rule whose conditions all hold rejects a document; otherwise it is kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return a column describing the first rule that matches a row's statistics, or null if none does."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            matches = reduce(
                operator.and_,
                [
                    condition.test(_measure_column(condition.measure))
                    for condition in rule
                ],
            )
            case_expr = case_expr.when(matches, " and ".join(map(str, rule)))
        return case_expr


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, which are all 0 for null or empty text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are ignored;
    `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words covered by a word trigram
    that occurs more than once in the text.
    """
    stats = texts.map_texts(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    return docs.withColumn("n_words", stats).withColumns(
        {name: col("n_words")[name] for name in STATISTICS}
    )


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the statistics columns, `base_failed`, `rejected_by` (the matching learned rule, or null) and `kept`.

    Regardless of the learned rules, the base rules reject text with under 50 words or with over half of its words in
    repeated trigrams, so null and empty texts are rejected. Each row is evaluated independently on its full text.
    Existing output columns are overwritten. Duplicate rows and other columns are preserved; empty input returns an
    empty DataFrame.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    rule_columns = {
        "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
        "rejected_by": rules.first_match(),
    }
    evaluated_df = with_statistics(docs).withColumns(rule_columns)
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = 30_000, min_cover: int = 3
) -> DecisionList:
    """Learn rules that reject documents with `label` 0, using at most `max_documents` labelled documents.

    Documents that fail the base rules are excluded from training. A rule's score (true positives minus weighted false
    positives) must be at least `min_cover`. Null labels are ignored, and the list is empty if there are no bad
    examples. Ties are broken by the shortest rule, then by the widest margin around the first threshold.
    """
    sample_df = apply_rules(
        sample_labelled_documents(docs, labels, max_documents), DecisionList()
    ).filter(~col("base_failed"))
    measures = [_measure_column(name).alias(name) for name in MEASURES]
    columns = collect_ranked(
        sample_df.select(
            "rank", (col("label").cast("int") == 0).alias("bad"), *measures
        )
    )
    examples = np.rec.fromarrays(
        [np.asarray(values) for values in columns.values()], names=list(columns)
    )
    return DecisionList(tuple(_sequential_covering(examples, min_cover)))


def _sequential_covering(examples: np.ndarray, min_cover: int) -> Iterator[Rule]:
    """Grow and prune a rule per candidate first condition, yield the best, drop the examples it covers, and repeat."""
    while True:
        prune_mask = np.arange(len(examples)) % 3 == 2
        grow_set, prune_set = examples[~prune_mask], examples[prune_mask]
        candidates = [
            _prune_rule(_grow_rule(condition, grow_set), prune_set)
            for condition in _candidate_conditions(grow_set)
        ]
        rule = max(
            candidates,
            key=lambda candidate: (_score_rule(candidate, examples), -len(candidate)),
            default=None,
        )
        if not rule or _score_rule(rule, examples) < min_cover:
            return
        yield rule
        examples = examples[~_coverage_mask(rule, examples)]


def _measure_column(name: str) -> Column:
    numerator, denominator = MEASURES[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def _coverage_mask(rule: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return np.all(
        [condition.test(examples[condition.measure]) for condition in rule], axis=0
    )


def _score_rule(rule: Rule, examples: np.ndarray) -> int:
    is_bad = examples["bad"][_coverage_mask(rule, examples)]
    return int(is_bad.sum() - _FALSE_POSITIVE_WEIGHT * (~is_bad).sum())


def _grow_rule(first_condition: Condition, examples: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good example or no gain remains."""
    rule = (first_condition,)
    while candidates := _candidate_conditions(examples[_coverage_mask(rule, examples)]):
        rule += (candidates[0],)
    return rule


def _candidate_conditions(examples: np.ndarray) -> list[Condition]:
    """Return the best condition per measure and comparison if its gain is positive, sorted by descending gain."""
    if examples["bad"].all() or not examples["bad"].any():
        return []
    splits = sorted(
        (
            _find_best_split(examples, name, op)
            for name in MEASURES
            for op in _COMPARISON_OPERATORS
        ),
        reverse=True,
    )
    return [condition for gain, _, condition in splits if gain > 0]


def _find_best_split(
    examples: np.ndarray, measure: str, comparison: str
) -> tuple[float, float, Condition]:
    """Return (gain, relative margin, condition) for the midpoint threshold with the highest FOIL gain."""
    order = np.argsort(examples[measure])[:: -1 if comparison == ">" else 1]
    values = examples[measure][order]
    true_positives = np.cumsum(examples["bad"][order])
    precision = np.maximum(true_positives, 1) / (
        true_positives + _FALSE_POSITIVE_WEIGHT * np.cumsum(~examples["bad"][order])
    )
    gains = np.where(
        values[1:] != values[:-1],
        (true_positives * np.log(precision / precision[-1]))[:-1],
        0,
    )
    split_idx = gains.argmax()
    last_covered, first_uncovered = values[split_idx : split_idx + 2].tolist()
    margin = abs(last_covered - first_uncovered) / (last_covered + first_uncovered or 1)
    return (
        gains[split_idx],
        margin,
        Condition(measure, comparison, (last_covered + first_uncovered) / 2),
    )


def _prune_rule(rule: Rule, examples: np.ndarray) -> Rule:
    """Return the rule prefix that scores best on the held-out pruning set, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(prefixes, key=lambda prefix: _score_rule(prefix, examples))


def _compute_statistics(batch: pa.Array) -> pa.Array:
    words = texts.words(batch)
    data, text_offsets = words.data, words.origins
    candidate_positions = np.flatnonzero(
        ~texts.byte_lookup_table(b" " + string.ascii_lowercase.encode()).take(data)
    )

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                candidate_positions[
                    texts.byte_lookup_table(byte_values)[data[candidate_positions]]
                ],
                text_offsets,
            )
        )

    lines = texts.runs(data, text_offsets, data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_text_ids = lines.owners[has_word]
    _, duplicate_lines = _find_duplicate_pairs(lines.hashes()[has_word], line_text_ids)

    trigram_starts, trigram_hashes = texts.window_hashes(words, words.hashes(), 3)
    repeat_starts = trigram_starts[
        np.concatenate(
            _find_duplicate_pairs(trigram_hashes, words.owners[trigram_starts])
        )
    ]
    in_repeat = np.zeros(len(words.starts), np.int64)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = 1

    return texts.struct_array(
        n_words=words.counts,
        word_chars=texts.reduce_segments(words.ends - words.starts, words.bounds)
        - count_bytes(bytes(range(0x80, 0xC0))),
        n_lines=np.bincount(line_text_ids, minlength=len(batch)),
        n_dup_lines=np.bincount(line_text_ids[duplicate_lines], minlength=len(batch)),
        n_repeat_words=texts.reduce_segments(in_repeat, words.bounds),
        **{
            name: count_bytes(chars.encode())
            for name, chars in _COUNTED_CHARACTERS.items()
        },
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicate hashes within each text; n equal hashes produce n - 1 chained pairs."""
    keys = texts.extend_hashes(hashes, text_ids)
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[ties], order[ties + 1]
