"""Record validation rules, defined as column expressions that callers can extend or replace."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from runledger.functions.numbers import float_text
from runledger.functions.text import is_non_empty, is_known_code_version
from runledger.functions.times import parse_iso_timestamp
from runledger.ingest.parsing import parse_messages
from runledger.schema import RECORD_FIELDS

# Exclusive bounds for a plausible result value.
LOWER_BOUND, UPPER_BOUND = -100.0, 100.0

# The fields that the standard rules read.
CHECKED_FIELDS = ("cell_name", "run_id", "value")


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule that fails when `condition` is true. The error is `message`, falling back to `name`."""

    name: str
    condition: Column
    message: Column | None = None

    @property
    def is_broken(self) -> Column:
        return coalesce(self.condition, lit(False))

    @property
    def error(self) -> Column:
        name = lit(self.name)
        return when(
            self.condition,
            name if self.message is None else coalesce(self.message, name),
        )


def required(field: str) -> Rule:
    """Require a string field to be non-null and non-empty."""
    return Rule(f"missing {field}", ~is_non_empty(field))


def value_between(lower: float, upper: float) -> Rule:
    """Require `value` to be strictly between the bounds. NaN fails because Spark orders it above all numbers."""
    value = col("value")
    message = format_string("value %s out of expected range", float_text(value))
    return Rule("out of range", ~((value > lower) & (value < upper)), message)


def traceable_code() -> Rule:
    """Require the code version to identify a commit."""
    return Rule("untraceable code", ~is_known_code_version(col("git_sha")))


def readable_time(field: str = "timestamp") -> Rule:
    """Require a field to be an ISO 8601 timestamp with seconds and a time zone."""
    return Rule(f"bad {field}", parse_iso_timestamp(col(field)).isNull())


def standard_rules(
    lower: float = LOWER_BOUND, upper: float = UPPER_BOUND
) -> list[Rule]:
    """Return the default rules in the order their errors are reported."""
    missing_value = Rule("missing value", col("value").isNull())
    return [
        required("cell_name"),
        required("run_id"),
        missing_value,
        value_between(lower, upper),
    ]


def sql_rules(conditions: Mapping[str, str]) -> list[Rule]:
    """Build rules from a mapping of error messages to SQL failure conditions."""
    return [Rule(error, expr(condition)) for error, condition in conditions.items()]


def _resolve_rules(rules: Sequence[Rule] | None) -> Sequence[Rule]:
    return standard_rules() if rules is None else rules


def is_valid(rules: Sequence[Rule] | None = None) -> Column:
    """Return a non-null boolean column that is true when a record passes every rule."""
    return ~reduce(or_, (rule.is_broken for rule in _resolve_rules(rules)), lit(False))


def error_count(rules: Sequence[Rule] | None = None) -> Column:
    return sum((rule.is_broken.cast("int") for rule in _resolve_rules(rules)), lit(0))


def error_text(rules: Sequence[Rule] | None = None) -> Column:
    """Return a record's errors as a comma-separated string, empty if the record is valid."""
    return concat_ws(", ", *[rule.error for rule in _resolve_rules(rules)])


def validate(records: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add the validation result columns `is_valid`, `error_count` and `error`."""
    rules = _resolve_rules(rules)
    result_columns = {
        "is_valid": is_valid(rules),
        "error_count": error_count(rules),
        "error": error_text(rules),
    }
    return records.withColumns(result_columns)


def valid_records(
    messages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return the messages that pass the standard rules, with at least `fields` parsed."""
    return parse_messages(messages, [*fields, *CHECKED_FIELDS]).filter(is_valid())


def rule_impact(records: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Measure the impact of switching to a rule set in a single pass.

    Returns one row per rule, counting the records that fail it (`failed`), fail only that rule (`failed_alone`),
    and fail it but pass the standard rules (`newly_rejected`).
    """
    rules = _resolve_rules(rules)
    results = records.select(
        array(*[rule.is_broken for rule in rules]).alias("broken"),
        (error_count(rules) == 1).alias("breaks_one"),
        is_valid().alias("was_valid"),
    )
    rule_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(col("broken")[index]).alias("failed"),
            count_if(col("broken")[index] & col("breaks_one")).alias("failed_alone"),
            count_if(col("broken")[index] & col("was_valid")).alias("newly_rejected"),
        )
        for index, rule in enumerate(rules)
    ]
    return results.agg(array(*rule_counts).alias("rules")).select(inline("rules"))
