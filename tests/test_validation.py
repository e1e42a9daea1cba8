"""Tests for the validation rules that route records to the dataset or dead-letter table, and their error messages."""

import math
import random
import struct

from pyspark.sql.functions import col, concat, lit

from runledger.functions.numbers import float_text
from runledger.ingest.validation import (
    Rule,
    required,
    rule_impact,
    standard_rules,
    validate,
)
from tests.rows import dataset, make_dataframe, collect_tuples

VALIDATION_CASES = [
    ({}, ""),
    ({"value": 99.9999}, ""),
    ({"value": -99.9999}, ""),
    ({"value": 0.0, "cell_name": "  ", "run_id": " "}, ""),
    (
        {
            "tool": None,
            "tool_version": "",
            "metric": None,
            "timestamp": "soon",
            "git_sha": None,
        },
        "",
    ),
    ({"cell_name": ""}, "missing cell_name"),
    ({"run_id": None}, "missing run_id"),
    ({"value": None}, "missing value"),
    ({"value": 100.0}, "value 100.0 out of expected range"),
    ({"value": -100.0}, "value -100.0 out of expected range"),
    ({"value": math.nan}, "value nan out of expected range"),
    ({"value": -math.inf}, "value -inf out of expected range"),
    (
        {"run_id": "", "value": 1e7},
        "missing run_id, value 10000000.0 out of expected range",
    ),
    (
        {"cell_name": None, "run_id": None, "value": None},
        "missing cell_name, missing run_id, missing value",
    ),
]


def test_errors_are_reported_in_rule_order(spark):
    validated_df = validate(dataset(spark, [fields for fields, _ in VALIDATION_CASES]))
    assert collect_tuples(
        validated_df, "msg_offset", "is_valid", "error_count", "error"
    ) == [
        (offset, not error, len(error.split(", ")) if error else 0, error)
        for offset, (_, error) in enumerate(VALIDATION_CASES)
    ]


def test_float_text_uses_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        1e-4,
        9.9e-5,
        1e16,
        9999999999999998.0,
        2e23,
        -2.5e20,
        1.7976931348623157e308,
        math.inf,
    ]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(1000)]
    values += [round(rng.uniform(-1, 1) * 10 ** (i % 20), i % 7) for i in range(1000)]
    formatted_df = make_dataframe(
        spark, "place int, value double", enumerate(values)
    ).select("place", float_text(col("value")))
    assert collect_tuples(formatted_df) == list(enumerate(map(repr, values)))


def test_supports_custom_bounds_rules_and_error_messages(spark):
    retired_tool_rule = Rule(
        "retired tool", col("tool") == "Old", concat("tool", lit(" is retired"))
    )
    records_df = dataset(
        spark, [{"value": 150.0}, {"value": -1.0}, {"tool": "Old"}, {"tool": None}]
    )
    assert collect_tuples(
        validate(records_df, [*standard_rules(0, 200), retired_tool_rule]),
        "msg_offset",
        "error",
    ) == [
        (0, ""),
        (1, "value -1.0 out of expected range"),
        (2, "Old is retired"),
        (3, ""),
    ]


def test_rule_impact_distinguishes_new_from_existing_rejections(spark):
    records_df = dataset(
        spark, [{}, {"metric": ""}, {"metric": None, "value": 500.0}, {"value": 60.0}]
    )
    assert collect_tuples(
        rule_impact(records_df, [*standard_rules(-50, 50)[2:], required("metric")])
    ) == [
        ("missing metric", 2, 1, 1),
        ("missing value", 0, 0, 0),
        ("out of range", 2, 1, 1),
    ]
