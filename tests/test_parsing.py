"""Tests for parsing message payloads into record fields and serializing records back to JSON."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from runledger.ingest import queries
from runledger.ingest.export import export_json_lines
from runledger.ingest.parsing import parse_messages
from runledger.quality.profiles import payload_schema_drift
from runledger.schema import RECORD_FIELDS
from tests.rows import (
    dataset,
    collect_dicts,
    letter,
    message,
    messages,
    payload,
    record,
    collect_tuples,
    write_tables,
)

NULL_RECORD = dict.fromkeys(RECORD_FIELDS)

# Synthetic malformed payloads.
UNPARSABLE_PAYLOADS = {
    "null": None,
    "empty": b"",
    "text": b"not json",
    "array": b'[{"cell_name": "a"}]',
    "number": b"12",
    "JSON null": b"null",
    "cut short": payload()[:-9],
    "text after the object": payload() + b" trailing",
    "two objects": payload() + payload(),
    "two objects and a comma": payload() + b"," + payload(),
    "stray brace": payload() + b"}",
    "not UTF-8": b'{"cell_name": "\xff\xfe", "value": 1}',
    "cut short after a bad value": b'{"cell_name": "a", "value": "x", "tool": ',
}

PARTIAL_RECORD_CASES = {
    b"{}": {},
    b' {"cell_name": "a"}\n': {"cell_name": "a"},
    b'{"Cell_Name": "a", "extra": {"tool": "b"}, "value": 2}': {"value": 2.0},
    b'{"cell_name": "a}b", "tool": null}': {"cell_name": "a}b"},
    b'{"cell_name": "\\u00e9\\"\\n"}': {"cell_name": 'é"\n'},
    b'{"tool": "a", "tool": "b", "metric": "c", "metric": null}': {"tool": "b"},
    b'{"tool_version": 7.4, "tool": true}': {"tool_version": "7.4", "tool": "true"},
    b'{"cell_name": {"slot": 7}, "tool": [1, "a"]}': {
        "cell_name": '{"slot":7}',
        "tool": '[1,"a"]',
    },
    b'{"value": "1.5", "tool": "a"}': {"tool": "a"},
    b'{"value": {"tool": "inner"}, "metric": "a"}': {"metric": "a"},
    b'{"value": [1], "tool": "a"}': {"tool": "a"},
    b'{"value": true}': {},
    b'{"value": "INF"}': {},
    b'{"value": 1, "value": "x"}': {},
    b'{"value": "x", "value": 3}': {"value": 3.0},
    b'{"value": Infinity}': {"value": math.inf},
    b'{"value": "-Infinity"}': {"value": -math.inf},
    b'{"value": 1e999}': {"value": math.inf},
}


def parse_payloads(spark, payloads):
    messages_df = messages(
        spark,
        *[message(offset, payload=content) for offset, content in enumerate(payloads)],
    )
    return collect_dicts(
        parse_messages(messages_df).orderBy("msg_offset").select(*RECORD_FIELDS)
    )


def test_parses_all_fields_of_complete_record(spark):
    assert parse_payloads(spark, [payload()]) == [record()]


def test_malformed_payloads_parse_to_null_fields(spark):
    assert dict(
        zip(UNPARSABLE_PAYLOADS, parse_payloads(spark, UNPARSABLE_PAYLOADS.values()))
    ) == dict.fromkeys(UNPARSABLE_PAYLOADS, NULL_RECORD)


def test_unexpected_keys_and_values_do_not_affect_other_fields(spark):
    expected = {
        content: NULL_RECORD | fields
        for content, fields in PARTIAL_RECORD_CASES.items()
    }
    assert (
        dict(zip(PARTIAL_RECORD_CASES, parse_payloads(spark, PARTIAL_RECORD_CASES)))
        == expected
    )


def test_parses_quoted_and_unquoted_nan(spark):
    assert all(
        math.isnan(row["value"])
        for row in parse_payloads(spark, [b'{"value": NaN}', b'{"value": "NaN"}'])
    )


def test_long_strings_are_not_truncated(spark):
    name = "long" * 500_000
    assert parse_payloads(spark, [payload(cell_name=name, notes="x" * 1_000_000)]) == [
        record(cell_name=name)
    ]


@pytest.mark.parametrize("fields", [["cell_name"], ["value", "tool"]])
def test_parsing_field_subset_matches_full_parse(spark, fields):
    payloads = [*UNPARSABLE_PAYLOADS.values(), *PARTIAL_RECORD_CASES]
    messages_df = messages(
        spark,
        *[message(offset, payload=content) for offset, content in enumerate(payloads)],
    )
    columns = ["msg_offset", *fields]
    assert collect_tuples(
        parse_messages(messages_df, fields), *columns
    ) == collect_tuples(parse_messages(messages_df), *columns)


RECORD_STRATEGY = st.fixed_dictionaries(
    {
        name: st.floats(-100, 100) if name == "value" else st.none() | st.text()
        for name in RECORD_FIELDS
    }
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(drawn=st.lists(RECORD_STRATEGY, min_size=5, max_size=10))
def test_json_lines_export_round_trips(spark, tmp_path_factory, drawn):
    records = [
        *drawn,
        record(cell_name=' a"\\\r\n\u2028', tool="", metric=None, value=5e-324),
        record(),
        record(),
    ]
    output_dir = str(tmp_path_factory.mktemp("export") / "lines")
    exported_df = export_json_lines(dataset(spark, records), output_dir)

    lines_df = spark.read.text(output_dir).select(
        col("value").cast("binary").alias("payload")
    )
    assert collect_tuples(parse_messages(lines_df), *RECORD_FIELDS) == collect_tuples(
        dataset(spark, records), *RECORD_FIELDS
    )
    for offset, text in collect_tuples(exported_df, "msg_offset", "message"):
        assert list(json.loads(text).items()) == [
            (name, records[offset][name]) for name in RECORD_FIELDS
        ]


def test_dead_letter_messages_include_record_position_and_error(spark, tmp_path):
    dead_letters = [
        letter(1, value=250.0, cell_name='"é"'),
        letter(2, **NULL_RECORD),
        letter(2, **NULL_RECORD),
    ]
    dlq_messages = collect_tuples(
        queries.dead_letter_messages(
            spark, write_tables(tmp_path, dead_letters=dead_letters)
        )
    )
    assert [json.loads(text) for _, _, text in dlq_messages] == [
        {
            "original_record": row["original_record"]
            | {"offset": row["msg_offset"], "partition": 9},
            **{name: row[name] for name in ("error", "batch_id", "failed_at")},
        }
        for row in dead_letters
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"value": 1, "value": "1", "Value": NaN, "deep": {"value": [1]}, "": null}',
        b'{"value": "NaN", "\\u0064eep": [], "flag": false}',
        *UNPARSABLE_PAYLOADS.values(),
    ]
    messages_df = messages(
        spark,
        *[message(offset, payload=content) for offset, content in enumerate(payloads)],
    )
    assert collect_tuples(
        payload_schema_drift(messages_df),
        "json_key",
        "json_type",
        "messages",
        "in_schema",
    ) == [
        ("", "null", 1, False),
        ("Value", "number", 1, False),
        ("deep", "array", 1, False),
        ("deep", "object", 1, False),
        ("flag", "boolean", 1, False),
        ("value", "string", 2, True),
    ]
