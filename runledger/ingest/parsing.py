"""Parse message payloads into record fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    is_valid_utf8,
    struct,
    when,
)
from pyspark.sql.types import DataType

from runledger.functions.json_text import (
    JSON_OPTIONS,
    boolean_member,
    ends_at_first_brace,
    is_json_object,
    number_member,
)
from runledger.functions.times import parse_iso_timestamp
from runledger.plans.barriers import pushdown_barrier
from runledger.schema import BOOLEAN, DOUBLE, RECORD_FIELDS, RECORD_TYPES, TEXT, columns


def parse_messages(
    messages: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    added: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Parse `fields` and any `added` fields from `payload` into new columns of a batch or streaming DataFrame.

    Malformed input never raises: anything other than one complete UTF-8 JSON object yields all-null fields.
    Unknown keys are dropped and duplicate keys take the last value. On a type mismatch, a string field gets the
    value's JSON text, and a number or boolean field is null.

    A typical message is parsed once. It is reparsed only if it might have trailing content or a mistyped or
    infinite value.
    """
    text = col("payload").cast("string")
    parsed = col("_parsed")
    types = {name: RECORD_TYPES[name] for name in fields} | dict(added or {})
    schema = columns(**types, _doubtful=TEXT)
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_doubtful"}
    parse_ok = parsed["_doubtful"].isNull()
    is_well_formed = (
        parse_ok & ends_at_first_brace(text) & is_valid_utf8(text)
    ) | is_json_object(text)

    values = {name: parsed[name] for name in types}
    for name, value in values.items():
        if types[name] == DOUBLE:
            skip_reparse = value.isNull() | (parse_ok & (F.abs(value) != float("inf")))
            values[name] = when(skip_reparse, value).otherwise(
                number_member(text, name)
            )
        elif types[name] == BOOLEAN:
            values[name] = when(value.isNull() | parse_ok, value).otherwise(
                boolean_member(text, name)
            )
    record = when(
        is_well_formed, struct(*[value.alias(name) for name, value in values.items()])
    )

    # `inline` blocks predicate pushdown. With a plain projection, filters would be pushed down and would reparse
    # the payload for every field that they reference.
    return (
        messages.withColumn("_parsed", from_json(text, schema, options))
        .withColumn("_record", record)
        .select(*messages.columns, inline(array("_record")))
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Parse `timestamp` into `event_time`, dropping records where it is missing or unparseable."""
    parsed = records.withColumn(
        "event_time", pushdown_barrier(parse_iso_timestamp(col("timestamp")))
    )
    return parsed.filter(col("event_time").isNotNull())
