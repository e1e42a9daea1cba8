"""Profiling of producer data, including fields that the schema drops or validation does not check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    is_valid_utf8,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    sha2,
    when,
)

from runledger.functions.aggregates import row_count, sums
from runledger.functions.json_text import is_json_object, member_types, outline
from runledger.plans.literals import literal_dataframe
from runledger.schema import RECORD_FIELDS, RECORD_TYPES, TEXT

_TEXT_FIELDS = [name for name, data_type in RECORD_TYPES.items() if data_type == TEXT]


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each string field: null, empty, padded and non-ASCII counts, exact distinct count and max length."""
    unpivoted = records.unpivot([], _TEXT_FIELDS, "field_name", "text").withColumn(
        "rows", lit(1)
    )
    # Add a zero-count placeholder row per field so that every field is reported even for an empty dataset.
    placeholders = [
        {"field_name": name, "text": None, "rows": 0} for name in _TEXT_FIELDS
    ]
    unpivoted = unpivoted.union(
        literal_dataframe(
            records.sparkSession, placeholders, unpivoted.schema.toNullable()
        )
    )
    text = col("text")

    def count_rows_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0)).alias(name)

    return (
        unpivoted.groupBy("field_name", "text")
        .agg(*sums("rows"))
        .groupBy("field_name")
        .agg(
            count_rows_where(text.isNull(), "null_rows"),
            count_rows_where(text == "", "empty_rows"),
            count_rows_where(text.startswith(" ") | text.endswith(" "), "padded_rows"),
            count_rows_where(octet_length(text) > length(text), "non_ascii_rows"),
            count(text).alias("distinct_values"),
            F.max(length(text)).cast("bigint").alias("max_length"),
        )
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times for each top-level key and type in JSON object payloads.

    Payloads are grouped by their structural outline first, so each distinct outline is parsed only once.
    """
    payload_text = col("payload").cast("string")
    stat_columns = ("messages", "first_seen", "last_seen")
    outlines = (
        messages.filter(is_valid_utf8(payload_text))
        .groupBy(outline(payload_text).alias("outline"))
        .agg(
            row_count("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    members = when(is_json_object(col("outline")), member_types(col("outline")))
    return (
        outlines.withColumn("kind", sha2("outline", 256))
        .select("kind", *stat_columns, posexplode(members).alias("place", "member"))
        .groupBy("kind", *stat_columns, "member.json_key")
        .agg(max_by("member.json_type", "place").alias("json_type"))
        .groupBy("json_key", "json_type")
        .agg(
            *sums("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen")
        )
        .withColumn("in_schema", col("json_key").isin(*RECORD_FIELDS))
    )
