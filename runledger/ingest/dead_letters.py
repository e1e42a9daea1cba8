"""Build dead-letter records for messages that fail validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DataType

from runledger.functions.json_text import encode_object
from runledger.functions.times import format_utc_timestamp
from runledger.ingest.parsing import parse_messages
from runledger.ingest.validation import Rule, error_text, is_valid
from runledger.schema import POSITION, RECORD_FIELDS


def check_messages(
    messages: DataFrame,
    rules: Sequence[Rule] | None = None,
    added: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Parse and validate messages, adding `is_valid`. Only rejected rows keep their `payload` and have an `error`."""
    is_rejected = ~col("is_valid")
    error_cols = {
        "error": when(is_rejected, error_text(rules)),
        "payload": when(is_rejected, col("payload")),
    }
    return (
        parse_messages(messages, added=added)
        .withColumn("is_valid", is_valid(rules))
        .withColumns(error_cols)
    )


def dead_letters(
    validated: DataFrame, stream_id: str, batch_id: Column, failed_at: Column
) -> DataFrame:
    """Build rows for the dead-letter table from the output of `check_messages`."""
    return validated.filter(~col("is_valid")).withColumns(
        {
            "original_record": struct(*RECORD_FIELDS),
            "stream_id": lit(stream_id),
            "batch_id": batch_id.cast("string"),
            "failed_at": format_utc_timestamp(failed_at),
        }
    )


def as_messages(dead_letters_df: DataFrame) -> DataFrame:
    """Serialize dead letters as JSON for the dead-letter topic, adding each record's source partition and offset."""
    record = col("original_record").withField("offset", col("msg_offset"))
    record = record.withField("partition", col("msg_partition")).alias(
        "original_record"
    )
    payload = encode_object(record, "error", "batch_id", "failed_at").cast("binary")
    return dead_letters_df.select(*POSITION, "source_file", payload.alias("payload"))
