"""Export stored records as JSON messages."""

from pyspark.sql import DataFrame

from runledger.functions.json_text import encode_object
from runledger.schema import RECORD_FIELDS, STORAGE_SORT_KEYS


def export_json_lines(records: DataFrame, output_dir: str) -> DataFrame:
    """Write records to a new directory as UTF-8 JSON lines that round-trip all nine fields exactly.

    Returns each `message` with the key columns of its source row.
    """
    messages = records.select(
        *STORAGE_SORT_KEYS, "run_id", encode_object(*RECORD_FIELDS).alias("message")
    )
    messages.select("message").write.text(output_dir)
    return messages
