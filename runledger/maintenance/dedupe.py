"""Removal of duplicate records caused by replayed batches and retried sends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from runledger.functions.aggregates import row_count
from runledger.operators.grouping import aggregate_by
from runledger.schema import RECORD_FIELDS, STORAGE_SORT_KEYS


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return each distinct record with the version and position of its first occurrence and its number of `copies`.

    Uses an aggregation rather than a window so that heavily duplicated records are combined map-side, before
    the shuffle.
    """
    # Include the value in the struct because grouping would normalise the first occurrence's -0.0 to 0.0.
    first = F.min(struct(*STORAGE_SORT_KEYS, "value")).alias("first")
    return (
        aggregate_by(records, RECORD_FIELDS, first, row_count("copies"))
        .withColumns(
            {name: col("first")[name] for name in (*STORAGE_SORT_KEYS, "value")}
        )
        .select(*RECORD_FIELDS, *STORAGE_SORT_KEYS, "copies")
    )
