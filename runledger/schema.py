"""Schemas for records and for the tables that store records and their provenance."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source fields are written by the simulator; metadata fields are added by the publisher.
SOURCE_FIELDS = ("cell_name", "tool", "tool_version", "metric", "value", "timestamp")
METADATA_FIELDS = ("run_id", "git_sha", "ingested_at")
RECORD_FIELDS = SOURCE_FIELDS + METADATA_FIELDS

POSITION = ("msg_partition", "msg_offset")
STORAGE_SORT_KEYS = ("delta_version", *POSITION)
CELL_METRIC = ("cell_name", "metric")
VERSION_RUN = ("delta_version", "run_id")

UNKNOWN_CODE_VERSION = "unknown"

RECORDS = "dataset_records"
HISTORY = "dataset_commits"
DEAD_LETTERS = "dead_letters"
LINEAGE = "lineage_index"
OFFSETS = "checkpoint_offsets"
INGESTED_FILES = "taken_files"
LINEAGE_LOG = "lineage_log"
MESSAGES = "topic_messages"
LANDED_FILES = "landed_files"
SPEC_LIMITS = "spec_limits"
CODE_COMMITS = "code_commits"

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Timestamps are stored as raw strings so that records can be forwarded exactly as received.
RECORD_TYPES = {name: DOUBLE if name == "value" else TEXT for name in RECORD_FIELDS}
POSITION_TYPES = dict.fromkeys(POSITION, LONG)

# Supported types for fields added to a store's record schema.
FIELD_KINDS = {"text": TEXT, "number": DOUBLE, "boolean": BOOLEAN}

# Columns missing from a file are read as null, so tables written by other software need no migration.
SCHEMAS = {
    RECORDS: columns(
        **RECORD_TYPES, **POSITION_TYPES, delta_version=LONG, source_file=TEXT
    ),
    HISTORY: columns(
        delta_version=LONG,
        committed_at=TIMESTAMP,
        operation=TEXT,
        stream_id=TEXT,
        batch_id=LONG,
        good_rows=LONG,
        bad_rows=LONG,
    ),
    DEAD_LETTERS: columns(
        **POSITION_TYPES,
        original_record=columns(**RECORD_TYPES),
        error=TEXT,
        batch_id=TEXT,
        failed_at=TEXT,
        stream_id=TEXT,
        payload=BYTES,
        source_file=TEXT,
    ),
    LINEAGE: columns(
        id=LONG,
        batch_id=TEXT,
        run_id=TEXT,
        git_sha=TEXT,
        row_count=LONG,
        delta_version=LONG,
        processed_at=TEXT,
        run_row_count=LONG,
        run_git_sha=TEXT,
    ),
    OFFSETS: columns(
        batch_id=LONG,
        msg_partition=LONG,
        from_offset=LONG,
        until_offset=LONG,
        planned_at=TIMESTAMP,
        is_committed=BOOLEAN,
        stream_id=TEXT,
    ),
    INGESTED_FILES: columns(
        source_file=TEXT,
        file_bytes=LONG,
        modified_at=TIMESTAMP,
        run_id=TEXT,
        msg_partition=LONG,
    ),
    LINEAGE_LOG: columns(
        batch_id=TEXT,
        delta_version=LONG,
        git_sha=TEXT,
        processed_at=TEXT,
        row_count=LONG,
        run_id=TEXT,
    ),
    MESSAGES: columns(
        **POSITION_TYPES, broker_time=TIMESTAMP, payload=BYTES, source_file=TEXT
    ),
    LANDED_FILES: columns(file_path=TEXT, modified_at=TIMESTAMP, content=TEXT),
    SPEC_LIMITS: columns(
        cell_name=TEXT, metric=TEXT, lower_limit=DOUBLE, upper_limit=DOUBLE
    ),
    CODE_COMMITS: columns(
        git_sha=TEXT, parent_shas=ArrayType(TEXT), authored_at=TIMESTAMP
    ),
}
