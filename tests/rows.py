"""Helpers for building small test tables. All names, values and commits are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.schema import MESSAGES, RECORDS, SCHEMAS

START = datetime(2026, 3, 2, 12, tzinfo=UTC)

Fields = Mapping[str, Any]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def record(**fields: Any) -> dict[str, Any]:
    """Build a record from valid defaults, overridden or extended by `fields`."""
    defaults = {
        "cell_name": "ring_v1",
        "tool": "Solver",
        "tool_version": "1.0",
        "metric": "loss_db",
        "value": 1.5,
        "timestamp": at(-60).isoformat(),
        "run_id": "run_a",
        "git_sha": "aaaaaaa",
        "ingested_at": at(-1).isoformat(),
    }
    return defaults | fields


def payload(**fields: Any) -> bytes:
    return json.dumps(record(**fields)).encode()


def message(
    offset: int, partition: int = 0, seconds: float = 0, **fields: Any
) -> dict[str, Any]:
    """Build a message with a broker timestamp `seconds` after `START`. A `payload` field replaces the record."""
    message_payload = fields["payload"] if "payload" in fields else payload(**fields)
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "broker_time": at(seconds),
        "payload": message_payload,
    }


def letter(
    offset: int, failed_at: str = "2026-03-02 12:00:00.000000", **fields: Any
) -> dict[str, Any]:
    position = {"msg_partition": 9, "msg_offset": offset}
    return position | {
        "original_record": record(**fields),
        "error": "old",
        "batch_id": "0",
        "failed_at": failed_at,
    }


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Fields | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings keyed by column name. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Fields]) -> DataFrame:
    return make_dataframe(spark, SCHEMAS[name], rows)


def messages(spark: SparkSession, *rows: Fields) -> DataFrame:
    return table(spark, MESSAGES, rows)


def stored(overrides: Iterable[Fields]) -> list[dict[str, Any]]:
    """Build one dataset row per set of overrides, defaulting to version 0 and sequential offsets."""
    row_fields = (
        {"delta_version": 0, "msg_partition": 0, "msg_offset": n, **fields}
        for n, fields in enumerate(overrides)
    )
    return [record(**fields) for fields in row_fields]


def dataset(spark: SparkSession, overrides: Iterable[Fields]) -> DataFrame:
    return table(spark, RECORDS, stored(overrides))


def write_tables(folder: Path, **rows: Iterable[Fields]) -> str:
    """Write all tables to `folder` as plain Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    tuples = map(tuple, (rows.select(*columns) if columns else rows).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_dicts(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect all rows as dicts with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


class MessageStream:
    """A file-backed message stream that tests append to one micro-batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._folder = folder / "feed"
        self._folder.mkdir()
        self.checkpoint = str(folder / "checkpoint")
        self.stream = spark.readStream.schema(SCHEMAS[MESSAGES]).parquet(
            str(self._folder)
        )

    def deliver(self, job: Any, *rows: Fields) -> None:
        """Append the rows, if any, then run the job from its checkpoint until all available data is processed."""
        if rows:
            file_index = len(list(self._folder.iterdir()))
            pq.write_table(
                _to_arrow_table(SCHEMAS[MESSAGES], rows),
                self._folder / f"{file_index}.parquet",
            )
        job.catch_up(self.stream, self.checkpoint)


def _to_arrow_table(schema: StructType, rows: Iterable[Fields | tuple]) -> pa.Table:
    row_dicts = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
