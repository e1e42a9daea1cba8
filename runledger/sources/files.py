"""The watched folder in which the simulator's JSON-lines files land.

Spark's file sources pass over names that start with a dot or an underscore, and know a file by its name alone. So
tasks list and read the folder themselves, through PyArrow, which reaches mounted disks, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamReader

from runledger.filesystem import Location
from runledger.functions.text import LINE_END

WATCHED_SUFFIX = ".json"

# Size and modification time distinguish a file from an earlier one with the same name.
FILE_KEY = ("source_file", "file_bytes", "modified_at")

# Limits the micro-batch size so that a backlog is processed and committed incrementally.
BYTES_PER_BATCH = 64 * 1024**3

# Maximum bytes of file content per row, plus the remainder of the last line.
PART_BYTES = 4 * 1024**2

_BYTE_ORDER_MARK = "\ufeff".encode()
_LINE_END = re.compile(LINE_END.encode())
_LOOKAHEAD_BYTES = 1 << 16
_MISSING_FILE_PAYLOAD = b"this file was removed or replaced before it could be read"


def file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader for a folder that Spark writes to, configured so that no file is skipped."""
    # By default, Spark ignores a file moved in with a modification time over a week older than the newest file's.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": bytes_per_batch,
        "recursiveFileLookup": True,
    }
    return spark.readStream.options(**options)


def small_file_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return SQL settings for streaming many small files. File sources read them from the session on every batch."""
    return {
        # By default, Spark launches one listing task per new file, and a read task handles at most 32 files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "64k",
        # Fetching a small file's block locations costs more than reading it remotely.
        "spark.sql.sources.ignoreDataLocality": "true",
    }


def is_watched(file_path: Column) -> Column:
    """Check whether a path relative to the folder is a top-level file with the watched suffix (case-sensitive)."""
    return ~file_path.contains("/") & file_path.endswith(WATCHED_SUFFIX)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that lists all watched files in every micro-batch, with `folder` and the `FILE_KEY` columns.

    A file must be fully written before it gets its final name. If modified afterwards, it is treated as a new file.
    """
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _list_files(ticks, folder, recursive=False).filter(
        is_watched(col("source_file"))
    )


def read_folder(
    spark: SparkSession, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read all files, including unwatched and empty ones, in parts: `file_path`, `modified_at`, `part`, `content`."""
    parts = split_into_parts(
        _list_files(spark.range(0, 1, 1, 1), folder, recursive=True), part_bytes
    )
    contents = with_content(
        parts.repartition(spark.sparkContext.defaultParallelism, "source_file", "part"),
        part_bytes,
    )
    return contents.select(
        col("source_file").alias("file_path"), "modified_at", "part", "content"
    )


def split_into_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Explode each listed file into one row per `part`, numbered from 0."""
    last_part = floor(greatest(col("file_bytes") - 1, lit(0)) / part_bytes)
    return files.withColumn("part", explode(sequence(lit(0), last_part)))


def with_content(parts: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add each part's `content`, aligned to line boundaries and without the file's leading byte-order mark.

    A file deleted or replaced since it was listed yields a single placeholder line, which is quarantined like any
    other malformed line. A replacement file is picked up by the next listing.
    """

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folders = {
                folder: open_folder(folder)
                for folder in batch["folder"].unique().to_pylist()
            }
            buffer, buffered_bytes = [], 0
            for rows_read, row in enumerate(
                batch.drop_columns("modified_at").to_pylist(), 1
            ):
                buffer.append(_read_part(*folders[row["folder"]], row, part_bytes))
                if (
                    buffered_bytes := buffered_bytes + len(buffer[-1])
                ) >= PART_BYTES or rows_read == len(batch):
                    yield batch[rows_read - len(buffer) : rows_read].append_column(
                        "content", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    # Compare whole seconds: some object stores report more precise times in listings than in single-file lookups.
    parts = parts.withColumn("second", unix_seconds("modified_at"))
    loaded_parts = parts.mapInArrow(
        read_parts, f"{parts.schema.toDDL()}, content binary"
    )
    return loaded_parts.withColumn("content", col("content").cast("string")).drop(
        "second"
    )


def open_folder(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", qualified_path))


def _list_files(trigger: DataFrame, folder: str, recursive: bool) -> DataFrame:
    location = Location(trigger.sparkSession, folder)
    location.make_folder()
    qualified_path = location.qualified()

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(qualified_path)
        for _ in batches:
            entries = filesystem.get_file_info(
                fs.FileSelector(root, recursive=recursive)
            )
            files = [entry for entry in entries if entry.is_file]
            columns = [
                pa.array(
                    [entry.path.removeprefix(f"{root}/") for entry in files],
                    pa.string(),
                ),
                pa.array([entry.size for entry in files], pa.int64()),
                pa.array(
                    [entry.mtime_ns // 1000 for entry in files],
                    pa.timestamp("us", "UTC"),
                ),
            ]
            yield from pa.table(columns, list(FILE_KEY)).to_batches(
                max_chunksize=10_000
            )

    listing = trigger.mapInArrow(
        list_files, "source_file string, file_bytes long, modified_at timestamp"
    )
    return listing.withColumn("folder", lit(qualified_path))


def _read_part(
    filesystem: fs.FileSystem, root: str, row: Mapping[str, Any], part_bytes: int
) -> bytes:
    file_info = filesystem.get_file_info(f"{root}/{row['source_file']}")
    if not file_info.is_file or (file_info.size, file_info.mtime_ns // 10**9) != (
        row["file_bytes"],
        row["second"],
    ):
        return _MISSING_FILE_PAYLOAD
    with filesystem.open_input_file(file_info.path) as file:
        return _read_whole_lines(
            file, row["part"] * part_bytes, part_bytes, file_info.size
        )


def _read_whole_lines(file: BinaryIO, start: int, length: int, file_size: int) -> bytes:
    aligned_start, aligned_end = (
        _find_line_boundary(file, offset, file_size)
        for offset in (start, start + length)
    )
    file.seek(aligned_start)
    content = file.read(aligned_end - aligned_start)
    return content if aligned_start else content.removeprefix(_BYTE_ORDER_MARK)


def _find_line_boundary(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the split point just past the first line ending at or after `offset`, or at the file's start or end."""
    while 0 < offset < file_size:
        file.seek(offset)
        match = _LINE_END.search(file.read(_LOOKAHEAD_BYTES + 1))
        if match and match.start() < _LOOKAHEAD_BYTES:
            return offset + match.end()
        offset += _LOOKAHEAD_BYTES
    return min(offset, file_size)
