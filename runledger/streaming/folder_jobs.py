"""What the jobs on a watched folder share: each file is taken once, and its lines are stamped."""

import math
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from runledger.functions.text import LINE_END
from runledger.ingest.stamping import run_id_of_file, stamp_lines
from runledger.plans.scratch import materialize
from runledger.schema import INGESTED_FILES
from runledger.sources.files import (
    BYTES_PER_BATCH,
    FILE_KEY,
    split_into_parts,
    with_content,
)
from runledger.store.commits import MicroBatch, Transaction, TableSet
from runledger.streaming.jobs import MicroBatchJob

_TASK_BYTES = 128 * 1024**2
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 64 * 1024
_LINES_PER_PART = 1 << 24
_MAX_FOLDERS = 64


class FolderJob(MicroBatchJob):
    """Consumes the `watch_folder` stream. Ingested files are tracked in `tables`, so losing the checkpoint is safe."""

    bytes_per_step = BYTES_PER_BATCH

    def __init__(self, tables: TableSet, git_sha: str, run_id_digits: int):
        self.tables = tables
        self.git_sha = git_sha
        self.run_id_digits = run_id_digits

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        new_files = df.join(self.tables.read(INGESTED_FILES), list(FILE_KEY), "anti")
        parts = split_into_parts(
            new_files.withColumn("run_id", run_id_of_file(self.run_id_digits))
        )
        # One task listed these files, so they fit in one partition. Materializing keeps the IDs stable across retries.
        parts = materialize(
            parts.repartition(1).withColumn("part_id", monotonically_increasing_id())
        )
        size = (
            parts.filter("part = 0")
            .agg(F.sum(col("file_bytes") + _FILE_OPEN_COST_BYTES))
            .first()[0]
            or 0
        )
        steps = math.ceil(size / self.bytes_per_step)
        for step in range(steps):
            self.take(
                parts.filter(pmod(xxhash64("source_file"), lit(steps)) == step),
                size // steps,
                batch,
            )

    @abstractmethod
    def take(self, parts: DataFrame, size_bytes: int, batch: MicroBatch) -> None:
        """Process all parts of a group of new files (about `size_bytes` in total) and commit them with `note_taken`."""

    def stamped(self, parts: DataFrame, size_bytes: int) -> DataFrame:
        """Return `source_file`, `msg_offset`, `payload` and `is_message` for each non-blank line."""
        num_cores = parts.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(size_bytes / _TASK_BYTES),
            min(num_cores, size_bytes // _FILE_OPEN_COST_BYTES),
        )
        contents = with_content(parts.repartition(num_partitions, "part_id"))
        lines = contents.select(
            "*", posexplode(split("content", LINE_END)).alias("place", "line")
        )
        offset = (col("part_id") * _LINES_PER_PART + col("place")).alias("msg_offset")
        return stamp_lines(
            lines.select("source_file", offset, "run_id", "line"), self.git_sha
        )

    @staticmethod
    def note_taken(txn: Transaction, parts: DataFrame) -> None:
        """Mark files as ingested. Every trigger reads this table, so it is compacted once it has too many folders."""
        if len(txn.before.folders(INGESTED_FILES)) >= _MAX_FOLDERS:
            txn.replace(
                INGESTED_FILES, txn.before.read(INGESTED_FILES).hint("rebalance")
            )
        txn.append(INGESTED_FILES, parts.filter("part = 0"))
