"""Lineage rows: one per version and run.

`row_count` and `git_sha` describe the whole batch, for compatibility with existing lookups. `run_row_count` and
`run_git_sha` describe the individual run.
"""

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    current_timestamp,
    lit,
    pmod,
    xxhash64,
)

from runledger.functions.text import code_version_or_unknown
from runledger.functions.times import format_utc_timestamp
from runledger.schema import LINEAGE
from runledger.store.commits import Transaction
from runledger.store.spans import merge_version_range_labels

# A version's runs are numbered in parallel across this many hash shards, so it needs at most this many IDs per record.
IDS_PER_RECORD = 1024

# Rewritten folders are partitioned by hash bucket of `run_id`, with the bucket count encoded in the folder name.
RUN_BUCKETS = 16
_BUCKETED_FOLDER_PATTERN = re.compile(r"[/-]runs(\d+)-[0-9a-f]{32}$")


def rewrite_lineage(txn: Transaction, df: DataFrame, folders: Sequence[str]) -> None:
    """Replace lineage folders with bucketed, sorted rows so lookups by version or run can skip most files."""
    bucketed = df.withColumn("bucket", crc32(col("run_id")) % RUN_BUCKETS)
    ordered = bucketed.repartitionByRange(
        "bucket", "run_id", "delta_version"
    ).sortWithinPartitions("bucket", "run_id")
    txn.replace(
        LINEAGE,
        ordered,
        folders,
        f"{merge_version_range_labels(folders)}runs{RUN_BUCKETS}-",
        ["bucket"],
    )


def run_subfolder(folder: str, run_id: str) -> str:
    """Return the run's bucket path within a lineage folder, or the folder itself if it is not bucketed."""
    num_buckets = get_bucket_count(folder)
    return (
        f"{folder}/bucket={zlib.crc32(run_id.encode()) % num_buckets}"
        if num_buckets > 1
        else folder
    )


def get_bucket_count(folder: str) -> int:
    match = _BUCKETED_FOLDER_PATTERN.search(folder)
    return int(match[1]) if match else 1


def run_aggregates() -> list[Column]:
    """Return the aggregate expressions for a run's records within a batch."""
    return [count("*").alias("run_row_count"), F.min("git_sha").alias("run_git_sha")]


def with_ids(lineage_df: DataFrame, first_id: Column) -> DataFrame:
    """Assign each version's rows unique IDs from `first_id`. Sharding leaves gaps but avoids a single-task window."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy("delta_version", "lane").orderBy("run_id"))
        .cast("bigint")
    )
    sharded_df = lineage_df.withColumn(
        "lane", pmod(xxhash64("run_id"), lit(IDS_PER_RECORD))
    )
    return sharded_df.withColumn(
        "id", first_id + (row_number - 1) * IDS_PER_RECORD + col("lane")
    ).drop("lane")


def build_version_lineage(
    records_df: DataFrame,
    batch_label: str,
    row_count: int,
    git_sha: str | None,
    first_id: int,
) -> DataFrame:
    """Build the lineage for one version, sorted by run within each file so lookups can skip Parquet pages."""
    batch_columns = {
        "batch_id": lit(batch_label),
        "row_count": lit(row_count),
        "git_sha": code_version_or_unknown(lit(git_sha)),
        "processed_at": format_utc_timestamp(current_timestamp()),
    }
    runs_df = records_df.groupBy("delta_version", "run_id").agg(*run_aggregates())
    return (
        with_ids(runs_df, lit(first_id))
        .sortWithinPartitions("run_id")
        .withColumns(batch_columns)
    )
