"""Retraction of a faulty tool release's results without rewriting the dataset or its history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from runledger.functions.aggregates import version_range
from runledger.schema import RECORDS
from runledger.store.dataset import DELETE, Store


def retract_release(store: Store, tool: str, tool_version: str) -> int | None:
    """Soft-delete a release's stored results in a new version. Return that version, or None if no rows match.

    The commit only records the retraction, and snapshots from that version onwards filter out the rows. Earlier
    snapshots still include them, and results of the release that arrive later are not affected.
    """
    txn = store.begin()
    release_records = txn.before.snapshot().filter(
        (col("tool") == tool) & (col("tool_version") == tool_version)
    )
    last_affected_version = release_records.agg(F.max("delta_version")).first()[0]
    if last_affected_version is None:
        return None
    version = txn.withdraw(
        {"tool": tool, "tool_version": tool_version}, last_affected_version
    )
    txn.log(version, DELETE)
    txn.commit()
    return version


def affected_runs(store: Store, version: int | None) -> DataFrame:
    """Summarise each run affected by the retraction at `version`: removed and remaining rows, cells and versions."""
    retracted_in = lit(version).cast("bigint")
    withdrawn_in = col("withdrawn_in")
    is_removed = withdrawn_in == retracted_in
    return (
        store.read(RECORDS)
        .withColumn("withdrawn_in", store.withdrawn_in())
        .groupBy("run_id")
        .agg(
            count_if(is_removed).alias("removed_rows"),
            count_if(withdrawn_in.isNull() | (withdrawn_in > retracted_in)).alias(
                "remaining_rows"
            ),
            count_distinct(when(is_removed, col("cell_name"))).alias("cells"),
            *version_range(is_removed),
        )
        .filter(col("removed_rows") > 0)
        .withColumn("retracted_in", retracted_in)
    )
