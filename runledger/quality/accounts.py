"""Reconciliation of a store's tables by source, file, run and message position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from runledger.functions.aggregates import row_count, sums, value_range
from runledger.operators.joins import null_safe_join
from runledger.operators.positions import is_from_watched_folder
from runledger.schema import POSITION, RECORDS, INGESTED_FILES, VERSION_RUN
from runledger.store.dataset import Store


def reconcile_by_source(store: Store, redriven_after: int | None) -> DataFrame:
    """Count stored rows, rows recovered after a given version, and dead letters by source (files or topic) and cell."""
    store = store.pinned()
    source = when(is_from_watched_folder(), "files").otherwise("topic").alias("source")
    is_recovered = coalesce(col("delta_version") > lit(redriven_after), lit(True))
    stored = store.read(RECORDS).select(
        source, "cell_name", is_recovered.alias("is_recovered")
    )
    rejected = store.dead_letters().select(source, "original_record.cell_name")
    counts = [
        count_if(~col("is_recovered")).alias("stored_rows"),
        count_if("is_recovered").alias("recovered_rows"),
        count_if(isnull("is_recovered")).alias("dead_letter_rows"),
    ]
    return (
        stored.unionByName(rejected, allowMissingColumns=True)
        .groupBy("source", "cell_name")
        .agg(*counts)
    )


def reconcile_by_file(store: Store) -> DataFrame:
    """What became of each file taken from a watched folder: rows stored and rejected, and its version's lineage."""
    store = store.pinned()
    file_keys = ["msg_partition", "source_file"]
    stored = store.read(RECORDS).select(*file_keys, "value", "delta_version")
    file_stats = (
        stored.unionByName(
            store.dead_letters().select(*file_keys), allowMissingColumns=True
        )
        .filter(is_from_watched_folder())
        .groupBy(*file_keys)
        .agg(
            count("delta_version").alias("stored_rows"),
            count_if(col("delta_version").isNull()).alias("rejected_rows"),
            *value_range(),
            F.min("delta_version").alias("delta_version"),
        )
        .join(store.read(INGESTED_FILES), file_keys)
    )
    with_lineage = null_safe_join(
        file_stats, store.lineage().select(*VERSION_RUN, "git_sha"), VERSION_RUN, "left"
    )
    output_columns = [
        "source_file",
        "run_id",
        "stored_rows",
        "rejected_rows",
        "min_value",
        "max_value",
        "git_sha",
    ]
    return with_lineage.select(
        *output_columns, col("delta_version").alias("first_version")
    )


def reconcile_by_run(store: Store) -> DataFrame:
    """Return each run's dataset, lineage and dead-letter row counts. The dataset and lineage counts must match."""
    store = store.pinned()
    stored = store.read(RECORDS).select("run_id", lit(1).alias("dataset_rows"))
    lineage = store.lineage().select(
        "run_id", col("run_row_count").alias("lineage_rows")
    )
    rejected = store.dead_letters().select(
        "original_record.run_id", lit(1).alias("dead_letter_rows")
    )
    combined = stored.unionByName(lineage, allowMissingColumns=True).unionByName(
        rejected, allowMissingColumns=True
    )
    return combined.groupBy("run_id").agg(
        *sums("dataset_rows", "lineage_rows", "dead_letter_rows")
    )


def reconcile_by_position(store: Store, old_version: int | None) -> DataFrame:
    """Count the copies of each message in the dataset, both now and as of `old_version`.

    Reveals duplicates caused by reprocessing the topic after a lost checkpoint.
    """
    old_copies = count_if(col("delta_version") <= lit(old_version)).alias("old_copies")
    return (
        store.snapshot()
        .groupBy(*POSITION, "run_id")
        .agg(old_copies, row_count("all_copies"))
    )
