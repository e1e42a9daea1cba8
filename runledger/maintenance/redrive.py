"""Reprocessing of dead letters under different validation rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from runledger.ingest.parsing import parse_messages
from runledger.ingest.validation import Rule, is_valid
from runledger.operators.positions import pack_positions, with_membership
from runledger.plans.scratch import materialize
from runledger.schema import DEAD_LETTERS, POSITION, RECORD_FIELDS, RECORDS
from runledger.store.dataset import WRITE, Store

RECOVERED = "recovered"
STILL_INVALID = "still_invalid"
ALREADY_STORED = "already_stored"


def redrive(store: Store, rules: Sequence[Rule]) -> DataFrame:
    """Revalidate dead letters and move those that now pass to the dataset, as one version with lineage.

    The same commit keeps only the deduplicated, still invalid rows in the dead letter table, so a redrive is
    idempotent. Returns each dead letter's position, record, `outcome` and new version, if any.
    """
    txn = store.begin()
    revalidated = materialize(_revalidate_dead_letters(txn.before, rules))
    is_recovered = col("outcome") == RECOVERED
    is_invalid = col("outcome") == STILL_INVALID
    recovered_count, git_sha, has_changes = revalidated.agg(
        count_if(is_recovered),
        F.min(when(is_recovered, col("git_sha"))),
        bool_or(~is_invalid | col("_repeats")),
    ).first()

    version = None
    if has_changes:
        txn.replace(
            DEAD_LETTERS,
            revalidated.filter(is_invalid).withColumn(
                "original_record", struct(*RECORD_FIELDS)
            ),
        )
        if recovered_count:
            version = txn.append_version(
                revalidated.filter(is_recovered), "redrive", recovered_count, git_sha
            )
            txn.log(version, WRITE, good_rows=recovered_count)
        txn.commit()
    new_version = when(is_recovered, lit(version)).cast("bigint").alias("delta_version")
    return revalidated.select(*POSITION, *RECORD_FIELDS, "outcome", new_version)


def _revalidate_dead_letters(store: Store, rules: Sequence[Rule]) -> DataFrame:
    """Return the latest dead letter per position, with its flattened record and its outcome."""
    dead_letters = store.dead_letters()
    details = struct(*[name for name in dead_letters.columns if name not in POSITION])
    latest = (
        dead_letters.groupBy(*POSITION)
        .agg(
            max_by(details, "failed_at").alias("letter"),
            (count("*") > 1).alias("_repeats"),
        )
        .select(*POSITION, "_repeats", "letter.*", "letter.original_record.*")
        .drop("original_record")
    )
    if added_fields := store.added_fields():
        latest = parse_messages(latest, (), added_fields)
    outcome = (
        when(col("is_stored"), ALREADY_STORED)
        .when(is_valid(rules), RECOVERED)
        .otherwise(STILL_INVALID)
    )
    return with_membership(
        latest, pack_positions(store.read(RECORDS)), "is_stored"
    ).withColumn("outcome", outcome)
