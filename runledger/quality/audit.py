"""Consistency checks between the lineage table and the dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, col, explode, lit, when

from runledger.functions.aggregates import row_count, sums
from runledger.functions.text import code_version_or_unknown
from runledger.operators.joins import null_safe_join
from runledger.schema import VERSION_RUN


def lineage_audit(records: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return one row per version, run and `finding`. Consistent (version, run) pairs produce no rows.

    The tables are unioned and aggregated rather than joined, so large runs and duplicate lineage rows
    cannot cause join fan-out.
    """
    stored = records.select(
        *VERSION_RUN,
        code_version_or_unknown("git_sha").alias("git_sha"),
        lit(1).alias("stored_rows")
    )
    lineage_entries = lineage.select(
        *VERSION_RUN, "git_sha", lit(1), "row_count", "row_count"
    )
    lineage_entries = lineage_entries.toDF(
        *VERSION_RUN, "git_sha", "lineage_rows", "lowest_claim", "highest_claim"
    )
    has_records = col("stored_rows") > 0
    has_lineage = col("lineage_rows") > 0

    run_stats = (
        stored.unionByName(lineage_entries, allowMissingColumns=True)
        .groupBy(*VERSION_RUN, "git_sha")
        .agg(*_audit_aggregates())
        .groupBy(*VERSION_RUN)
        .agg(bool_or(~has_records).alias("claims_other_code"), *_audit_aggregates())
    )
    version_rows = col("version_rows")
    checks = {
        "missing": ~has_lineage,
        "stray": ~has_records,
        "repeated": col("lineage_rows") > 1,
        "wrong_count": has_records
        & (
            (col("lowest_claim") != version_rows)
            | (col("highest_claim") != version_rows)
        ),
        "other_code": has_records & col("claims_other_code"),
    }
    findings = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    joined = null_safe_join(
        run_stats,
        records.groupBy("delta_version").agg(row_count("version_rows")),
        ["delta_version"],
        "left",
    )
    return joined.select(
        *VERSION_RUN, explode(findings).alias("finding"), "stored_rows", "lineage_rows"
    )


def _audit_aggregates() -> list[Column]:
    row_count_bounds = [
        F.min("lowest_claim").alias("lowest_claim"),
        F.max("highest_claim").alias("highest_claim"),
    ]
    return [*sums("stored_rows", "lineage_rows"), *row_count_bounds]
