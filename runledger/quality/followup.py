"""Check whether simulations that produced an invalid value were followed by a valid result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, unix_micros

from runledger.functions.text import is_non_empty
from runledger.ingest.parsing import with_event_time
from runledger.ingest.validation import LOWER_BOUND, UPPER_BOUND
from runledger.operators.as_of import as_of_join
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize
from runledger.plans.sizes import broadcast_if_small
from runledger.schema import CELL_METRIC, POSITION, STORAGE_SORT_KEYS

_SERIES_KEYS = (*CELL_METRIC, "tool")


def failed_result_followup(dead_letters: DataFrame, records: DataFrame) -> DataFrame:
    """Match each result rejected for its value to the next stored result, if any, for its cell, metric and tool.

    The next result must have a strictly later event time. Ties go to the result stored first.
    """
    latest_rejects = dead_letters.groupBy(*POSITION).agg(
        max_by("original_record", "failed_at").alias("record")
    )
    is_in_range = (
        (col("value") > LOWER_BOUND) & (col("value") < UPPER_BOUND)
    ).eqNullSafe(True)
    # Negate the time so the backward as-of join looks forward. The one-microsecond offset excludes exact matches.
    negated_time = -unix_micros("event_time")
    failures = _filter_series_records(
        latest_rejects.select(*POSITION, "record.*").filter(~is_in_range)
    )
    failures = materialize(
        failures.select(
            *POSITION, *_SERIES_KEYS, "run_id", (negated_time - 1).alias("time")
        )
    )

    failed_series = broadcast_if_small(failures.select(*_SERIES_KEYS).distinct())
    result_columns = {
        "time": negated_time,
        "result": struct(*STORAGE_SORT_KEYS, "run_id", "value"),
    }
    results = _filter_series_records(
        null_safe_join(records, failed_series, _SERIES_KEYS, "semi")
    ).withColumns(result_columns)
    return as_of_join(failures, results, "time", "result", _SERIES_KEYS).select(
        *POSITION,
        *_SERIES_KEYS,
        "run_id",
        col("match.result.run_id").alias("next_run_id"),
        col("match.result.delta_version").alias("next_version"),
        col("match.result.value").alias("next_value"),
        (col("time") + 1 - col("match.time")).alias("wait_micros"),
    )


def _filter_series_records(records: DataFrame) -> DataFrame:
    return with_event_time(
        records.filter(
            is_non_empty("cell_name") & is_non_empty("metric") & is_non_empty("tool")
        )
    )
