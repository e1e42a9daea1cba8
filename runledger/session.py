"""Spark session configuration for the library's jobs. The jobs produce the same results in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the legacy INT96 default, this encoding has statistics that enable data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes planning a micro-batch much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(master: str | None = None) -> SparkSession.Builder:
    """Return a preconfigured builder that callers can extend. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("runledger").config(map=_SETTINGS)
    return builder.master(master) if master else builder


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a `with` block, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
