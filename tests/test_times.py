"""Tests for timestamp parsing and formatting. The session time zone is far from UTC and must not affect results."""

from datetime import UTC, datetime

from pyspark.sql.functions import col

from runledger.functions.times import (
    SECOND,
    parse_iso_timestamp,
    format_iso_timestamp,
    parse_time,
    utc_date,
    window_start,
)
from tests.rows import collect_dicts, make_dataframe

VALID_TIMESTAMPS = [
    "2026-03-01T10:00:00Z",
    "2026-03-01T23:59:59.999999+00:00",
    "2024-02-29T00:00:00.5-07:30",
    "2026-03-01T10:00:00+23:59",
    "2026-03-01T10:00:00-19:00",
    "1969-12-31T23:59:50Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "1772359200",
    "2026-03-01",
    "2026-03-01T10:00:00",
    "2026-03-01 10:00:00Z",
    "2026-03-01T10:00Z",
    "2026-03-01T10:00:00z",
    "2026-03-01T10:00:00Z\n",
    " 2026-03-01T10:00:00Z",
    "2026-03-01T10:00:00.1234567Z",
    "2026-03-01T10:00:00+0100",
    "2026-02-30T10:00:00Z",
    "2026-02-30T10:00:00+01:00",
    "2026-03-01T24:00:00Z",
    "2026-03-01T10:60:00Z",
    "2026-03-01T10:00:61Z",
    "2026-03-01T10:00:61.5Z",
    "2026-03-01T10:00:61.50Z",
    "２０２６-03-01T10:00:00Z",
]


def read(spark, timestamp_strings):
    return make_dataframe(
        spark, "text string", [(text,) for text in timestamp_strings]
    ).withColumn("instant", parse_iso_timestamp(col("text")))


def test_parses_valid_iso_timestamps(spark):
    timestamp_col = col("instant")
    derived_columns = {
        "day": utc_date(timestamp_col),
        "again": format_iso_timestamp(timestamp_col),
        "window": window_start(timestamp_col, 15 * SECOND),
    }
    for row in collect_dicts(
        read(spark, VALID_TIMESTAMPS).withColumns(derived_columns)
    ):
        expected = datetime.fromisoformat(row["text"]).astimezone(UTC)
        assert row["instant"] == expected
        assert row["day"] == expected.date()
        assert row["again"] == expected.isoformat(timespec="microseconds")
        assert row["window"] == expected.replace(
            second=expected.second // 15 * 15, microsecond=0
        )


def test_invalid_timestamps_parse_to_null(spark):
    assert [
        row["text"]
        for row in collect_dicts(read(spark, INVALID_TIMESTAMPS))
        if row["instant"]
    ] == []


def test_parse_time_defaults_to_utc_unless_offset_is_given():
    assert (
        parse_time("2026-04-01")
        == parse_time("2026-04-01T02:00+02:00")
        == datetime(2026, 4, 1, tzinfo=UTC)
    )
