"""Convert lines of simulation files into messages with provenance metadata."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    inline,
    lit,
    nullif,
    regexp_count,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from runledger.functions.aggregates import sums
from runledger.functions.json_text import is_json_object, with_members
from runledger.functions.text import LINE_END, stripped
from runledger.functions.times import format_iso_timestamp
from runledger.schema import UNKNOWN_CODE_VERSION
from runledger.sources.files import is_watched

# With eight hex digits, a collision becomes likely at about 77,000 files; large deployments should use more.
RUN_ID_DIGITS = 8


def run_id_of_file(digits: int = RUN_ID_DIGITS) -> Column:
    """Hash a file's name, size and mtime into a run ID, so replays keep their ID and a reused name gets a new one."""
    file_key = concat_ws("/", "source_file", "file_bytes", unix_micros("modified_at"))
    return concat(lit("run_"), substring(sha2(file_key, 256), 1, digits))


def stamp_lines(lines: DataFrame, git_sha: str = UNKNOWN_CODE_VERSION) -> DataFrame:
    """Replace `line` and `run_id` with `payload` and `is_message`, dropping blank lines.

    JSON objects keep their fields and gain the run ID, code version and current timestamp, overwriting any
    existing values for those three. Other lines pass through unchanged as the payload, with `is_message` false.
    """
    metadata = {
        "run_id": col("run_id"),
        "git_sha": lit(git_sha),
        "ingested_at": format_iso_timestamp(current_timestamp()),
    }
    payload = when(col("is_message"), with_members(col("text"), metadata)).otherwise(
        col("line")
    )
    return (
        lines.withColumn("text", stripped(col("line")))
        .filter(col("text") != "")
        .withColumn("is_message", is_json_object(col("text")))
        .select(
            *lines.drop("line", "run_id").columns,
            payload.cast("binary").alias("payload"),
            "is_message"
        )
    )


def file_publish_counts(files: DataFrame) -> DataFrame:
    """Report whether each file (`file_path`, `content`) is watched, its record counts and its first malformed line.

    Here and in `unparsable_lines`, a file may be split across several rows numbered by `part`.
    """

    def is_record(line: Column) -> Column:
        return when(line != "", is_json_object(line))

    def count_records(flags: Column | str) -> Column:
        return size(F.filter(flags, lambda is_valid: is_valid)).cast("bigint")

    valid_flags = transform(transform(split("content", LINE_END), stripped), is_record)
    first_bad_line = nullif(array_position("verdicts", False), lit(0))
    flags_to_first_bad = F.slice(
        "verdicts", 1, coalesce(first_bad_line.cast("int"), size("verdicts"))
    )
    counts = {
        "records": count_records("verdicts"),
        "bad_lines": size(F.filter("verdicts", lambda is_valid: ~is_valid)).cast(
            "bigint"
        ),
        "first_bad_line": first_bad_line,
        "records_before_bad": count_records(flags_to_first_bad),
    }
    file_stats = files.withColumn("verdicts", valid_flags).withColumns(counts)
    if "part" in files.columns:
        file_stats = _aggregate_by_file(
            file_stats.select("file_path", "part", _count_line_ends(), *counts)
        )
    return file_stats.select(
        "file_path", is_watched(col("file_path")).alias("is_watched"), *counts
    )


def unparsable_lines(files: DataFrame) -> DataFrame:
    """Return the lines of watched files that publishing would reject, with their line numbers."""

    def with_line_number(line: Column, index: Column) -> Column:
        return struct((index + 1).cast("bigint").alias("line_no"), line.alias("line"))

    def is_malformed(entry: Column) -> Column:
        return (stripped(entry["line"]) != "") & ~is_json_object(
            stripped(entry["line"])
        )

    bad_lines = F.filter(
        transform(split("content", LINE_END), with_line_number), is_malformed
    )
    watched_files = files.filter(is_watched(col("file_path"))).select(
        "*", _count_line_ends(), bad_lines.alias("bad")
    )
    line_offset = (
        _sum_preceding_parts("line_ends") if "part" in files.columns else lit(0)
    )
    lines = watched_files.withColumn("earlier", line_offset).select(
        "file_path", "earlier", inline("bad")
    )
    return lines.select(
        "file_path", (col("earlier") + col("line_no")).alias("line_no"), "line"
    )


def _count_line_ends() -> Column:
    return regexp_count("content", lit(LINE_END)).alias("line_ends")


def _sum_preceding_parts(column: str) -> Column:
    window = (
        Window.partitionBy("file_path")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(column).over(window))


def _aggregate_by_file(parts: DataFrame) -> DataFrame:
    file_level_columns = {
        "first_bad_line": _sum_preceding_parts("line_ends") + col("first_bad_line"),
        "records_before_bad": when(
            _sum_preceding_parts("bad_lines") == 0, col("records_before_bad")
        ),
    }
    totals = [
        *sums("records", "bad_lines", "records_before_bad"),
        F.min("first_bad_line").alias("first_bad_line"),
    ]
    return parts.withColumns(file_level_columns).groupBy("file_path").agg(*totals)
