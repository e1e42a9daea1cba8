"""Helpers for comparing Spark results against reference SQL run by DuckDB on the same tables."""

import contextlib
import io
import math
import re
import threading
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_EXPLAIN_LOCK = threading.Lock()


def run_sql(query: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, got.values(), wanted.values())
        ), f"got {got}, expected {wanted}"


def assert_matches_sql(
    result: DataFrame, query: str, tables_dir: str, ignored_cols: tuple[str, ...] = ()
) -> None:
    """Assert that `result` matches the query's output and that its plan has no cross join or row-at-a-time Python UDF.

    `ignored_cols` depend on wall-clock time or micro-batch boundaries, and are left to other assertions.
    """
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_same_table(result.drop(*ignored_cols).toArrow(), run_sql(query, tables_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`. After an action on `df`, it includes changes made by AQE."""
    with _EXPLAIN_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    utc_types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, utc_types)))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
