"""Compare each report that can be expressed in plain SQL with its reference query."""

import pytest

from runledger.reports import reports
from runledger.sql_files import load_sql_statements
from tests.comparison import assert_matches_sql

REPORTS = reports()
PACKAGES = {report.__module__.removesuffix(".queries") for report in REPORTS.values()}
STATEMENTS = {
    name: statement
    for package in PACKAGES
    for name, statement in load_sql_statements(package).items()
}

# Reports with columns that depend on wall-clock time or micro-batch boundaries. Each entry holds the name of
# the SQL statement for the deterministic columns, and the columns excluded from the comparison.
PARTIAL_SQL_CASES = {
    "consume_to_dataset": ("accepted_messages", ("delta_version",)),
    "consume_to_dead_letters": ("rejected_messages", ("batch_id", "failed_at")),
    "consume_to_lineage": ("accepted_runs", ("first_version", "last_version")),
    "consume_resume_from_checkpoint": ("backlog_destinations", ("delta_version",)),
    "evolve_dataset_schema": ("widened_records", ("delta_version",)),
    "stream_drop_resends": ("distinct_records", ("msg_partition", "msg_offset")),
}
SQL_CASES = {
    name: (name, ()) for name in REPORTS if name in STATEMENTS
} | PARTIAL_SQL_CASES


@pytest.mark.parametrize("name", SQL_CASES)
def test_report_matches_reference_sql(spark, on_all_tables, name):
    statement_name, excluded_columns = SQL_CASES[name]

    def check_report(tables_dir):
        assert_matches_sql(
            REPORTS[name](spark, tables_dir),
            STATEMENTS[statement_name],
            tables_dir,
            excluded_columns,
        )

    on_all_tables(check_report)


@pytest.mark.parametrize("name", [name for name in REPORTS if name not in SQL_CASES])
def test_report_without_sql_returns_rows_unless_tables_are_empty(
    spark, on_all_tables, name
):
    def check_report(tables_dir):
        assert (
            REPORTS[name](spark, tables_dir).toArrow().num_rows == 0
        ) == tables_dir.endswith("empty")

    on_all_tables(check_report)
