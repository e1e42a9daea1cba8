"""Small corpus tables for the tests."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.plain import EDGE_CASE_TEXTS, generate_text
from tests.rows import make_dataframe

LONG_TEXT = generate_text(0, 220_000)
EDGE_CASE_DOCUMENT_TEXTS = [*EDGE_CASE_TEXTS, LONG_TEXT]

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "label rank count value score quality toxicity toxic_spans language kept n_words rejected_by ids decoded tree "
    "fingerprint pii_spans length offset sequence_id piece component_id node tile row _load"
).split() + ["dotted.name"]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_dataframe(spark, "doc_id long, text string", enumerate(texts))


def labels(spark: SparkSession, values: Iterable, label_type: str = "int") -> DataFrame:
    return make_dataframe(spark, f"doc_id long, label {label_type}", enumerate(values))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("theirs").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Odd texts and a very long one, a repeated row, a row without an id, and columns with clashing names."""
    rows = [
        *enumerate(EDGE_CASE_DOCUMENT_TEXTS),
        (6, EDGE_CASE_DOCUMENT_TEXTS[6]),
        (None, "a row without an id"),
    ]
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows)
    )


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
