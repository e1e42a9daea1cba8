"""Small DataFrames built from Python data and embedded in the query plan."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Embed `rows` in the plan, so Spark knows their size and starts no Python worker. Missing columns are null."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.createDataFrame(pa.Table.from_pylist(list(rows))).to(schema).coalesce(1)
    )
