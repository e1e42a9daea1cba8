"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when, zeroifnull

from runledger.schema import DOUBLE, LONG

# Output schema of `partial_statistics`.
STATISTICS_TYPES = {
    "records": LONG,
    "sum_value": DOUBLE,
    "min_value": DOUBLE,
    "max_value": DOUBLE,
}


def row_count(alias: str = "records") -> Column:
    return count("*").alias(alias)


def version_range(condition: Column | None = None) -> list[Column]:
    """Return a group's `first_version` and `last_version`, optionally over only the rows matching `condition`."""
    version = (
        col("delta_version")
        if condition is None
        else when(condition, col("delta_version"))
    )
    return [F.min(version).alias("first_version"), F.max(version).alias("last_version")]


def value_range() -> list[Column]:
    return [F.min("value").alias("min_value"), F.max("value").alias("max_value")]


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if all values are null."""
    return [zeroifnull(F.sum(name)).alias(name) for name in col_names]


def stable_mean(col_name: str) -> Column:
    """Return the mean, avoiding floating-point error when all values are equal."""
    return when(F.min(col_name) == F.max(col_name), F.min(col_name)).otherwise(
        avg(col_name)
    )


def partial_statistics() -> list[Column]:
    """Return the count, sum, min and max of `value` as mergeable partial aggregates."""
    return [row_count(), F.sum("value").alias("sum_value"), *value_range()]


def merged_statistics() -> list[Column]:
    """Return aggregates that merge rows of `partial_statistics`."""
    return [
        *sums("records", "sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def final_statistics() -> list[Column | str]:
    """Return the `partial_statistics` columns with the mean in place of the sum."""
    return [
        "records",
        try_divide("sum_value", "records").alias("mean_value"),
        "min_value",
        "max_value",
    ]
