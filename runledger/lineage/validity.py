"""SCD Type 2 value history per cell and metric, with validity periods expressed as dataset version ranges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, row_number, struct

from runledger.operators.hot_groups import HOT_GROUP_THRESHOLD, apply_by_group_size
from runledger.operators.ordered import integer_block
from runledger.schema import CELL_METRIC, POSITION

_PERIOD_COLUMNS = (*CELL_METRIC, "from_version", "until_version", "value", "run_id")


def validity_periods(
    records: DataFrame, group_limit: int = HOT_GROUP_THRESHOLD, block_bits: int = 16
) -> DataFrame:
    """Return one row per cell, metric and version range over which the latest value was unchanged.

    Within a version, the row with the highest position is the latest. `until_version` is exclusive, and null for
    the current value.
    """
    return apply_by_group_size(
        records.select(
            *CELL_METRIC,
            col("delta_version").alias("from_version"),
            *POSITION,
            "value",
            "run_id"
        ),
        CELL_METRIC,
        small=_periods_in_one_window,
        hot=lambda rows: _periods_by_block(rows, block_bits),
        group_limit=group_limit,
    )


def _is_change() -> Column:
    return ~col("value").eqNullSafe(col("previous"))


def _periods_in_one_window(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy(*CELL_METRIC).orderBy("from_version", *POSITION)
    return (
        rows.withColumn(
            "is_superseded",
            lead("from_version").over(window).eqNullSafe(col("from_version")),
        )
        .filter(~col("is_superseded"))
        .withColumn("previous", lag("value").over(window))
        .filter(_is_change())
        .withColumn("until_version", lead("from_version").over(window))
        .select(*_PERIOD_COLUMNS)
    )


def _periods_by_block(rows: DataFrame, block_bits: int) -> DataFrame:
    """Compute periods separately for each block of versions, for hot keys that appear in nearly every version.

    Only the periods at block boundaries go through a second window, which merges them across blocks.
    """
    latest = F.max(struct(*POSITION, "value", "run_id")).alias("latest")
    block_window = Window.partitionBy(*CELL_METRIC, "block").orderBy("from_version")
    key_window = Window.partitionBy(*CELL_METRIC).orderBy("from_version")
    periods = (
        rows.groupBy(*CELL_METRIC, "from_version")
        .agg(latest)
        .select(*CELL_METRIC, "from_version", "latest.value", "latest.run_id")
        .withColumn("block", integer_block("from_version", block_bits))
        .withColumn("previous", lag("value").over(block_window))
        .filter(_is_change())
        .withColumns(
            {
                "until_version": lead("from_version").over(block_window),
                "place": row_number().over(block_window),
            }
        )
    )
    # Include each block's second period: it closes the previous block's last period if the first has the same value.
    is_boundary = (col("place") <= 2) | col("until_version").isNull()
    boundary_periods = (
        periods.filter(is_boundary)
        .withColumn("previous", coalesce("previous", lag("value").over(key_window)))
        .filter(_is_change())
        .withColumn(
            "until_version",
            coalesce("until_version", lead("from_version").over(key_window)),
        )
    )
    return (
        periods.filter(~is_boundary)
        .unionByName(boundary_periods)
        .select(*_PERIOD_COLUMNS)
    )
