"""Table size estimates used to choose broadcast joins and task counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    lit,
    map_entries,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_THRESHOLD_BYTES = 8 << 20
_SLOT_BYTES = 8


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the size threshold. Scans the table, so it should be cheap to read."""
    return (
        broadcast(table)
        if estimate_memory_bytes(table) <= BROADCAST_THRESHOLD_BYTES
        else table
    )


def estimate_memory_bytes(table: DataFrame) -> int:
    """Estimate the decoded in-memory size of all rows in a single pass."""
    return (
        table.agg(F.sum(_estimate_value_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's internal row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        data_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    else:
        data_bytes = lit(0)
    return zeroifnull(data_bytes).cast("long") + _SLOT_BYTES


def is_broadcast_by_spark(table: DataFrame) -> bool:
    """Return True if plan statistics put the table within the auto-broadcast threshold. Does not run a job."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
