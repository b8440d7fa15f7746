"""Table size estimates for broadcast and partitioning decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from weathermart.session import MAX_SPLIT_BYTES

# Session config key for the broadcast threshold, in bytes of in-memory size.
BROADCAST_SETTING = "spark.weathermart.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

# With at least this many range partitions, a smaller shuffle justifies a few extra table scans.
MANY_RANGES = 16

# Spark's memory overhead per field and per hash table row.
_SLOT_BYTES, _ROW_BYTES = 8, 48
# Tables below this Parquet size are measured in a single task to avoid a shuffle.
_SINGLE_TASK_BYTES = 2 << 20
# Minimum Parquet size that justifies a separate sort task.
_MIN_RANGE_BYTES = 256 << 10
# Memory budget for the rows that one task sorts at a time.
_SORT_BYTES = 256 << 20


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized or cached ``table`` is within the broadcast threshold.

    The on-disk size can only rule out a broadcast. Otherwise the in-memory size is measured,
    because long repeated strings compress well in Parquet but take their full length in memory.
    """
    limit = broadcast_limit(table)
    stored_bytes = get_stored_bytes(table)
    if stored_bytes > limit:
        return False
    return (
        _measure_broadcast_bytes(
            table.coalesce(1) if stored_bytes < _SINGLE_TASK_BYTES else table
        )
        <= limit
    )


def broadcast_limit(table: DataFrame) -> int:
    """Return the session's broadcast threshold, in bytes of in-memory size."""
    return int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def range_count(table: DataFrame) -> int:
    """Return the number of range partitions for sorting a materialized ``table``.

    Uses the shuffle partition count, lowered for small tables and raised if the partitions would
    not fit in memory.
    """
    stored_bytes = get_stored_bytes(table)
    shuffle_partitions = get_shuffle_partitions(table)
    min_partitions = get_scan_bytes(table) // MAX_SPLIT_BYTES
    return max(
        min_partitions, min(shuffle_partitions, 2 + stored_bytes // _MIN_RANGE_BYTES)
    )


def estimate_sort_tasks(table: DataFrame) -> int:
    """Estimate the minimum number of tasks to sort ``table`` in memory using all cores."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return cores * (1 + _measure_broadcast_bytes(table) // (cores * _SORT_BYTES))


def get_shuffle_partitions(table: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_stored_bytes(table: DataFrame) -> int:
    """Return the on-disk size of a file-backed table, or Spark's estimate for any other."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_scan_bytes(table: DataFrame) -> int:
    """Return the on-disk size of ``table`` if it reads a single file source, otherwise 0."""
    return get_stored_bytes(table) if _is_file_scan(table) else 0


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression that estimates each row's size in bytes when broadcast."""
    fields = enumerate(table.schema)
    return sum(
        (_estimate_value_bytes(table[i], field.dataType) for i, field in fields),
        F.lit(_ROW_BYTES),
    )


def max_broadcast_rows(table: DataFrame, num_columns: int) -> int:
    """Return how many rows of ``num_columns`` numeric columns fit the broadcast threshold."""
    return max(0, broadcast_limit(table) // (_ROW_BYTES + num_columns * _SLOT_BYTES))


def _is_file_scan(table: DataFrame) -> bool:
    """Return whether ``table`` reads a single file source.

    Spark can vastly overestimate the size of other plans.
    """
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return leaves.size() == 1 and len(table._jdf.inputFiles()) > 0


def _measure_broadcast_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(estimate_row_bytes(table))).collect()[0][0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return slot_bytes + F.zeroifnull(F.octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_bytes,
            )
        case ArrayType(elementType=element_type):
            array_bytes = F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
            return slot_bytes + F.zeroifnull(array_bytes)
        case MapType():
            key_bytes = _estimate_value_bytes(
                F.map_keys(value), ArrayType(data_type.keyType)
            )
            return key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(data_type.valueType)
            )
    return slot_bytes
