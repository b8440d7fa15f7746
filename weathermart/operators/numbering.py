"""Gapless row numbers and running sums that never sort a whole table or group in one task.

Both range-partition the rows evenly, compute within each partition and add an offset for the
preceding partitions. The partitions are materialized first, because Spark samples the range
boundaries and would choose different ones if the plan were recomputed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName, array_literal
from weathermart.functions.text import parse_id_number, prefixed_id
from weathermart.operators.joins import join_lookup
from weathermart.sources.scratch import materialize

FIRST_ID = 101

# monotonically_increasing_id() keeps a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    ranges: int | None = None,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``output_col``, a gapless row number from ``start``. The result is materialized.

    Rows are numbered by ``order_by``, which must uniquely identify each row. This makes the numbers
    deterministic and lets a hot value in a leading column span many partitions.

    For a large table, set ``ranges``, the number of range partitions. Otherwise Spark coalesces
    partitions by compressed size, and the rows of a hot value, which compress best, end up in one
    partition again.

    If ``df`` is already range-partitioned by a suffix of ``order_by``, pass the preceding columns
    as ``spread`` (empty if it is partitioned by all of ``order_by``). The rows then keep their
    partitioning and get the same numbers.
    """
    if spread is not None:
        sorted_df = df.sortWithinPartitions(*order_by)
    elif ranges is None:
        sorted_df = df.orderBy(*order_by)
    else:
        sorted_df = df.repartitionByRange(ranges, *order_by).sortWithinPartitions(
            *order_by
        )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_at": position}
    )
    materialized_df = materialize(indexed_df, "numbered", compact=True)
    if spread:
        segment_key = [*spread, "_range"]
        offset_df = join_lookup(
            materialized_df,
            _compute_range_offsets(materialized_df, segment_key),
            segment_key,
        )
        return offset_df.select(
            *df.columns, (start + F.col("_shift") + F.col("_at")).alias(output_col)
        )

    # Collects only one count per shuffle partition, regardless of table size.
    partition_sizes = dict(materialized_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = array_literal(accumulate(ordered_sizes, initial=start), "bigint")
    return materialized_df.select(
        *df.columns, (offsets[F.col("_range")] + F.col("_at")).alias(output_col)
    )


def assign_row_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    prefix: str,
    start: int = FIRST_ID,
    ranges: int | None = None,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``id_col``: ``prefix`` followed by the row number from ``assign_row_numbers``."""
    numbered_df = assign_row_numbers(df, order_by, id_col, start, ranges, spread)
    return numbered_df.withColumn(id_col, prefixed_id(prefix, id_col))


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    prefix: str,
    start: int = FIRST_ID,
) -> DataFrame:
    """Return one row per distinct ``natural_key``, with surrogate keys assigned in key order."""
    return assign_row_ids(
        df.select(*natural_key).distinct(), natural_key, id_col, prefix, start
    )


def get_next_id_number(df: DataFrame, id_col: str, prefix: str) -> int:
    """Return the number after the highest id in ``id_col``, or ``FIRST_ID`` if there is none."""
    max_id = df.agg(F.max(parse_id_number(prefix, id_col))).first()[0]
    return FIRST_ID if max_id is None else max_id + 1


def with_running_sum(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value`` per group, and the group ``total``.

    The ``group_by`` columns must be non-null, and ``order_by`` must be unique within each group.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "ranges")
    segment_key = [*group_by, "_range"]

    group_window = Window.partitionBy(*group_by)
    offsets = (
        materialized_df.groupBy(segment_key)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *segment_key,
            (F.sum("_sum").over(group_window.orderBy("_range")) - F.col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    segment_running_sum = F.sum(value).over(
        Window.partitionBy(segment_key).orderBy(*order_by)
    )
    return (
        materialized_df.withColumn("_within", segment_running_sum)
        .join(offsets, segment_key)
        .select(
            *df.columns, (F.col("_before") + F.col("_within")).alias("running"), "total"
        )
    )


def _compute_range_offsets(df: DataFrame, segment_key: Sequence[str]) -> DataFrame:
    """Compute ``_shift``, the offset from partition-local to global position, per ``segment_key``."""
    segment_sizes = df.groupBy(*segment_key).agg(
        F.count("*").alias("_rows"), F.max("_at").alias("_last")
    )
    segment_sizes = segment_sizes.select(
        F.lit(0).alias("_all"), F.struct(*segment_key).alias("_piece"), "_rows", "_last"
    )
    cumulative_sizes = with_running_sum(
        materialize(segment_sizes, "pieces"), ["_all"], ["_piece"], "_rows"
    )
    return materialize(
        cumulative_sizes.select("_piece.*", F.expr("running - 1 - _last AS _shift")),
        "shifts",
    )
