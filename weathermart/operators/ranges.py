"""Count duplicate rows and range-partition a table in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName
from weathermart.operators.codebook import Codebook
from weathermart.operators.joins import hash_join_key, compute_hot_key_salts
from weathermart.operators.rows import OCCURRENCE_COUNT, sum_copies
from weathermart.operators.sizing import estimate_sort_tasks
from weathermart.session import limit_split_size

# Sample size for detecting hot rows, kept small because nearly every sampled row is shuffled.
_SAMPLE_BYTES = 1 << 20


def sort_for_shuffle(df: DataFrame, sort_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Sort within partitions so that similar rows are adjacent and the shuffle compresses better."""
    limit_split_size(df.sparkSession)
    # Spark optimizes away a sort directly before a shuffle. This always-true filter prevents that.
    return df.sortWithinPartitions(*sort_cols).filter(F.spark_partition_id() >= 0)


def count_occurrences_in_ranges(
    df: DataFrame,
    order_by: Sequence[str],
    ranges: int,
    codebook: Codebook | None = None,
) -> DataFrame:
    """Like ``count_occurrences``, but range-partitioned using ``sum_copies_in_ranges``."""
    unit_counts_df = df.withColumn(OCCURRENCE_COUNT, F.lit(1).cast("bigint"))
    return sum_copies_in_ranges(
        unit_counts_df, [OCCURRENCE_COUNT], order_by, ranges, codebook
    )


def sum_copies_in_ranges(
    df: DataFrame,
    counts: Sequence[str],
    order_by: Sequence[str],
    ranges: int,
    codebook: Codebook | None = None,
) -> DataFrame:
    """Like ``sum_copies``, but range-partition the result by ``order_by`` into ``ranges`` partitions.

    Sorting the result by those columns needs no further shuffle. Rows are pre-sorted in the column
    order of ``df``, so put the lowest-cardinality columns first. Heavily duplicated rows are
    pre-aggregated map-side so that they do not all land in one task.

    With a ``codebook``, rows are bit-packed for the shuffle. Spark then loses track of the range
    partitioning, so sort the result with ``sortWithinPartitions``.
    """
    input_df, key_cols = df, df.drop(*counts).columns
    if hot_key_salts := compute_hot_key_salts(df, key_cols, _SAMPLE_BYTES):
        is_hot = hash_join_key(df, key_cols).isin(list(hot_key_salts))
        df = df.filter(~is_hot).unionByName(sum_copies(df.filter(is_hot), counts))
    if not (codebook and codebook.fields):
        partitioned_df = sort_for_shuffle(df, key_cols).repartitionByRange(
            ranges, *order_by
        )
        return sum_copies(partitioned_df, counts)
    # After compression each task writes each unencoded string about once, so fewer tasks shuffle less.
    num_tasks = estimate_sort_tasks(input_df.drop(*codebook.fields))
    packed_df = sort_for_shuffle(
        codebook.pack(df).coalesce(num_tasks), [codebook.likeness(key_cols)]
    )
    partitioned_df = packed_df.repartitionByRange(ranges, *map(codebook.code, order_by))
    return codebook.decode(
        sum_copies(codebook.unpack(partitioned_df, df.columns), counts)
    )
