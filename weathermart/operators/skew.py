"""Add per-group aggregates to rows, using salting to handle skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName
from weathermart.operators.sizing import get_shuffle_partitions


def with_group_min(
    df: DataFrame, group_col: str, value: ColumnOrName, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``value`` in each group. ``group_col`` must be non-null.

    A window or an unsalted join would send a whole group to one task. Instead, a row hash salts
    each group into one bucket per shuffle partition, and only the per-bucket minimums are combined.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*df.columns), F.lit(get_shuffle_partitions(df)))
    )
    group_mins = (
        salted.groupBy(group_col, "_salt")
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(group_col)))
    )
    return salted.join(group_mins, [group_col, "_salt"]).select(*df.columns, output_col)
