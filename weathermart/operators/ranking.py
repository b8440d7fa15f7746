"""Top-k selection over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their rank in ``rank_col`` if given.

    Spark pushes this limit below the shuffle, so each task shuffles at most ``k`` rows even for a
    huge group. ``order_by`` must break ties for the result to be deterministic.
    """
    row_number_col = rank_col or "_rank"
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    top_k_df = df.withColumn(row_number_col, F.row_number().over(window)).filter(
        F.col(row_number_col) <= k
    )
    return top_k_df if rank_col else top_k_df.drop(row_number_col)


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows, nulls last, numbered in ``row_no``, without a full sort."""
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    top_n_df = df.orderBy(sort_cols).limit(n)
    return top_n_df.select(
        F.row_number().over(Window.orderBy(sort_cols)).alias("row_no"), "*"
    )
