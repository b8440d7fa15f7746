"""Pivot readings from long to wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_elements(
    df: DataFrame,
    keys: Sequence[str],
    element_col: str,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per ``keys``, with the mean of ``value_col`` for each element.

    ``output_cols`` maps element codes to column names. A key with only unmapped elements still gets
    a row of nulls. Conditional aggregation needs one shuffle with partial aggregation, whereas
    ``DataFrame.pivot`` plans two.
    """
    means = [
        F.avg(F.when(F.col(element_col) == code, F.col(value_col))).alias(name)
        for code, name in output_cols.items()
    ]
    return df.groupBy(*keys).agg(*means)
