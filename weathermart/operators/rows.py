"""Row-level projection, filtering and deduplication."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.config import BoundingBox
from weathermart.functions.geo import in_bounding_box

OCCURRENCE_COUNT = "_copies"
DENSE_OCCURRENCE_COUNT = "_dense_copies"


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping``, in order, and rename them to the mapped names."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in ``subset`` (default: all columns)."""
    dtypes = dict(df.dtypes)
    columns = subset or df.columns
    conditions = [F.col(name).isNotNull() for name in columns]
    conditions += [
        ~F.isnan(name) for name in columns if dtypes[name] in ("float", "double")
    ]
    return reduce(operator.and_, conditions)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN. Unlike ``dropna``, null checks are pushed down to Parquet."""
    return df.filter(is_complete(df, subset))


def hash_128(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the non-null ``columns`` as two named 64-bit columns."""
    return {f"_hash{seed}": F.xxhash64(F.lit(seed), *columns) for seed in (0, 1)}


def deduplicate_and_drop(df: DataFrame, drop_cols: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct().drop(*drop_cols)`` without shuffling the dropped columns.

    ``drop_cols`` must be non-null and are replaced by a 128-bit hash before the shuffle. Even among
    10^13 rows that match on all other columns, the probability of any collision is below 10^-12.
    """
    hash_cols = hash_128(drop_cols) if drop_cols else {}
    return df.withColumns(hash_cols).drop(*drop_cols).distinct().drop(*hash_cols)


def count_occurrences(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's count in ``OCCURRENCE_COUNT``."""
    return df.groupBy(df.columns).agg(F.count("*").alias(OCCURRENCE_COUNT))


def sum_copies(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Sum the ``counts`` columns, grouping by all other columns."""
    return df.groupBy(df.drop(*counts).columns).agg(
        *[F.sum(name).alias(name) for name in counts]
    )


def count_full_and_dense_occurrences(
    df: DataFrame,
    sparse_cols: Sequence[str],
    sum_counts: Callable[[DataFrame, Sequence[str]], DataFrame] = sum_copies,
) -> DataFrame:
    """Count row occurrences both with and without ``sparse_cols``.

    Like ``count_occurrences``, but also adds ``DENSE_OCCURRENCE_COUNT``, the count after setting
    ``sparse_cols`` to null. Only rows with a value in those columns are emitted twice, so both
    counts share one shuffle. ``sum_counts`` performs that shuffle and must return the same result
    as ``sum_copies``.
    """
    has_sparse = reduce(operator.or_, [F.isnotnull(name) for name in sparse_cols])
    mask_flags = F.when(has_sparse, F.lit([False, True])).otherwise(F.lit([True]))
    is_masked = F.col("_blanked")
    keys = [
        F.when(~is_masked, F.col(n)).alias(n) if n in sparse_cols else n
        for n in df.columns
    ]
    counts = {
        OCCURRENCE_COUNT: ~(is_masked & has_sparse),
        DENSE_OCCURRENCE_COUNT: is_masked,
    }
    indicators = [
        condition.cast("bigint").alias(name) for name, condition in counts.items()
    ]
    return sum_counts(
        df.withColumn("_blanked", F.explode(mask_flags)).select(*keys, *indicators),
        list(counts),
    )


def filter_bbox(
    df: DataFrame, lat_col: str, lon_col: str, bbox: BoundingBox
) -> DataFrame:
    """Keep the rows inside ``bbox``. Rows with null coordinates are dropped."""
    return df.filter(in_bounding_box(lat_col, lon_col, bbox))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep the rows whose ``column`` starts with ``prefix`` (case-sensitive)."""
    return df.filter(F.col(column).startswith(prefix))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
