"""Null, duplicate and cardinality profiles for any table, each computed in a single pass."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.rows import OCCURRENCE_COUNT, count_occurrences

SPARSE_THRESHOLD = 0.9

# 2^14 registers give a standard error of 0.8% in 8 kB per column.
_SKETCH_BITS = 14


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``null_count`` per column. NaN and empty strings are not null."""
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in df.columns
    ]
    return _aggregate_to_rows(df, metrics)


def with_null_percent(profile: DataFrame) -> DataFrame:
    """Add ``null_percent`` to a profile, rounded to two decimals; null for an empty table."""
    percent = F.try_divide("null_count", "row_count") * 100
    return profile.withColumn("null_percent", F.round(percent, 2))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count ``duplicate_rows`` as total minus distinct rows, so three copies count as two."""
    return count_occurrences(df).agg(
        (_sum_or_zero(F.col(OCCURRENCE_COUNT)) - F.count("*")).alias("duplicate_rows")
    )


def count_prefix_violations(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Count ``violations``, the rows whose ``column`` does not start with ``prefix``."""
    return df.agg(F.count_if(~F.col(column).startswith(prefix)).alias("violations"))


def build_quality_report(df: DataFrame, dataset: str) -> DataFrame:
    """Report row, null and duplicate counts, with one row per ``dataset`` and ``column_name``."""
    return build_quality_report_from_counts(
        count_occurrences(df), df.columns, {dataset: F.col(OCCURRENCE_COUNT)}
    )


def build_quality_report_from_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    counts_by_dataset: Mapping[str, Column],
) -> DataFrame:
    """Build the quality report for several datasets in one pass over rows distinct on ``columns``.

    ``counts_by_dataset`` gives each row's occurrence count in each dataset, which may be zero.
    """
    metrics = []
    for dataset, occurrences in counts_by_dataset.items():
        row_count = _sum_or_zero(occurrences)
        duplicate_count = row_count - F.count_if(occurrences > 0)
        metrics += [
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(column).alias("column_name"),
                row_count.alias("row_count"),
                _sum_or_zero(F.when(F.isnull(column), occurrences)).alias("null_count"),
                duplicate_count.alias("duplicate_rows"),
            )
            for column in columns
        ]
    report = with_null_percent(_aggregate_to_rows(counts_df, metrics))
    return report.select(
        "dataset",
        "column_name",
        "row_count",
        "null_count",
        "null_percent",
        "duplicate_rows",
    )


def build_sparse_column_report(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Report each column's null count and fraction, marking it ``dropped`` above ``threshold``."""
    threshold_ratio = Fraction(str(threshold)).limit_denominator(100_000)
    is_sparse = (
        F.col("null_count") * threshold_ratio.denominator
        > F.col("row_count") * threshold_ratio.numerator
    )
    return profile_nulls(df).select(
        "column_name",
        "null_count",
        F.try_divide("null_count", "row_count").alias("null_share"),
        is_sparse.alias("dropped"),
    )


def get_dropped_columns(report: DataFrame) -> list[str]:
    """Return the column names that ``build_sparse_column_report`` marked as dropped."""
    return [row.column_name for row in report.filter("dropped").collect()]


def drop_sparse_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = SPARSE_THRESHOLD,
) -> DataFrame:
    """Drop ``columns`` or, if omitted, the columns whose null fraction exceeds ``threshold``."""
    if columns is None:
        columns = get_dropped_columns(build_sparse_column_report(df, threshold))
    return df.drop(*columns)


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog approximate distinct count."""
    metrics = []
    for name in df.columns:
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        value_hash = F.when(F.isnotnull(name), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _SKETCH_BITS))
        metrics.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("filled_rows"),
                estimate.alias("approx_distinct"),
            )
        )
    return _aggregate_to_rows(df, metrics)


def _aggregate_to_rows(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass and explode each into a row."""
    return df.agg(F.array(*metrics).alias("entries")).select(F.inline("entries"))


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
