"""Data profiling for the raw sources."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.operators.profiling import (
    profile_cardinality,
    profile_nulls,
    build_quality_report,
    build_quality_report_from_counts,
)
from weathermart.operators.ranges import sum_copies_in_ranges
from weathermart.operators.rows import (
    OCCURRENCE_COUNT,
    DENSE_OCCURRENCE_COUNT,
    count_occurrences,
    count_full_and_dense_occurrences,
    is_complete,
    sum_copies,
    union_all,
)
from weathermart.operators.sizing import MANY_RANGES, range_count
from weathermart.sources.feeds import Sources

# Weather feed columns that are almost always null.
SPARSE_WEATHER_COLUMNS = ("m_flag", "q_flag", "obs_time")


def source_quality_report(sources: Sources) -> DataFrame:
    """Count nulls and duplicates in weather, station and retail data, before and after cleaning.

    Each source is shuffled once.
    """
    return build_climate_report(sources).unionByName(
        build_retail_report(sources.retail_transactions)
    )


def build_climate_report(sources: Sources) -> DataFrame:
    """Build the weather and station sections of ``source_quality_report``."""
    station_report = build_quality_report(sources.stations, "stations_raw")
    return _build_weather_report(sources.weather_observations).unionByName(
        station_report
    )


def build_retail_report(
    retail: DataFrame, counted_sales: DataFrame | None = None
) -> DataFrame:
    """Build the retail section of ``source_quality_report``.

    If the complete retail rows are already materialized with their ``OCCURRENCE_COUNT``, pass
    them as ``counted_sales`` so that only the few incomplete rows are shuffled.
    """
    complete = is_complete(retail)
    if counted_sales is None:
        row_counts = count_occurrences(retail)
    else:
        incomplete_counts = count_occurrences(retail.filter(~complete))
        row_counts = incomplete_counts.union(
            counted_sales.select(incomplete_counts.columns)
        )
    count_exprs = {
        "retail_raw": F.col(OCCURRENCE_COUNT),
        "retail_clean": complete.cast("bigint"),
    }
    return build_quality_report_from_counts(row_counts, retail.columns, count_exprs)


def measure_source_sizes(sources: Sources) -> DataFrame:
    """Count rows, columns and null cells per source. The full scan also verifies readability."""
    return union_all(
        [
            profile_nulls(table).agg(
                F.lit(name).alias("source"),
                F.max("row_count").alias("row_count"),
                F.lit(len(table.columns)).alias("column_count"),
                F.sum("null_count").alias("null_cells"),
            )
            for name, table in vars(sources).items()
        ]
    )


def estimate_source_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct count of every column in each table, without shuffling rows."""
    return union_all(
        [
            profile_cardinality(table).select(F.lit(name).alias("source"), "*")
            for name, table in tables.items()
        ]
    )


def _build_weather_report(observations: DataFrame) -> DataFrame:
    sum_fn = sum_copies
    if (num_ranges := range_count(observations)) >= MANY_RANGES:
        sum_fn = partial(
            sum_copies_in_ranges, order_by=observations.columns, ranges=num_ranges
        )
    row_counts = count_full_and_dense_occurrences(
        observations, SPARSE_WEATHER_COLUMNS, sum_fn
    )
    count_exprs = {
        "weather_raw": F.col(OCCURRENCE_COUNT),
        "weather_clean": F.col(DENSE_OCCURRENCE_COUNT),
    }
    report = build_quality_report_from_counts(
        row_counts, observations.columns, count_exprs
    )
    is_sparse = F.col("column_name").isin(*SPARSE_WEATHER_COLUMNS)
    return report.filter(~is_sparse | (F.col("dataset") == "weather_raw"))
