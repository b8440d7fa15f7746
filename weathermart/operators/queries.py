"""Query entry points that apply each generic operator to a full raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.config import UK_RULES
from weathermart.operators import numbering, profiling, ranking, rows
from weathermart.plans.sales import deduplicate_with_sale_ids, get_sale_sort_columns
from weathermart.plans.star import PRODUCT_ID_PREFIX, PRODUCT_KEY
from weathermart.plans.weather import pivot_raw_readings
from weathermart.sources.scratch import materialize, scratch_path
from weathermart.sources.sinks import sink_parquet
from weathermart.sources.tables import (
    read_observations,
    read_retail,
    read_stations,
    read_table,
)

PREVIEW_SIZE = 20


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the gazetteer's city names and coordinates, prefixing the latter with ``city_``."""
    column_mapping = {"city": "city", "lat": "city_lat", "lng": "city_lng"}
    return rows.project_rename(
        read_table(spark, data_dir, "city_gazetteer"), column_mapping
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations without their mostly null columns and return a per-column report."""
    observations = read_observations(spark, data_dir)
    report = materialize(
        profiling.build_sparse_column_report(observations), "sparse_columns"
    )
    dense_df = profiling.drop_sparse_columns(
        observations, profiling.get_dropped_columns(report)
    )
    sink_parquet(dense_df, scratch_path(spark, "dense_observations"))
    return report


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop retail rows with a null in any column."""
    return rows.drop_null_rows(read_retail(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the retail rows on all columns."""
    return read_retail(spark, data_dir).distinct()


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product keys in the raw retail table."""
    return read_retail(spark, data_dir).select(*PRODUCT_KEY).distinct()


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station records inside the UK bounding box."""
    stations = read_stations(spark, data_dir)
    return rows.filter_bbox(stations, "latitude", "longitude", UK_RULES.station_box)


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station records with a UK id prefix, regardless of location."""
    return rows.filter_prefix(
        read_stations(spark, data_dir), "station_id", UK_RULES.station_prefix
    )


def count_prefix_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station records inside the UK bounding box that lack a UK id prefix."""
    stations_in_bbox = filter_bbox(spark, data_dir)
    return profiling.count_prefix_violations(
        stations_in_bbox, "station_id", UK_RULES.station_prefix
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw retail table."""
    return read_retail(spark, data_dir).agg(F.count("*").alias("row_count"))


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in the raw retail table."""
    return profiling.count_duplicates(read_retail(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each retail column."""
    return profiling.profile_nulls(read_retail(spark, data_dir))


def profile_null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each weather column."""
    return profiling.with_null_percent(
        profiling.profile_nulls(read_observations(spark, data_dir))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate counts for the raw retail table."""
    return profiling.build_quality_report(read_retail(spark, data_dir), "retail_raw")


def pivot_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot raw readings to the mean of each core element per station and day."""
    return pivot_raw_readings(read_observations(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete retail rows and assign sale ids."""
    return deduplicate_with_sale_ids(read_retail(spark, data_dir)).drop(
        rows.OCCURRENCE_COUNT
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product surrogate keys over all complete retail rows, with or without weather data."""
    sales = drop_null_rows(spark, data_dir)
    return numbering.assign_surrogate_keys(
        sales, PRODUCT_KEY, "product_id", PRODUCT_ID_PREFIX
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw weather observations, sorted by all columns."""
    observations = read_observations(spark, data_dir)
    return ranking.preview_rows(observations, PREVIEW_SIZE, observations.columns)


def preview_retail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw retail rows, in the sort order used to assign sale ids."""
    retail = read_retail(spark, data_dir)
    return ranking.preview_rows(retail, PREVIEW_SIZE, get_sale_sort_columns(retail))
