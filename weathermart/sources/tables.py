"""Readers for the raw tables, each stored as a Parquet dataset in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from weathermart.sources import schemas
from weathermart.sources.files import parse_fixed_width

TABLE_SCHEMAS = {
    "retail_transactions": schemas.RETAIL,
    "weather_observations": schemas.OBSERVATIONS,
    "station_lines": schemas.TEXT_LINES,
    "city_gazetteer": schemas.GAZETTEER,
    "retail_deliveries": schemas.RETAIL_DELIVERIES,
    "weather_delivery_lines": schemas.WEATHER_DELIVERIES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail transactions snapshot."""
    return read_table(spark, data_dir, "retail_transactions")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather observations snapshot."""
    return read_table(spark, data_dir, "weather_observations")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station list and parse its fixed-width fields."""
    return parse_fixed_width(
        read_table(spark, data_dir, "station_lines"), schemas.STATION_FIELDS
    )
