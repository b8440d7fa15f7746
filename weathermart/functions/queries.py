"""Inspection queries that apply each column expression to a raw table, alongside its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.functions import dates, geo, money, text, weather
from weathermart.plans.weather import STATION_DAY_KEY, convert_units, pivot_raw_readings
from weathermart.sources.tables import (
    read_observations,
    read_retail,
    read_stations,
    read_table,
)

GREENWICH = (51.4769, -0.0005)


def fixed_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the station ID and elevation from each fixed-width station line."""
    return read_table(spark, data_dir, "station_lines").select(
        "raw_line",
        text.fixed_field("raw_line", 1, 11).alias("station_id"),
        text.fixed_field("raw_line", 32, 6, "float").alias("elevation"),
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retail row's city and its normalised join key."""
    key = text.normalize_key("city").alias("city_clean")
    return read_retail(spark, data_dir).select("city", key)


def prefixed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each delivered retail row's line number as a prefixed ID."""
    key = text.prefixed_id("line_", "line_no").alias("line_id")
    return read_table(spark, data_dir, "retail_deliveries").select(
        "file_name", "line_no", key
    )


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's ``yyyyMMdd`` value and its parsed date."""
    obs_day = dates.parse_compact_date("obs_date").alias("obs_day")
    return read_observations(spark, data_dir).select("station_id", "obs_date", obs_day)


def as_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing date of each delivered retail row."""
    landing_day = dates.as_date("landed_at").alias("landing_day")
    return read_table(spark, data_dir, "retail_deliveries").select(
        "file_name", "line_no", landing_day
    )


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name for each retail row."""
    name = dates.day_name("capture_date").alias("day_name")
    return read_retail(spark, data_dir).select("capture_date", name)


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag retail rows captured on a weekend."""
    flag = dates.weekend_flag("capture_date").alias("is_weekend")
    return read_retail(spark, data_dir).select("capture_date", flag)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension key for each retail row."""
    key = dates.date_key("capture_date").alias("date_id")
    return read_retail(spark, data_dir).select("capture_date", key)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each retail row's capture date into year, month and day."""
    return read_retail(spark, data_dir).select(
        "capture_date", *dates.date_parts("capture_date")
    )


def derive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity purchased for each retail row."""
    quantity = money.derive_quantity("price_gbp", "price_unit_gbp").alias("quantity")
    return read_retail(spark, data_dir).select("price_gbp", "price_unit_gbp", quantity)


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's distance from Greenwich in kilometres."""
    distance = geo.haversine_km("latitude", "longitude", *map(F.lit, GREENWICH))
    return read_stations(spark, data_dir).select(
        "station_id", distance.alias("distance_km")
    )


def scale_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day's measurements in standard units, before imputation."""
    return convert_units(pivot_raw_readings(read_observations(spark, data_dir)))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day's precipitation before and after filling missing values with zero."""
    filled = weather.fill_missing("precipitation", 0.0).alias("filled")
    return scale_tenths(spark, data_dir).select(
        *STATION_DAY_KEY, "precipitation", filled
    )


def backfill_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day's mean temperature before and after imputing from max and min."""
    filled = weather.backfill_mean_temp("avg_temp", "max_temp", "min_temp").alias(
        "filled"
    )
    return scale_tenths(spark, data_dir).select(*STATION_DAY_KEY, "avg_temp", filled)


def temp_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day's imputed mean temperature and its category."""
    label = weather.temp_category("filled")
    return backfill_mean_temp(spark, data_dir).withColumn("temp_category", label)


def rain_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day's reported precipitation and its category."""
    label = weather.rain_category("precipitation").alias("rain_category")
    return scale_tenths(spark, data_dir).select(
        *STATION_DAY_KEY, "precipitation", label
    )
