"""Monthly climate statistics, used as a baseline for daily weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.functions.dates import month_start
from weathermart.functions.weather import COLD, HOT, RAINY


def aggregate_monthly_climate(daily_weather: DataFrame) -> DataFrame:
    """Aggregate temperature, precipitation and weather-label day counts per station and month."""
    return (
        daily_weather.filter(F.isnotnull("obs_day"))
        .groupBy("station_id", month_start("obs_day").alias("month_start"))
        .agg(
            _count_days(F.isnotnull("obs_day")).alias("observed_days"),
            _count_days(F.isnotnull("avg_temp")).alias("temp_days"),
            F.avg("avg_temp").alias("mean_temp"),
            F.max("max_temp").alias("highest_temp"),
            F.min("min_temp").alias("lowest_temp"),
            F.sum("precipitation").alias("total_precipitation"),
            _count_days(F.col("rain_category") == RAINY).alias("rainy_days"),
            _count_days(F.col("temp_category") == HOT).alias("hot_days"),
            _count_days(F.col("temp_category") == COLD).alias("cold_days"),
        )
    )


def _count_days(condition: Column) -> Column:
    return F.count_if(condition).cast("int")
